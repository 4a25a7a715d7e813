"""The document-term matrix and the filter audit, against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from siteflow.llm.filter_audit import failed_filters, filter_interactions
from siteflow.llm.term_matrix import term_matrix


def test_matrix_counts_every_word(spark, docs, texts):
    matrix, dictionary = term_matrix(spark, docs.select(F.col("doc_id").alias("row"), "text"))
    words = {r["term"]: bytes(r["word"]) for r in dictionary.collect()}
    assert len(set(words.values())) == len(words)
    got = {r["row"]: {words[t]: n for t, n in zip(r["terms"], r["times"])} for r in matrix.collect()}
    assert got == {i: dict(Counter(t.encode().split())) for i, t in texts.items()}


def failed(text: str, first_id: int, doc_id: int) -> str:
    words = text.encode().split()
    rules = {
        "A": len(words) < 20,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": first_id < doc_id,
    }
    return "".join(letter for letter, fails in rules.items() if fails)


def test_interactions_in_every_order(spark, docs, rows, texts):
    labelled = [(i, i % 2, int(i % 5 == 0)) for i in sorted(texts) if i % 3] + [(1, None, None), (None, 1, 1)]
    labels = spark.createDataFrame(labelled, "doc_id BIGINT, quality INT, toxic INT")
    judged = failed_filters(spark, docs, least_words=20)
    first = {}
    for i, t in texts.items():
        first[t] = min(i, first.get(t, i))
    fails = {i: failed(t, first[t], i) for i, t in texts.items()}
    assert {r["doc_id"]: r["fails"] for r in judged.collect()} == fails
    source, good, toxic = {r[0]: r[3] or "" for r in rows}, defaultdict(int), defaultdict(int)
    for i, quality, bad in labelled:
        good[i], toxic[i] = max(good[i], quality or 0), max(toxic[i], bad or 0)

    want, shapley = defaultdict(lambda: [0] * 6), Counter()
    for order in map("".join, permutations("ABCDE")):
        for i, letters in fails.items():
            gone = False
            for step, letter in enumerate(order, 1):
                counts, now = want[source[i], order, step], letter in letters and not gone
                counts[1] += now
                counts[2] += letter in letters and gone
                counts[3] += letters == letter
                counts[4] += now and good[i] == 1
                counts[5] += now and toxic[i] == 1
                shapley[source[i], letter] += now
                gone |= now
                counts[0] += not gone
    got = {tuple(r[:3]): list(r[3:]) for r in filter_interactions(judged, labels).collect()}
    assert got == {key: [*counts, shapley[key[0], key[1][key[2] - 1]]] for key, counts in want.items()}


def test_no_documents_and_no_labels(spark, docs, none):
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    assert filter_interactions(failed_filters(spark, none), labels).count() == 0
    assert filter_interactions(failed_filters(spark, docs), labels).where("good_lost + toxic_lost > 0").count() == 0
