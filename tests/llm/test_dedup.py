"""Deduplication by line, text and n-gram against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from siteflow.llm import exact_dedup, line_dedup, ngram_join

WHITE = " \t\n\x0b\f\r"


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def test_lines_of_many_documents_are_dropped(spark, docs, texts):
    found = Counter()
    for text in texts.values():
        found.update({ascii_lower(line.strip(WHITE)) for line in text.split("\n")} - {""})
    got = line_dedup.dedup_lines(spark, docs, min_docs=10).collect()
    assert len(got) == len(texts)
    assert sum(r["n_dropped"] for r in got) >= 60
    for r in got:
        lines = texts[r["doc_id"]].split("\n")
        kept = [line for line in lines if found[ascii_lower(line.strip(WHITE))] < 10]
        assert (r["text"], r["n_lines"], r["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_first_occurrence_can_stay(spark):
    rows = spark.createDataFrame([(2, "x\ny\nx"), (1, "a\nx"), (3, "X"), (3, "X")], "doc_id INT, text STRING")
    got = line_dedup.dedup_lines(spark, rows, min_docs=2, keep_first=True).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == [(1, "a\nx"), (2, "y"), (3, ""), (3, "")]


def test_exact_copies_keep_the_largest_id_and_index_persists(spark, docs, texts):
    groups = defaultdict(list)
    for n, text in texts.items():
        groups[text].append(n)
    table = exact_dedup.new_index(spark, docs.count())
    got = exact_dedup.dedup_against_index(spark, docs, table).collect()
    assert len(got) == len(texts)
    for r in got:
        same = groups[texts[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
        assert r["text_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
    # The same batch again changes nothing; a later one loses what the index has.
    assert sorted(exact_dedup.dedup_against_index(spark, docs, table).collect()) == sorted(got)
    later = spark.createDataFrame([(1000, texts[21]), (1001, "new text")], "doc_id BIGINT, text STRING")
    assert [r["doc_id"] for r in exact_dedup.drop_copies(spark, later, table).collect()] == [1001]
    assert spark.table(table).count() == len(groups) + 1


def test_copies_of_indexed_documents_give_way(spark, docs, texts):
    table = exact_dedup.new_index(spark, docs.count())
    exact_dedup.add_to_index(spark, docs.where("doc_id > 50"), table)
    assert spark.table(table).count() == len({text for n, text in texts.items() if n > 50})
    got = exact_dedup.dedup_against_index(spark, docs, table)
    new = exact_dedup.dedup_against_index(spark, docs, exact_dedup.new_index(spark, docs.count()))
    assert sorted(got.collect()) == sorted(new.collect())


def test_repeated_rows_leave_one(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "doc_id BIGINT, text STRING")
    got = exact_dedup.drop_copies(spark, rows, exact_dedup.new_index(spark, 4)).collect()
    assert sorted(r["text"] for r in got) == ["a", "b", "c"]


def shingles(text: str) -> frozenset:
    words = text.encode().lower().split()
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[n : n + 5]) for n in range(len(words) - 4))


def test_near_duplicates_equal_all_pairs(spark, docs, texts):
    sets = {n: shingles(text) for n, text in texts.items()}
    group = {n: n for n in texts}
    for _ in texts:  # labels spread along links until nothing changes
        before = dict(group)
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    got = ngram_join.near_duplicates(spark, docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {n: (len(sets[n]), group[n]) for n in texts}
    assert len(set(group.values())) < len(texts) - 12
    kept = ngram_join.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_near_copies_go_by_id_and_text(spark):
    text = " ".join(f"word{n}" for n in range(60))
    near, own = text + " end", " ".join(f"other{n}" for n in range(20))
    rows = [(1, text), (2, near), (2, own), (None, text + " more"), (None, own + " x y z a b c d e f g"), (None, None), (3, None)]
    kept = ngram_join.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    assert {tuple(r) for r in kept.collect()} == {rows[n] for n in (0, 2, 4, 5, 6)}


def test_tables_without_rows(spark, none):
    assert line_dedup.dedup_lines(spark, none).count() == 0
    assert exact_dedup.drop_copies(spark, none, exact_dedup.new_index(spark, 0)).count() == 0
    assert ngram_join.near_duplicates(spark, none).count() == 0
