"""Token counts, fingerprints, the quality classifier and language-model scores."""

from __future__ import annotations

import hashlib
import math
import os
import random
import tracemalloc
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siteflow.llm import fingerprints, quality, suffix_tree, token_counts

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BYTE_BPE)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aeist'rlmdN 12 \n\t.é漢\x1c\xa0!-"), max_size=14))
def test_counts_of_all_prefixes_are_the_librarys(library, text):
    counter = token_counts.prefix_counter(BYTE_BPE)
    want = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
    assert counter.prefix_counts(text) == want
    assert counter.count(text) == want[-1]


def test_token_counts_of_documents(spark, docs, texts, library):
    got = token_counts.count_tokens(docs, BYTE_BPE, budget=20).collect()
    assert len(got) == len(texts)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for r in got:
        text = texts[r["doc_id"]]
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), count(text))
        fits = r["fitting_chars"]
        assert count(text[:fits]) <= 20 and (fits == len(text) or count(text[: fits + 1]) > 20)


@pytest.mark.parametrize("run", ["abcde", "-", " ", "it's", "<|endoftext|>abc"])
def test_long_runs_take_memory_by_their_length(library, run):
    text = "so " + run * (20_000 // len(run)) + "x" * 20_000  # made up for the test
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    counter = token_counts.PrefixCounter(BYTE_BPE)
    tracemalloc.start()
    n_tokens, fits = counter.count(text), counter.fitting(text, 1000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_tokens == count(text)
    assert count(text[:fits]) <= 1000 < count(text[: fits + 1])
    assert peak < 30e6


def test_edited_copies_follow_falling_ids(spark, docs, texts):
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(spark, docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(got) == sorted(texts)
    for n, following in zip(order, order[1:] + order[:1]):
        half = len(texts[n]) // 2
        edited = texts[n][: len(texts[n]) - half] + texts[following][:half]
        assert got[n]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        same = fingerprints.likeness(fingerprints.winnow(texts[n]), fingerprints.winnow(texts[following]))
        assert got[n]["near_next"] == same


def test_winnowing_picks_the_rightmost_least_hash():
    rng = random.Random(2)
    text = "".join(rng.choices("ab", k=900))
    marks = fingerprints.winnow(text)
    hashes = [int(fingerprints.winnow(text[n : n + fingerprints.GRAM])[0]) >> 32 for n in range(len(text) - fingerprints.GRAM + 1)]
    want = []
    for start in range(len(hashes) - fingerprints.WINDOW + 1):
        window = hashes[start : start + fingerprints.WINDOW]
        at = start + max(n for n, h in enumerate(window) if h == min(window))
        if not want or want[-1][1] != at:
            want.append((hashes[at], at))
    assert [(int(m) >> 32, int(m) & 0xFFFFFFFF) for m in marks] == want


def test_short_texts_resemble_their_edited_copies():
    rng = random.Random(3)
    for size in range(70, 200):
        text, donor = ("".join(rng.choices("abcdefgh ", k=size)) for _ in range(2))
        copy = fingerprints.edited(text, donor)
        assert fingerprints.likeness(fingerprints.winnow(text), fingerprints.winnow(copy)) > 0


def test_quality_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(spark, docs, labels.where(~held_out))
    scores = quality.score_quality(spark, docs.where(held_out), model).join(labels, "doc_id").collect()
    assert sum((r["score"] >= 0.3) == r["quality"] for r in scores) > 0.97 * len(scores)


def test_quality_without_labels_or_rows(spark, docs, none):
    labels = spark.createDataFrame([(1, None)], "doc_id BIGINT, quality INT")
    model = quality.fit_quality(spark, docs, labels)
    assert {r["score"] for r in quality.score_quality(spark, docs, model).collect()} == {0.5}
    assert quality.keep_quality(spark, docs, model, least=0.6).count() == 0
    assert quality.keep_quality(spark, docs, model, least=0.5).columns == docs.columns
    assert quality.score_quality(spark, none, model).count() == 0


def test_tree_scores_beat_word_frequencies(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    scores = suffix_tree.score_documents(spark, docs, F.col("doc_id") % 10 == 0).where("held_out").collect()
    assert sum(r["score"] for r in scores) > sum(r["base_score"] for r in scores)


def test_rare_passages_stay_in_the_tree_of_a_large_corpus(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=2_500)) for _ in range(100)] + ["qrstu vwxyz"] * 6
    texts += ["qrstu vwxyz", "vwxyz qrstu"]  # held out: in the order known, and in the other one
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    scored = lambda: {r["doc_id"]: r["score"] for r in suffix_tree.score_documents(spark, rows, F.col("doc_id") > 105).collect()}
    scores = scored()
    assert scores[106] > scores[107] + 2
    monkeypatch.setattr(suffix_tree, "COMMON_GRAMS", 1_000)  # the others are looked up by a join
    assert scored() == pytest.approx(scores)


def test_base_scores_and_counts(spark, docs, none, texts):
    tokens = {n: text.encode().lower().split() + [b"\n"] for n, text in texts.items()}
    counts = Counter(t for n, words in tokens.items() if n % 10 for t in words)
    total, distinct = sum(counts.values()), len(counts)
    got = suffix_tree.score_documents(spark, docs, F.col("doc_id") % 10 == 0).collect()
    assert len(got) == len(texts)
    for r in got:
        words = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert r["base_score"] == pytest.approx(base)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r["score"] < 0
    assert suffix_tree.score_documents(spark, none, F.lit(False)).count() == 0
    assert fingerprints.compare_with_edits(spark, none).count() == 0
    assert token_counts.count_tokens(none, BYTE_BPE, budget=5).count() == 0
