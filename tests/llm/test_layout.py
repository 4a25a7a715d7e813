"""Sharding, mixing and packing: every row has its place, and sizes come out as promised."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from siteflow.llm import mixing, packing, sharding


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_shards_have_near_equal_bytes_and_gapless_slots(spark, docs, texts):
    got = sharding.assign_shards(spark, docs, n_shards=4).collect()
    sizes, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        places[data].add(r["shard"])
    assert len(got) == len(texts) and all(len(p) == 1 for p in places.values())
    # The longest text is larger than all others together, so it has a shard of its own.
    longest = max(len(t.encode()) + 1 for t in texts.values())
    *others, largest = sorted(sizes.values())
    assert largest == longest and others[-1] < 1.1 * others[0]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(sharding.assign_shards(spark, docs, n_shards=4).collect()) == sorted(got)


def test_few_long_texts_do_not_unbalance_shards(spark):
    short = [(n, f"short text {n} " * 13) for n in range(400)]
    for long in ([(1000 + n, "x" * 9000) for n in range(4)], [(1000, "y" * 30_000)]):
        rows = spark.createDataFrame(short + long, "doc_id INT, text STRING")
        sizes = sorted(r[1] for r in sharding.assign_shards(spark, rows, n_shards=8).groupBy("shard").sum("size").collect())
        share = sum(sizes) / 8
        assert sizes[-1] < max(1.1 * share, len(long[0][1]) + 2)


def test_a_text_larger_than_a_shard_is_spread(spark):
    rows = spark.createDataFrame([(n, "same text" if n % 3 else f"text {n}") for n in range(3000)], "doc_id INT, text STRING")
    counts = sharding.assign_shards(spark, rows, n_shards=4).groupBy("shard").sum("size").collect()
    sizes = [r[1] for r in counts]
    assert len(sizes) == 4 and max(sizes) < 1.1 * min(sizes)


def water_levels(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    """Targets found by reassigning the excess until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % 3] for n, s in enumerate(order)}
    target, full = {}, set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = [s for s in order if s not in full]
        target = {s: most * sizes[s] if s in full else rest * weight[s] / sum(weight[f] for f in free) for s in order}
        above = {s for s in free if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("least_slots", [1 << 18, 1 << 10])
def test_mix_meets_its_targets(spark, docs, rows, texts, monkeypatch, least_slots):
    monkeypatch.setattr(mixing, "LEAST_SLOTS", least_slots)
    sized, pieces = mixing.mix_sources(spark, docs)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len(texts[r[0]].encode().split())
    want = water_levels(sizes)
    found = {r["row_id"]: r for r in sized.collect()}
    assert len(found) == len(rows)
    taken, words = defaultdict(int), defaultdict(list)
    for p in pieces.collect():
        taken[found[p["row_id"]]["source"]] += p["n_words"]
        words[p["row_id"], p["lap"]] += range(p["first_word"], p["first_word"] + p["n_words"])
    for r in found.values():
        assert r["target"] == pytest.approx(want[r["source"]])
    # Low-discrepancy points miss a share by a few slots, however many there are.
    block = max(1, int(sum(want.values())) // least_slots)
    assert all(abs(taken[s] - want[s]) <= 12 * block for s in sizes)
    assert all(taken[s] <= 2 * sizes[s] for s in sizes)
    for (row, lap), read in words.items():  # no word twice in a lap, so none more than twice in all
        assert lap < 2 and len(read) == len(set(read)) and max(read) < found[row]["size"]
    assert mixing.mixed_documents(spark, docs).columns == docs.columns


def test_the_schedule_decides_what_is_taken(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "_point", lambda slot: slot * 0)
    sized, pieces = mixing.mix_sources(spark, docs)
    assert {r["source"] for r in sized.join(pieces, "row_id").select("source").distinct().collect()} == {"s0"}


def test_packed_pieces_give_back_every_document(spark, docs, texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    got = packing.pack_documents(spark, docs, tokenizer, end_id=2, capacity=512, longest=128, with_ids=True).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        ids[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for n, text in texts.items():
        assert sum((part for _, part in sorted(ids[n])), []) == library.encode(text, add_special_tokens=False).ids + [2]
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    assert sum(r["length"] for r in got) > 0.95 * 512 * len(sequences)


def test_differencing_balances():
    lengths = np.array([8, 7, 6, 5, 4, 1, 1])
    windows = packing.difference(lengths.tolist(), 2)
    assert np.bincount(windows, lengths).tolist() == [16, 16]
    assert len(packing.pack(np.array([3, 3, 3]), 4)) == 3


def test_tables_without_rows(spark, none, tokenizer):
    assert sharding.assign_shards(spark, none).count() == 0
    assert mixing.mixed_documents(spark, none).count() == 0
    assert packing.pack_documents(spark, none, tokenizer, end_id=2).count() == 0
