"""Document operators on small tables with odd rows, against direct computations (all texts are made up)."""

from __future__ import annotations

import glob
import itertools
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from serialstore.llm import cells, mixing, packing, quality_rules, sharding, simhash
from serialstore.session import WorkTables

SCHEMA = "doc_id long, text string, lang string, source string, doc string, centre int, size int, line string"
EXTRA = ("x", 1, 2, "y")
WORDS = [a + b for a in ("ka", "lo", "mi", "te", "su") for b in ("ran", "vel", "dor", "pix", "nam", "gos")]


def _text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.choices(WORDS, k=12)) for _ in range(words // 12))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, _text(i, 120), "en", f"s{i % 3}") for i in range(40)]
    rows += [
        (40, None, None, None), (41, "", "en", "s0"), (42, " \t\n ", None, "s1"), (43, _text(3, 120), "en", "s2"),
        (44, _text(44, 30_000), "en", "s0"), (5, _text(5, 120), "en", "s2"), (45, "ein  Wort mehr", "de", None),
    ]
    return spark.createDataFrame([(*row, *EXTRA) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def data_dir(docs, tmp_path_factory):
    folder = tmp_path_factory.mktemp("docs")
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_shards_are_even_and_gapless(spark, data_dir):
    rows = sharding.shard_documents(spark, data_dir, shards=5).collect()
    assert len(rows) == 47
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(5)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert {len(found) for found in slots.values()} == {9, 10}
    again = sharding.shard_documents(spark, data_dir, shards=5).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))


@pytest.mark.parametrize("rows", [1, 2, 3, 17, 100, 101])
def test_permutation_reaches_every_place_once(spark, rows):
    places = spark.range(rows).select(sharding.permuted(spark, F.col("id"), rows, seed=3)).collect()
    assert sorted(r[0] for r in places) == list(range(rows))


def test_mix_comes_near_its_targets(spark, data_dir):
    rows = mixing.mixed_documents(spark, data_dir).collect()
    sizes = {r["doc_id"]: r["size"] for r in rows}
    assert sizes[40] == sizes[41] == sizes[42] == 0 and sizes[45] == 2
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    assert sum({(r["source_size"], r["target"]) for r in rows} and {r["source_size"]: r["target"] for r in rows}.values()) == pytest.approx(
        sum(r["size"] for r in rows)
    )
    largest = max(r["size"] for r in rows)
    for size, target in {(r["source_size"], r["target"]) for r in rows}:
        assert abs(sum(r["taken"] for r in rows if r["source_size"] == size) - target) <= largest


def test_pieces_rebuild_every_document(spark, data_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.packed_documents(spark, data_dir).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    for r in rows:
        ids = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0] if r["doc_id"] != 44 else None
        if ids:
            piece = b"".join(i.to_bytes(4, "little") for i in ids[r["start"] : r["start"] + r["length"]])
            assert (r["ids_crc32"], r["doc_tokens"]) == (zlib.crc32(piece), len(ids))
    spans = sorted((r["sequence_id"] * 1024 + r["offset"], r["length"]) for r in rows)
    assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0


def test_special_tokens_keep_their_id(spark):
    table = spark.createDataFrame([(1, "one<|endoftext|>", "s")], "doc_id long, text string, source string")
    (piece,) = packing.pack(table, packing.default_tokenizer(), WorkTables(spark)).collect()
    ids = [int.from_bytes(piece["ids"][at : at + 4], "little") for at in range(0, len(piece["ids"]), 4)]
    assert ids[-2:] == [50256, 0]


def test_more_sources_than_queues_are_packed_whole(spark, monkeypatch):
    monkeypatch.setattr(packing, "QUEUES", 5)
    rows = [(i, _text(i, 24) * (1 + 40 * (i < 3)), f"s{i}" if i < 3 else f"site-{i // 2}") for i in range(3_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    pieces = packing.pack(table, packing.default_tokenizer(), WorkTables(spark)).collect()
    spans = sorted((r["sequence_id"] * 1024 + r["offset"], r["length"]) for r in pieces)
    assert spans[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))
    sizes = {r["doc_id"]: r["doc_tokens"] for r in pieces}
    assert len(sizes) == 3_000 and sum(sizes.values()) == sum(n for _, n in spans)
    # Half of each large source lies in the first half of the sequences, though it comes first in the table.
    middle = spans[-1][0] // 1024 // 2
    for source in ("s0", "s1", "s2"):
        early = sum(r["length"] for r in pieces if r["source"] == source and r["sequence_id"] < middle)
        assert abs(early - sum(r["length"] for r in pieces if r["source"] == source) / 2) <= 2 * packing.PACKET


def test_fingerprints_link_copies(spark, data_dir):
    rows = {r["doc_id"]: r for r in simhash.document_components(spark, data_dir).collect()}
    assert rows[43]["component_id"] == 3 and rows[41]["component_id"] == rows[42]["component_id"] == 40
    assert rows[40]["fingerprint"] == "0" * 16
    prints = {i: int(r["fingerprint"], 16) for i, r in rows.items()}
    near = lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4
    assert all(rows[a]["component_id"] == rows[b]["component_id"] for a in rows for b in rows if near(a, b))


def test_statistics_and_verdicts(spark, data_dir):
    rows = {r["doc_id"]: r for r in quality_rules.document_quality(spark, data_dir).collect()}
    assert [rows[i]["n_words"] for i in (40, 41, 42)] == [0, 0, 0]
    assert all(rows[i]["base_failed"] and not rows[i]["kept"] for i in (40, 41, 42, 45))
    assert all(rows[i]["kept"] for i in range(40))
    assert quality_rules.text_statistics("a# b b\na# b b\n \n")[:4] == (6, 8, 2, 1)
    assert quality_rules.text_statistics(" ".join("abcdefgh" * 2))[4] == 16


def test_small_groups_are_compared_with_their_language(spark):
    draw = random.Random(5)
    long_words = lambda: " ".join("".join(chr(0x4E00 + draw.randrange(3000)) for _ in range(25)) for _ in range(40))
    rows = [(i, _text(i, 120), "en", f"s{i % 3}") for i in range(150)]
    rows += [(i, long_words(), "zh", f"s{i % 3}") for i in range(150, 180)]
    rows += [(180, long_words(), "en", "s0")]
    table = spark.createDataFrame([(*row, *EXTRA) for row in rows], SCHEMA)
    kept = {r["doc_id"] for r in quality_rules.keep_sound(table, WorkTables(spark)).collect()}
    assert kept == set(range(180))


def test_rows_of_different_chains_meet_in_a_cell(spark):
    # Key 1 and 2 are large and mostly chain 100, key 3 is large and mixed, key 4 is small, key 5 has one chain.
    rows = [(key, value, 100 if value < 30 else value) for key in (1, 2) for value in range(35 + key)]
    rows += [(3, value, value % 7) for value in range(200, 230)] + [(4, 1, 100), (4, 500, 500)]
    rows += [(5, value, 100) for value in range(20)]
    work = WorkTables(spark, "cells")
    keyed = work.save(spark.createDataFrame(rows, "key long, line long, chain long"))
    dealt = cells.deal_chains(work.save(cells.merge_keys(keyed, "line", 8, work)), "line", 8, work).collect()
    members = {}
    for row in dealt:
        members.setdefault(row.cell, set()).add(row.line)
    met = {pair for cell in members.values() for pair in itertools.combinations(sorted(cell), 2)}
    for key in range(1, 6):
        chain = {value: chain for k, value, chain in rows if k == key}
        assert {(a, b) for a, b in itertools.combinations(sorted(chain), 2) if chain[a] != chain[b]} <= met
    assert max(map(len, members.values())) < 35


def test_large_keys_share_lines_between_their_cells(spark):
    rows = [(1, value, 400) for value in range(400)] + [(2, value, 50) for value in range(350, 400)]
    keyed = spark.createDataFrame(rows, "key long, line long, rows long")
    dealt = cells.deal_once(keyed, "line", 64, 8).collect()
    members = {}
    for row in dealt:
        members.setdefault(row.cell, set()).add(row.line)
    assert set().union(*members.values()) == set(range(400))
    assert len(members) == 7 and set.intersection(*members.values())
