"""Lexical search, token files and tokenizer alignment against plain computations (all texts are made up)."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from serialstore.llm import lexical_search, token_alignment, token_files
from serialstore.llm.token_ids import TextEncoder, byte_letters, default_tokenizer
from serialstore.session import WorkTables

WORDS = ["the", "of", "Maß", "naïve", "x1", "don't", "日本", "data", "Zebra", "zebra", "e", "ok."]
ODD = [None, "", "  ", "a  b", "<|endoftext|> ends", "tab\there\r\n", "▁ is no space", "ﬁne ½", "!? --", "😀" * 30, "aaaa" * 90]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    made = [" ".join(draw.choices(WORDS, k=draw.randint(1, 60))) for _ in range(60)]
    return [*made, *ODD, " ".join(draw.choices(WORDS, k=20_000)), made[3], made[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last row repeats the id and text of the one before; the other columns' names are taken by the operators, too.
    rows = [(100 - min(i, len(texts) - 2), text, "x", 1.5, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, row double, link int").repartition(3)


def test_words_are_encoded_like_whole_texts():
    from tokenizers import Tokenizer

    draw = random.Random(1)
    parts = [*WORDS, " ", "\n", "\t", "'s", ",", "..", "\r", "²", "́", "<|endoftext|>"]
    for special in (True, False):
        encoder, plain = TextEncoder(default_tokenizer(), special), Tokenizer.from_file(default_tokenizer())
        plain.encode_special_tokens = not special
        for _ in range(3000):
            text = "".join(draw.choices(parts, k=draw.randint(0, 8)))
            assert np.frombuffer(encoder(text), encoder.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids


def ranked(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Every document scored for every query."""
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(low)))
    counted = [(doc_id, split(text)) for doc_id, text in docs if split(text)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counted) + 1)))
    rows = []
    for item_id, text in queries:
        asked = {t: (times, weight(t)) for t, times in split(text).items()}
        scores = []
        for doc_id, c in counted:
            m = 75 + 25 * sum(c.values()) * n // total
            scores.append((-sum(q * w * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, (q, w) in asked.items()), doc_id))
        rows += [(item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("block", [2_000, 3])
def test_search_finds_the_highest_scores(spark, docs, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", block)
    monkeypatch.setattr(lexical_search, "FIRST_BUCKET", 10)
    monkeypatch.setattr(lexical_search, "FOCUS", 3)
    items = [(1, "The data of the zebra, naïve!"), (2, None), (3, "nowhere"), (4, "日本 x1 x1 e ok"), (5, " ".join(WORDS)), (5, "of")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    found = lexical_search.rank_documents(docs, queries, WorkTables(spark), k=7)
    assert sorted(map(tuple, found.collect())) == ranked([(r.doc_id, r.text) for r in docs.collect()], items, 7)
    assert lexical_search.rank_documents(docs.limit(0), queries, WorkTables(spark)).count() == 0
    assert lexical_search.rank_documents(docs, queries.limit(0), WorkTables(spark)).count() == 0


def test_token_files_give_back_every_document(spark, docs, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_DOCUMENTS", 7)
    path, tokenizer = str(tmp_path / "tokens"), Tokenizer.from_file(default_tokenizer())
    token_files.write_token_files(docs, path, default_tokenizer(), WorkTables(spark))
    expected, start = [], 0
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    digest = lambda rows: sorted((r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in rows.collect())
    assert digest(token_files.read_token_files(spark, path)) == expected
    assert digest(token_files.read_token_files(spark, path, [97, 60, -1])) == [row for row in expected if row[0] in (97, 60)]
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), default_tokenizer(), WorkTables(spark))
    assert digest(token_files.read_token_files(spark, str(tmp_path / "none"))) == []


def aligned(texts: list[str | None], piece_path: str) -> list[tuple]:
    """Alignment by comparing byte ranges token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=piece_path)
    a.encode_special_tokens, byte = True, {letter: n for n, letter in byte_letters().items()}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids: list[int], spell) -> list[tuple[int, int, int]]:
        ends = np.cumsum([len(spell(i)) for i in ids]).tolist()
        return list(zip(ids, [0, *ends], ends, strict=False))

    found = []
    for text in texts:
        one = spans(a.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(byte[c] for c in a.id_to_token(i))) if text else []
        two = spans(b.encode(text), piece) if text else []
        if not text or b"".join(piece(i) for i, *_ in two) != f" {text}".encode():
            found.append(None)
            continue
        links = [(i, j) for i, s, e in one for j, t, f in two if s < f and t < e] if len(one) < 2_000 else None
        groups, last = [], 0
        for end in sorted({e for *_, e in one} & {e for *_, e in two}):
            groups.append([",".join(str(i) for i, _, e in tokens if last < e <= end) for tokens in (one, two)])
            last = end
        found.append((len(one), len(two), len(groups), links, hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()))
    counts = Counter(link for text in found if text for link in text[3])
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    score = lambda links: (len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
    return [(*text[:3], *score(text[3]), text[4]) if text else (0, 0, 0, 0, 0, 0, "") for text in found]


@pytest.mark.parametrize("common", [1 << 20, 5, 0])
def test_alignment_equals_the_overlap_of_byte_ranges(spark, texts, common):
    piece_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    short = [text for text in texts if len(text or "") < 5_000]
    table = spark.createDataFrame(list(enumerate(short)), "doc_id long, text string")
    rows = token_alignment.align_tokenizers(table, default_tokenizer(), piece_path, WorkTables(spark), common)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = [tuple(r[name] for name in names) for r in sorted(rows.collect(), key=lambda r: r.doc_id)]
    assert found == aligned(short, piece_path)
    empty = token_alignment.align_tokenizers(table.limit(0), default_tokenizer(), piece_path, WorkTables(spark), common)
    assert empty.count() == 0


def test_alignment_holds_a_small_part_of_the_texts_in_memory():
    paths = (default_tokenizer(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["several plain words follow each other here " * 50] * 800
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    token_alignment.vocabularies(*paths)
    tracemalloc.start()
    try:
        assert sum(rows.num_rows for rows in token_alignment.align_batches(iter([batch]), paths)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()
