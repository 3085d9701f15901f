"""Vector codes and hard negatives against plain loops, token counts against the tokenizer library.

Vectors and texts are made up for the tests; some are deliberately odd.
"""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medalgrid.llm import hard_negatives, queries, token_counts, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def _vectors(n: int = 400, width: int = 8) -> list[tuple]:
    """Random vectors, a tight group of a third of them, equal vectors, and rows without a usable vector."""
    rng = np.random.default_rng(3)
    matrix = rng.normal(0, 0.3, (n, width))
    matrix[: n // 3] = matrix[0] + rng.normal(0, 0.01, (n // 3, width))
    matrix[50:60] = matrix[50]
    matrix[61] = 0
    rows = [(k, np.float32(v).tolist(), None if k % 41 == 3 else k % 4, "clash") for k, v in enumerate(matrix)]
    odd = [None, [], [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1)]
    return rows + [(n + k, v, 1, None) for k, v in enumerate(odd)]


def _scaled(rows: list[tuple], scale: int) -> dict[int, list[int]]:
    usable = lambda v: bool(v) and all(x is not None and math.isfinite(x) for x in v)
    return {k: [math.floor(x * scale) for x in v] for k, v, *_ in rows if usable(v)}


@pytest.mark.parametrize("references", [1, 16])
def test_hard_negatives_against_a_loop(spark, monkeypatch, references):
    monkeypatch.setattr(hard_negatives, "REFERENCES", references)
    monkeypatch.setattr(hard_negatives, "TILE", 16)
    monkeypatch.setattr(hard_negatives, "HELD", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 30)
    rows = _vectors()
    vectors, labels = _scaled(rows, 256), {k: label for k, _, label, _ in rows}
    vectors = {k: v for k, v in vectors.items() if labels[k] is not None}
    want = set()
    for a in (k for k in vectors if k % 5 == 0):
        score = {k: sum(x * y for x, y in zip(vectors[a], v)) for k, v in vectors.items() if k != a}
        ranked = sorted(score, key=lambda k: (-score[k], k))
        for p in [k for k in ranked if labels[k] == labels[a]][:5]:
            fits = [k for k in ranked if labels[k] != labels[a] and 50 * score[p] <= 100 * score[k] <= 95 * score[p]]
            want |= {(a, p, r + 1, k, score[p], score[k]) for r, k in enumerate(fits[:3])}
    table = spark.createDataFrame([*rows, rows[7], rows[10]], VECTORS).repartition(5)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(want) > 100
    assert set(map(tuple, got)) == want


def test_tiles_are_skipped_only_where_no_score_fits():
    rng = np.random.default_rng(1)
    anchors, rows, references = (rng.normal(0, 100, (n, 6)).round() for n in (40, 64, 5))
    rows[32:] = rows[32] + rng.integers(-3, 3, (32, 6))
    references[0] = rows[32]
    references /= np.linalg.norm(references, axis=1)[:, None]
    norm = lambda m: np.linalg.norm(m, axis=1)
    angles = hard_negatives._angles(anchors, norm(anchors), references)
    for tile in (rows[:32], rows[32:]):
        low, high = hard_negatives._score_bounds(angles, norm(anchors), hard_negatives._angles(tile, norm(tile), references), norm(tile))
        scores = anchors @ tile.T
        assert (low <= scores.min(axis=1)).all() and (high >= scores.max(axis=1)).all()
    assert (high - low < 0.2 * norm(anchors) * norm(tile).max()).any()


def test_vector_codes_against_a_loop(spark):
    rows = _vectors()
    vectors = _scaled(rows, 1024)
    parts = {k: [v[i : i + 2] for i in range(0, 8, 2)] for k, v in vectors.items()}
    books = [[parts[k][i] for k in sorted(parts)[:16]] for i in range(4)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(3):
        for i, book in enumerate(books):
            members: dict[int, list] = {}
            for v in parts.values():
                members.setdefault(nearest(v[i], book), []).append(v[i])
            books[i] = [[sum(c) // len(c) for c in zip(*members[e])] if e in members else book[e] for e in range(16)]
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    learned = vector_codes.learn_codebooks(table, entries=16, rounds=3)
    assert learned.tolist() == books
    encoded = vector_codes.encode_vectors(table, learned)
    assert encoded.columns == ["vec_id", "embedding", "label", "code", "error"]
    got = {row.vec_id: (row.code, row.error) for row in encoded.collect()}
    codes = {k: [nearest(p, book) for p, book in zip(v, books)] for k, v in parts.items()}
    assert got == {k: (codes[k], sum(distance(p, book[e]) for p, book, e in zip(v, books, codes[k]))) for k, v in parts.items()}


def test_tables_without_usable_vectors(spark):
    for rows in ([], _vectors()[-5:]):
        table = spark.createDataFrame(rows, VECTORS)
        assert hard_negatives.mine_hard_negatives(table, F.lit(True)).collect() == []
        codebooks = vector_codes.learn_codebooks(table)
        assert not codebooks.size and vector_codes.encode_vectors(table, codebooks).collect() == []


def test_code_report(spark, odd):
    report = queries.compress_vectors(spark, odd).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()}
    sums: dict = {}
    for row in report:
        assert len(row.code) == 8 and len(row.codebooks_sha256) == 64
        sums[labels[row.vec_id]] = sums.get(labels[row.vec_id], 0) + row.error
    assert all(row.label_error == sums[labels[row.vec_id]] for row in report) and None in sums


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts() -> list[str | None]:
    rng = random.Random(7)
    bits = ["a", "b", "the", " of", "'s", "'ll", "'", "'re", "s", "e", " ", "  ", "\n", "\t", "1", "½", "é", "中", "文", "　", "́", "😀", "!", "<|endoftext|>", "<|end"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    long = ["a" * 5003, "ab" * 9001, "=" * 9999, "中文字典的" * 3000, "x" + " " * 7000 + "y", "\n" * 5000 + "a", "".join(rng.choice("ACGT") for _ in range(50_000))]
    return [None, "", *texts, *long]


@pytest.mark.parametrize("rounds", [token_counts.ROUNDS, 0])
def test_token_counts_against_the_library(spark, monkeypatch, tokenizer_path, rounds):
    library, texts = Tokenizer.from_file(tokenizer_path), _texts()
    want = [(k, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in enumerate(texts)]
    if rounds:
        table = spark.createDataFrame([*enumerate(texts), (5, texts[5])], "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))
        got = token_counts.count_tokens(table.repartition(4), tokenizer_path).collect()
        assert sorted(map(tuple, got)) == sorted([*want, want[5]])
    else:  # very long words are walked chunk by chunk
        monkeypatch.setattr(token_counts, "ROUNDS", rounds)
        counter = token_counts.TokenCounter(token_counts.read_tokenizer(tokenizer_path))
        data = [(t or "").encode() for t in texts]
        counts = counter.count(np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)]))
        assert counts.tolist() == [n for *_, n in want]


def test_no_documents_no_counts(spark, tokenizer_path):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path).collect() == []
