"""Find benchmark passages in documents, small edits included.

Passages are looked for in overlapping pieces of 60 bytes, about ten words, so that
partial quotes count; passages under 120 bytes are looked for as a whole too. A piece of
m bytes is found where a stretch of the text can be turned into it with 5 % of m
edits at most. By the q-gram lemma such a stretch shares at least m + 1 - q (k + 1)
of the piece's q-grams, all near one diagonal of the alignment. Shared q-grams
are counted in overlapping diagonal bands, bands over that bound are aligned, and only
alignments within the budget count. Passages under 25 bytes have to stand in the text
exactly, as whole words. Case never counts, white space of any kind reads as a space.

The benchmark is the query set: it is read in blocks of bounded size, each of
which is compared with all documents.

Defined results for odd input: null or empty texts hold nothing; null passages
and those of white space only are found nowhere; a passage that is listed twice is found under both numbers. All input columns
pass through `find_passages`; one named ``item_ids`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medalgrid.llm import textarrays

Q = 12
EDIT_SHARE = 0.05
PIECE_BYTES = 60
#: Shorter passages are matched word for word.
MIN_BYTES = 25
#: Passage bytes that are sent to all tasks at a time.
BLOCK_BYTES = 2 << 20

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[textarrays.SPACE] = ord(" ")


class Passages(NamedTuple):
    """A block of passages: pieces with the places of their q-grams, ordered by hash, and the short ones."""

    ids: np.ndarray
    texts: list[np.ndarray]
    budgets: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray
    short: dict[str, list[int]]


def _folded(text: str) -> bytes:
    """Lower case, and white space as spaces."""
    return _FOLDED[np.frombuffer(pc.utf8_lower(text).as_py().encode(), dtype=np.uint8)].tobytes()


def _pieces(text: bytes) -> set[bytes]:
    starts = {*range(0, len(text) - PIECE_BYTES, PIECE_BYTES // 2), max(len(text) - PIECE_BYTES, 0)}
    return {text[k : k + PIECE_BYTES] for k in starts} | ({text} if len(text) < 2 * PIECE_BYTES else set())


def index_passages(items: list[tuple[int, str]]) -> Passages:
    """Cut passages into pieces and index their q-grams."""
    folded = [(number, _folded(text)) for number, text in items]
    short: dict[str, list[int]] = {}
    for number, text in folded:
        if len(text) < MIN_BYTES and text.strip():
            short.setdefault(" ".join(text.decode().split()), []).append(number)
    pieces = [(number, piece) for number, text in folded if len(text) >= MIN_BYTES for piece in sorted(_pieces(text))]
    texts = [np.frombuffer(piece, dtype=np.uint8) for _, piece in pieces]
    sizes = np.array([len(text) for text in texts], dtype=np.int64)
    grams = [textarrays.byte_hashes(text, Q) for text in texts]
    item = np.repeat(np.arange(len(texts)), np.array([len(g) for g in grams], dtype=np.int64))
    place = np.concatenate([np.zeros(0, dtype=np.int64), *(np.arange(len(g)) for g in grams)])
    grams = np.concatenate([np.zeros(0, dtype=np.uint64), *grams])
    order = np.argsort(grams, kind="stable")
    seen = np.zeros(1 << 22, dtype=bool)
    seen[grams >> np.uint64(42)] = True
    budgets = (EDIT_SHARE * sizes).astype(np.int64)
    return Passages(np.array([number for number, _ in pieces]), texts, budgets, grams[order], item[order], place[order], seen, short)


def _bands(piece: textarrays.Texts, known: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and first byte of the diagonal bands that share enough q-grams."""
    hashes = textarrays.byte_hashes(_FOLDED[piece.data], Q)
    at = np.flatnonzero(known.seen[hashes >> np.uint64(42)])
    low = np.searchsorted(known.grams, hashes[at], "left")
    times = np.searchsorted(known.grams, hashes[at], "right") - low
    hit = np.repeat(low - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum()) if len(at) else at
    item, start = known.item[hit], np.repeat(at, times)
    owner = textarrays.owners(piece.bounds, start)
    width = 2 * (known.budgets[item] + 1)
    # Diagonals count from a text's own start, less than an item's length below 0.
    diagonal = start - piece.bounds[owner] - known.place[hit] + (1 << 20)
    sizes = np.array([len(text) for text in known.texts])
    enough = np.maximum(sizes + 1 - Q * (known.budgets + 1), 1)
    found = []
    for shift in (0, 1):
        band = (diagonal + shift * width // 2) // width
        order = np.lexsort((band, item, owner))
        o, i, b = owner[order], item[order], band[order]
        first = np.flatnonzero(np.r_[True, (o[1:] != o[:-1]) | (i[1:] != i[:-1]) | (b[1:] != b[:-1])][: len(o)])
        dense = first[np.diff(np.r_[first, len(o)]) >= enough[i[first]]]
        w = width[order][dense]
        found.append((o[dense], i[dense], b[dense] * w - shift * w // 2 - (1 << 20)))
    return tuple(np.concatenate(column) for column in zip(*found))


def _aligned(piece: textarrays.Texts, owner: np.ndarray, item: np.ndarray, diagonal: np.ndarray, known: Passages) -> np.ndarray:
    """Which bands hold an alignment within the item's edit budget; all are aligned row by row together."""
    budget = known.budgets[item]
    sizes = np.array([len(known.texts[i]) for i in item])
    width = int((4 * budget + 3).max())
    rows = int(sizes.max())
    passages = np.zeros((rows, len(item)), dtype=np.uint8)
    for k, i in enumerate(item):
        passages[: sizes[k], k] = known.texts[i]
    begin, end = piece.bounds[owner], piece.bounds[owner + 1]
    columns = (begin + diagonal - budget)[:, None] + np.arange(width + rows)
    inside = (columns >= begin[:, None]) & (columns < end[:, None])
    text = np.where(inside, _FOLDED[piece.data[np.clip(columns, 0, len(piece.data) - 1)]], 0)
    steps = np.arange(width, dtype=np.int32)
    costs = np.zeros((len(item), width), dtype=np.int32)
    best = np.full(len(item), rows)
    for row in range(rows):
        costs += text[:, row : row + width] != passages[row][:, None]
        # A cell is reached from the row above (a byte left out) or from the left (a byte put in).
        previous = above if row else np.zeros_like(costs)
        costs[:, :-1] = np.minimum(costs[:, :-1], previous[:, 1:] + 1)
        costs = np.minimum.accumulate(costs - steps, axis=1) + steps
        above = costs.copy()
        done = sizes == row + 1
        best[done] = costs[done].min(axis=1)
    return best <= budget


def _short_passages(texts: pa.Array, short: dict[str, list[int]]) -> Iterator[tuple[int, int]]:
    """(text, number) for every short passage that stands in a text as whole words."""
    automaton = ahocorasick.Automaton()
    for passage in short:
        automaton.add_word(passage, passage)
    automaton.make_automaton()
    for k, text in enumerate(texts):
        words = " ".join((text.as_py() or "").split())
        for end, passage in automaton.iter(words):
            around = words[max(end - len(passage), 0) : end - len(passage) + 1] + words[end + 1 : end + 2]
            if not any(map(str.isalnum, around)):
                yield from ((k, number) for number in short[passage])


def passages_in(texts: pa.Array, known: Passages) -> list[set[int]]:
    """Numbers of the passages that each text holds."""
    found = [set() for _ in range(len(texts))]
    texts = pc.utf8_lower(texts)
    for piece in textarrays.text_slices(texts) if len(known.texts) else ():
        owner, item, diagonal = _bands(piece, known)
        for at in range(0, len(owner), 1024):
            part = slice(at, at + 1024)
            for o, i in zip(*(x[part][_aligned(piece, owner[part], item[part], diagonal[part], known)] for x in (owner, item))):
                found[piece.first + o].add(int(known.ids[i]))
    for text, number in _short_passages(texts, known.short) if known.short else ():
        found[text].add(number)
    return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    chosen = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    block, held = [], 0
    for row in chosen.toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text.encode())
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``item_ids``, the sorted numbers of the benchmark items that each text holds."""
    found = docs.withColumn("item_ids", F.array().cast("array<long>"))
    schema = T.StructType([*found.schema])
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index_passages(block))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                new = passages_in(batch.column("text"), shared.value)
                lists = [sorted({*old, *own}) for old, own in zip(batch.column("item_ids").to_pylist(), new)]
                at = batch.schema.get_field_index("item_ids")
                yield batch.set_column(at, "item_ids", pa.array(lists, pa.list_(pa.int64())))

        found = found.mapInArrow(run, schema)
    return found
