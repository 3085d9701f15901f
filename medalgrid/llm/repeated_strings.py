"""Remove every 50-byte string that an earlier document already has, to the byte.

Two steps. A filter finds candidates: each 50-byte window has an anchor, the
24 bytes in it with the smallest hash, and only windows whose anchor occurs in
several documents go on. Stretches of such windows then meet in the anchor's
shard. Stretches that are equal as a whole are folded into one; the suffixes of
all others are put in order by their first 50 bytes (`suffix_order`), where equal
strings stand next to each other and the smallest document keeps them.

Defined results for odd input: a null text reads as an empty one; texts under
50 bytes are kept; a document without ``doc_id`` is kept whole and takes no part
in the comparison; repeats inside one document stay; rows that share a ``doc_id``
have to be copies of each other and are cut alike. What is left may end inside
a character, so it is binary. Columns besides ``doc_id`` and ``text`` are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from medalgrid.llm import exchange, textarrays
from medalgrid.llm.suffix_order import suffix_ranks

LENGTH = 50
ANCHOR = 24
BLOCK_BYTES = 4 << 20
#: Symbols whose suffixes are ordered at a time; one anchor's stretches stay together.
SORT_SYMBOLS = 1 << 16


def _stretches(piece: textarrays.Texts) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor, text, first byte in the slice, number of windows."""
    first = textarrays.full_windows(piece.bounds, LENGTH)
    if not len(first):
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.int64, np.int64, np.int64))
    anchors = textarrays.sliding_min(textarrays.byte_hashes(piece.data, ANCHOR), LENGTH - ANCHOR + 1)[first]
    opens = np.r_[True, (anchors[1:] != anchors[:-1]) | (first[1:] != first[:-1] + 1)]
    edges = np.searchsorted(first, piece.bounds[:-1])
    opens[edges[edges < len(first)]] = True
    runs = np.flatnonzero(opens)
    return anchors[runs], textarrays.owners(piece.bounds, first[runs]), first[runs], np.diff(np.r_[runs, len(first)])


_SEEDS = pa.schema([("shard", pa.int32()), *((n, pa.binary()) for n in ("anchors", "docs", "first", "sizes", "decided"))])
_SEEDS_DDL = "shard int, anchors binary, docs binary, first binary, sizes binary, decided binary"


def _send_anchors(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Anchors that a block knows from one document only have to ask the other blocks."""
    for ids, texts in exchange.text_blocks(batches, BLOCK_BYTES):
        parts = []
        for piece in textarrays.text_slices(texts):
            anchors, owner, first, sizes = _stretches(piece)
            parts.append((anchors, ids[piece.first + owner], first - piece.bounds[owner], sizes))
        anchors, docs, first, sizes = (np.concatenate(column) for column in zip(*parts))
        low, high = exchange.smallest_owner(anchors, docs)
        shared = high > low
        decided = exchange.merged_spans(docs[shared], first[shared], first[shared] + sizes[shared])
        sent = docs == low
        anchors, docs, first, sizes = (x[sent] for x in (anchors, docs, first, sizes))
        rows = zip(exchange.by_shard(shards, (anchors % np.uint64(shards)).astype(np.int64)), exchange.by_shard(shards, decided[0] % shards))
        columns = [
            {
                "shard": k,
                "anchors": (anchors[r] // np.uint64(shards)).astype(np.uint32).tobytes(),
                "docs": exchange.pack(docs[r]),
                "first": exchange.pack(first[r]),
                "sizes": exchange.pack(sizes[r]),
                "decided": exchange.pack_all(*(x[d] for x in decided)),
            }
            for k, (r, d) in enumerate(rows)
            if len(r) or len(d)
        ]
        yield pa.RecordBatch.from_pylist(columns, schema=_SEEDS)


def _shared_anchors(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Windows whose anchor occurs in more than one document.

    32 bits tell a shard's anchors apart; where two are taken for one, the next step gets a window in vain.
    """
    joined = {name: [v.as_py() for v in table.column(name)] for name in table.column_names[1:]}
    anchors = np.frombuffer(b"".join(joined["anchors"]), dtype=np.uint32)
    docs, first, sizes = (np.concatenate([exchange.unpack(v) for v in joined[n]]) for n in ("docs", "first", "sizes"))
    low, high = exchange.smallest_owner(anchors, docs)
    shared = high > low
    own = (docs[shared], first[shared], first[shared] + sizes[shared])
    decided = [exchange.unpack_all(v, 3) for v in joined["decided"]]
    return tuple(np.concatenate([x, *(d[k] for d in decided)]) for k, x in enumerate(own))


_TEXTS = pa.schema([("shard", pa.int32()), *((n, pa.binary()) for n in ("anchors", "docs", "first", "sizes", "strings", "decided"))])
_TEXTS_DDL = "shard int, anchors binary, docs binary, first binary, sizes binary, strings binary, decided binary"


def _marked(piece: textarrays.Texts, spans: pa.Array) -> np.ndarray:
    """Which bytes of a slice start a window that the filter let through."""
    edges = np.zeros(len(piece.data) + 1, dtype=np.int32)
    for k, begin in enumerate(piece.bounds[:-1]):
        flat = spans[piece.first + k].values.to_numpy()
        np.add.at(edges, begin + flat[::2], 1)
        np.add.at(edges, begin + flat[1::2], -1)
    return np.cumsum(edges[:-1]) > 0


def _send_stretches(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Send the text of candidate stretches; those that a block holds twice are folded there."""
    for batch in batches:
        batch = batch.filter(pc.is_valid(batch.column("spans")))
        ids, spans = batch.column("doc_id").to_numpy(), batch.column("spans")
        for piece in textarrays.text_slices(batch.column("text"), BLOCK_BYTES):
            anchors, owner, first, sizes = _stretches(piece)
            if not len(first):
                continue
            marked = _marked(piece, spans)[first]
            anchors, owner, first, sizes = (x[marked] for x in (anchors, owner, first, sizes))
            docs, ends = ids[piece.first + owner], first + sizes + LENGTH - 1
            low, _ = exchange.smallest_owner(textarrays.span_hashes(piece.data.astype(np.uint64) + np.uint64(1), first, ends), docs)
            inside, equal = first - piece.bounds[owner], docs > low
            decided = exchange.merged_spans(docs[equal], inside[equal], (inside + ends - first)[equal])
            data = piece.data.tobytes()
            kept = np.flatnonzero(~equal)
            rows = zip(
                exchange.by_shard(shards, (anchors[kept] % np.uint64(shards)).astype(np.int64)), exchange.by_shard(shards, decided[0] % shards)
            )
            columns = [
                {
                    "shard": k,
                    "anchors": anchors[r].tobytes(),
                    "docs": exchange.pack(docs[r]),
                    "first": exchange.pack(inside[r]),
                    "sizes": exchange.pack((ends - first)[r]),
                    "strings": b"".join([data[a:b] for a, b in zip(first[r].tolist(), ends[r].tolist())]),
                    "decided": exchange.pack_all(*(x[d] for x in decided)),
                }
                for k, (r, d) in enumerate((kept[r], d) for r, d in rows)
                if len(r) or len(d)
            ]
            yield pa.RecordBatch.from_pylist(columns, schema=_TEXTS)


def _later_windows(strings: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``strings`` that a string of a smaller document has too: (string, offset) arrays."""
    sizes = np.array([len(s) + 1 for s in strings])
    begins = np.cumsum(np.r_[0, sizes[:-1]])
    symbols = np.ones(int(sizes.sum()), dtype=np.int64)
    inside = np.ones(len(symbols), dtype=bool)
    inside[begins + sizes - 1] = False
    symbols[inside] = np.frombuffer(b"".join(strings), dtype=np.uint8).astype(np.int64) + 2
    string_of = np.repeat(np.arange(len(strings)), sizes)
    offset = np.arange(len(symbols)) - begins[string_of]
    order, ranks = suffix_ranks(symbols, LENGTH)
    order = order[offset[order] + LENGTH < sizes[string_of[order]]]
    new = np.r_[True, ranks[order[1:]] != ranks[order[:-1]]]
    docs = owners[string_of[order]]
    groups = np.flatnonzero(new)
    later = order[docs > np.repeat(np.minimum.reduceat(docs, groups), np.diff(np.r_[groups, len(docs)]))]
    return string_of[later], offset[later]


def _order_shard(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Spans of all strings in a shard that a smaller document has too."""
    joined = {name: [v.as_py() for v in table.column(name)] for name in table.column_names[1:]}
    anchors = np.frombuffer(b"".join(joined["anchors"]), dtype=np.uint64)
    docs, first, sizes = (np.concatenate([exchange.unpack(v) for v in joined[n]]) for n in ("docs", "first", "sizes"))
    ends = np.cumsum(sizes)
    data = b"".join(joined["strings"])
    strings = [data[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
    found = [exchange.unpack_all(v, 3) for v in joined["decided"]]

    # Equal stretches: the smallest document speaks for all, the others lose the whole stretch.
    known: dict[bytes, int] = {}
    kind = np.array([known.setdefault(s, len(known)) for s in strings], dtype=np.int64)
    distinct = list(known)
    owner = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(owner, kind, docs)
    equal = docs > owner[kind]
    found.append((docs[equal], first[equal], first[equal] + sizes[equal]))
    docs, first, kind, anchors_kept = docs[~equal], first[~equal], kind[~equal], anchors[~equal]

    # Anchors with several different stretches: order their suffixes.
    anchor = np.zeros(len(distinct), dtype=np.uint64)
    anchor[kind] = anchors_kept
    by_anchor = np.argsort(anchor, kind="stable")
    ranked = anchor[by_anchor]
    opens = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, dtype=np.int64)
    counts = np.diff(np.r_[opens, len(ranked)])
    occurrences = np.argsort(kind, kind="stable")
    bounds = np.searchsorted(kind[occurrences], np.arange(len(distinct) + 1))
    chunk: list[int] = []
    held = 0
    several = np.flatnonzero(counts > 1)
    for n, k in enumerate(several):
        group = by_anchor[opens[k] : opens[k] + counts[k]].tolist()
        chunk += group
        held += sum(len(distinct[s]) + 1 for s in group)
        if held >= SORT_SYMBOLS or n == len(several) - 1:
            at = np.array(chunk)
            string, offset = _later_windows([distinct[s] for s in chunk], owner[at])
            string = at[string]
            times = bounds[string + 1] - bounds[string]
            spread = np.repeat(bounds[string] - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum()) if len(times) else string
            own = occurrences[spread]
            start = first[own] + np.repeat(offset, times)
            found.append((docs[own], start, start + LENGTH))
            chunk, held = [], 0
    return tuple(np.concatenate(column) for column in zip(*found))


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, gone, runs, kept = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            starts, ends = exchange.flat_spans(spans)
            left = b"".join([data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])])
            total.append(len(data))
            gone.append(len(data) - len(left))
            runs.append(len(starts))
            kept.append(left)
        numbers = [pa.array(x, pa.int64()) for x in (total, gone, runs)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *numbers, pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the bytes left."""
    docs = docs.select("doc_id", "text")
    shards = exchange.shard_count(docs.sparkSession)
    anchors = docs.mapInArrow(lambda batches: _send_anchors(batches, shards), _SEEDS_DDL)
    candidates = exchange.with_spans(docs, exchange.ask_shards(anchors, _shared_anchors))
    # Documents without candidates are skipped in the task, not by a filter: so both joins read one shuffle of the texts.
    stretches = candidates.mapInArrow(lambda batches: _send_stretches(batches, shards), _TEXTS_DDL)
    answers = exchange.ask_shards(stretches, _order_shard)
    return exchange.with_spans(docs, answers).mapInArrow(
        _finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
