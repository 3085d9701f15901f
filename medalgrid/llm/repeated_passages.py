"""Remove passages of 13 words or more that an earlier document already has.

Seed and extend: each run of 13 words has an anchor, the 7 words in it whose hash
is smallest (winnowing), so equal passages share anchors wherever they stand.
Documents are joined on anchors. A joined anchor is extended to both sides by
comparing the 13-word frames around it, from the one that ends with it to the
one that starts with it; frames that match are merged into maximal repeats.

Defined results for odd input: a null or empty text has no words and keeps
nothing; a document without ``doc_id`` is kept whole and takes no part in the
comparison; repeats inside one document stay; rows that share a ``doc_id`` have to be
copies of each other, and all of them keep the same words. Columns besides
``doc_id`` and ``text`` are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from medalgrid.llm import exchange, textarrays

FRAME = 13
ANCHOR = 7
#: Bytes of text that a task folds into one block.
BLOCK_BYTES = 4 << 20


def _frames(ids: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Hash, anchor, document and first word of every frame of a block."""
    parts = []
    for piece in textarrays.text_slices(texts):
        words = textarrays.words_of(piece)
        first = textarrays.full_windows(words.bounds, FRAME)
        if not len(first):
            continue
        at = np.arange(len(words.hashes) - ANCHOR + 1)
        anchors = textarrays.sliding_min(textarrays.span_hashes(words.hashes, at, at + ANCHOR), FRAME - ANCHOR + 1)
        owner = textarrays.owners(words.bounds, first)
        parts.append(
            (
                textarrays.span_hashes(words.hashes, first, first + FRAME),
                anchors[first],
                ids[piece.first + owner],
                first - words.bounds[owner],
            )
        )
    if not parts:
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _send(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Decide what a block can decide alone; send the frames of its smallest owners to the anchors' shards."""
    for ids, texts in exchange.text_blocks(batches, BLOCK_BYTES):
        frames, anchors, docs, first = _frames(ids, texts)
        owner, _ = exchange.smallest_owner(frames, docs)
        repeated = docs > owner
        decided = exchange.merged_spans(docs[repeated], first[repeated], first[repeated] + FRAME)
        frames, anchors, docs, first = (x[~repeated] for x in (frames, anchors, docs, first))
        joined = (anchors[1:] == anchors[:-1]) & (docs[1:] == docs[:-1]) & (first[1:] == first[:-1] + 1)
        runs = np.flatnonzero(np.r_[True, ~joined]) if len(frames) else np.zeros(0, dtype=np.int64)
        sizes = np.diff(np.r_[runs, len(frames)])
        shard_of = (anchors[runs] % np.uint64(shards)).astype(np.int64)
        rows = zip(
            exchange.by_shard(shards, shard_of),
            exchange.by_shard(shards, np.repeat(shard_of, sizes)),
            exchange.by_shard(shards, decided[0] % shards),
        )
        columns = [
            {
                "shard": k,
                "docs": exchange.pack(docs[runs[r]]),
                "first": exchange.pack(first[runs[r]]),
                "sizes": exchange.pack(sizes[r]),
                "frames": frames[f].tobytes(),
                "decided": exchange.pack_all(*(x[d] for x in decided)),
            }
            for k, (r, f, d) in enumerate(rows)
            if len(r) or len(d)
        ]
        yield pa.RecordBatch.from_pylist(columns, schema=_BLOCK)


_BLOCK = pa.schema([("shard", pa.int32()), *((n, pa.binary()) for n in ("docs", "first", "sizes", "frames", "decided"))])
_BLOCK_DDL = "shard int, docs binary, first binary, sizes binary, frames binary, decided binary"


def _answer(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Extend the anchors of one shard against each other; return spans that a smaller document has too.

    Equal frames have equal anchors, so their whole 64-bit hashes tell them apart, also around one frequent anchor.
    """
    joined = {name: [v.as_py() for v in table.column(name)] for name in table.column_names[1:]}
    whole = lambda name: np.concatenate([exchange.unpack(v) for v in joined[name]])
    sizes = whole("sizes")
    frames = np.frombuffer(b"".join(joined["frames"]), dtype=np.uint64)
    docs, runs = np.repeat(whole("docs"), sizes), whole("first")
    first = np.repeat(runs - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(len(frames)) if len(sizes) else runs
    owner, _ = exchange.smallest_owner(frames, docs)
    found = docs > owner
    decided = [exchange.unpack_all(v, 3) for v in joined["decided"]]
    spans = [np.concatenate([own, *(d[k] for d in decided)]) for k, own in enumerate((docs[found], first[found], first[found] + FRAME))]
    return tuple(spans)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, gone, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            starts, ends = exchange.flat_spans(spans)
            total.append(len(words))
            if starts:
                keep = np.ones(len(words), dtype=bool)
                for start, end in zip(starts, ends):
                    keep[start:end] = False
                words = list(compress(words, keep.tolist()))
            gone.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed`` and ``kept_text``, its other words joined by spaces."""
    docs = docs.select("doc_id", "text")
    shards = exchange.shard_count(docs.sparkSession)
    blocks = docs.mapInArrow(lambda batches: _send(batches, shards), _BLOCK_DDL)
    answers = exchange.ask_shards(blocks, _answer)
    return exchange.with_spans(docs, answers).mapInArrow(_finish, "doc_id long, n_words long, n_removed long, kept_text string")
