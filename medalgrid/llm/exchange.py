"""Compare fingerprints of a whole corpus in packed blocks.

A task folds the fingerprints of many texts into one block before it sends
anything: a passage that occurs in thousands of texts leaves each block once.
Blocks travel to shards, chosen by fingerprint, as a few binary columns instead
of one row per fingerprint; shards answer with spans of texts, which a join by
``doc_id`` brings back. The work of a shard is bounded by the number of
different fingerprints and of blocks, not by how often one of them occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalgrid.llm import textarrays

SPANS = "doc_id long, spans array<int>"


def shard_count(spark: SparkSession) -> int:
    """Shards follow the session's shuffle partitions, which follow the data."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as differences, equal bytes side by side, so that they compress well."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    steps = (steps << 1) ^ (steps >> 63)
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)
    steps = np.ascontiguousarray(planes.T).view(np.int64).ravel()
    return np.cumsum((steps >> 1) ^ -(steps & 1))


def pack_all(*columns: np.ndarray) -> bytes:
    """Columns of one length as one value."""
    return b"".join(map(pack, columns))


def unpack_all(data: bytes, n: int) -> tuple[np.ndarray, ...]:
    size = len(data) // n
    return tuple(unpack(data[k * size : (k + 1) * size]) for k in range(n))


def by_shard(shards: int, shard_of: np.ndarray) -> list[np.ndarray]:
    """Indices of the items of each shard, in their order."""
    if shards <= 1 << 16:
        shard_of = shard_of.astype(np.uint16)  # numpy sorts short numbers in linear time
    order = np.argsort(shard_of, kind="stable")
    return np.split(order, np.searchsorted(shard_of[order], np.arange(1, shards)))


def smallest_owner(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item, the smallest and the largest document that holds an equal key."""
    if not len(keys):
        return docs, docs
    order = np.argsort(keys)
    first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    sizes = np.diff(np.r_[first, len(keys)])
    low, high = np.empty_like(docs), np.empty_like(docs)
    low[order] = np.repeat(np.minimum.reduceat(docs[order], first), sizes)
    high[order] = np.repeat(np.maximum.reduceat(docs[order], first), sizes)
    return low, high


def merged_spans(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of one document that overlap or touch; ends are exclusive."""
    if not len(docs):
        return docs, starts, ends
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    # Documents are laid out one after the other, so a running maximum can't cross over.
    group = np.cumsum(np.r_[0, docs[1:] != docs[:-1]]) * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + group)
    opens = np.flatnonzero(np.r_[True, (starts + group)[1:] > reach[:-1]])
    closes = np.r_[opens[1:], len(docs)] - 1
    return docs[opens], starts[opens], reach[closes] - group[closes]


def span_rows(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """One row per document: its merged spans as a flat list start, end, start, end, ..."""
    docs, starts, ends = merged_spans(docs, starts, ends)
    first = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.zeros(0, dtype=np.int64)
    flat = np.stack([starts, ends], axis=1).astype(np.int32).ravel()
    lists = pa.ListArray.from_arrays(pa.array(np.r_[first, len(docs)] * 2, pa.int32()), pa.array(flat))
    return pa.RecordBatch.from_arrays([pa.array(docs[first], pa.int64()), lists], names=["doc_id", "spans"])


def part_of(docs: np.ndarray, parts: int) -> np.ndarray:
    """The part of the corpus that a document's answers are gathered in."""
    return (textarrays.mix(docs.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def ask_shards(blocks: DataFrame, answer: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """One row per document with the spans that all shards found in it.

    ``answer`` gives documents, starts and ends. They travel packed, one row per shard and
    part of the corpus, however many shards know something about a document.
    """
    parts = shard_count(blocks.sparkSession)

    def ask(table: pa.Table) -> pa.Table:
        found = merged_spans(*answer(table))
        rows = enumerate(by_shard(parts, part_of(found[0], parts)))
        packed = [{"part": k, "spans": pack_all(*(column[r] for column in found))} for k, r in rows if len(r)]
        textarrays.give_back_memory()
        return pa.Table.from_pylist(packed, schema=pa.schema([("part", pa.int32()), ("spans", pa.binary())]))

    def gather(table: pa.Table) -> pa.Table:
        found = zip(*(unpack_all(spans.as_py(), 3) for spans in table.column("spans")))
        return pa.Table.from_batches([span_rows(*map(np.concatenate, found))])

    return blocks.groupBy("shard").applyInArrow(ask, "part int, spans binary").groupBy("part").applyInArrow(gather, SPANS)


def with_spans(docs: DataFrame, answers: DataFrame) -> DataFrame:
    """Bring the shards' answers to their documents as a ``spans`` list, null where there are none."""
    return docs.join(answers.hint("shuffle_merge"), "doc_id", "left")


def flat_spans(spans: pa.Scalar) -> tuple[list[int], list[int]]:
    """Sorted, merged starts and ends of a ``spans`` value."""
    if not spans.is_valid or not len(spans.values):
        return [], []
    flat = spans.values.to_numpy()
    _, starts, ends = merged_spans(np.zeros(len(flat) // 2, dtype=np.int64), flat[::2], flat[1::2])
    return starts.tolist(), ends.tolist()


def text_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Documents with an identifier, as (ids, texts) of about ``size`` bytes of text each."""
    ids, texts, held = [], [], 0
    for batch in batches:
        batch = batch.filter(pc.is_valid(batch.column("doc_id")))
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
        at = 0
        while at < len(batch):
            done = int(sizes[at - 1]) if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + size - held, "right")))
            ids.append(batch.column("doc_id")[at:end].to_numpy())
            texts.append(batch.column("text")[at:end].cast(pa.large_string()))
            held += int(sizes[end - 1]) - done
            at = end
            if held >= size or at < len(batch):
                yield np.concatenate(ids), pa.concat_arrays(texts)
                ids, texts, held = [], [], 0
    if ids:
        yield np.concatenate(ids), pa.concat_arrays(texts)
    textarrays.give_back_memory()
