"""Approximate summaries in bounded memory: frequent podiums and size quantiles."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medalgrid.session import cut_lineage


def _reduce(counts: dict, k: int) -> None:
    """Misra-Gries reduction: subtract the (k+1)-th largest counter, drop the non-positive."""
    if len(counts) <= k:
        return
    cut = heapq.nlargest(k + 1, counts.values())[-1]
    for key in [key for key, v in counts.items() if v <= cut]:
        del counts[key]
    for key in counts:
        counts[key] -= cut


def _summarise(keys: Sequence[str], k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        rows = 0
        for b in batches:
            rows += b.num_rows
            g = pa.Table.from_batches([b]).group_by(list(keys), use_threads=False).aggregate([([], "count_all")])
            cols = [g.column(c).to_pylist() for c in keys]
            for key, n in zip(zip(*cols), g.column("count_all").to_pylist()):
                counts[key] = counts.get(key, 0) + n
            _reduce(counts, k)
        out = {c: [key[i] for key in counts] + [None] for i, c in enumerate(keys)}
        out["count"] = list(counts.values()) + [rows]
        out["_total"] = [False] * len(counts) + [True]
        yield pa.RecordBatch.from_pydict(out)

    return run


def frequent_items(df: DataFrame, keys: Sequence[str], support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Groups of ``keys`` holding at least ``support`` of the rows, with lower-bound counts.

    Each task keeps a Misra-Gries summary of at most k = ceil(1/error)
    counters over its rows; the summaries are summed in one small shuffle and
    reduced once more (summaries are mergeable), so every estimate lies
    within [f - N/(k+1), f].  Groups are reported when their estimate
    reaches ``error * N``: all groups with ``f >= support * N`` qualify and
    no group with ``f < error * N`` does.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    k = math.floor(1 / error)
    schema = T.StructType(
        [df.schema[c] for c in keys]
        + [T.StructField("count", T.LongType()), T.StructField("_total", T.BooleanType())]
    )
    parts = cut_lineage(df.select(*keys).mapInArrow(_summarise(keys, k), schema))
    n = parts.filter(F.col("_total")).agg(F.sum("count")).first()[0] or 0
    merged = parts.filter(~F.col("_total")).groupBy(*keys).agg(F.sum("count").alias("count"))
    top = [r[0] for r in merged.select("count").orderBy(F.col("count").desc()).limit(k + 1).collect()]
    cut = top[k] if len(top) > k else 0
    est = (F.col("count") - F.lit(cut)).cast("bigint")
    return merged.select(*keys, est.alias("count")).filter(F.col("count") >= F.lit(error * n))


def size_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float] = (0.5, 0.9, 0.99),
                   accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles (rank error about 1/accuracy) per group."""
    q = F.percentile_approx(value, list(probs), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probs]
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("pages"), q.alias("_q")).select(
        group, "pages", *[F.col("_q")[i].cast("int").alias(nm) for i, nm in enumerate(names)]
    )
