"""Group near-duplicate documents: MinHash candidates, exact links, components.

A document's set holds its distinct shingles (runs of words), A to Z in lower case. Two
documents are linked when 80 % or more of their joint shingles are common.

150 universal hash functions give each set 150 minima, in 30 bands of 5; a pair
at 80 % misses all bands with a chance under 1 in 100,000. Documents with equal
sets are one class from the start. In each band, classes with equal minima are
compared with the smallest and the next smaller one, on their full sets. Where
that leaves a band's classes in several components, all pairs across these
components are compared too, so no link is lost and large groups of copies
never give all their pairs.

Defined results for odd input: a null text or one without words has an empty
set and is linked with nothing; a text shorter than a shingle has all its words
as its only one; a document without ``doc_id`` stays alone, with a null component, and
is kept; rows that share a ``doc_id`` have to be copies of each other. Only ``doc_id``
and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalgrid.llm import textarrays
from medalgrid.llm.components import components
from medalgrid.session import cut_lineage

SHINGLE = 5
MIN_PERCENT = 80
BANDS = 30
ROWS = 5
#: Documents of a band that are compared as one block, and shingles at a time.
BLOCK = 256
COLUMNS = 1 << 14

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By slice: first text, all distinct shingles text by text, and each text's bounds in them."""
    for piece in textarrays.text_slices(texts):
        words = textarrays.words_of(piece._replace(data=_LOWER[piece.data]))
        sizes = np.diff(words.bounds)
        short = (sizes > 0) & (sizes < width)
        first = np.r_[textarrays.full_windows(words.bounds, width), words.bounds[:-1][short]]
        owner = textarrays.owners(words.bounds, first)
        shingles = textarrays.span_hashes(words.hashes, first, np.minimum(first + width, words.bounds[owner + 1]))
        order = np.lexsort((shingles, owner))
        shingles, owner = shingles[order], owner[order]
        new = np.r_[True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])][: len(order)]
        shingles, owner = shingles[new], owner[new]
        yield piece.first, shingles, np.searchsorted(owner, np.arange(len(sizes) + 1))


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = len(batch)
        sizes, total, crossed = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.uint64)
        keys = np.zeros((n, BANDS), dtype=np.uint64)
        for first, shingles, bounds in _sets(batch.column("text"), width):
            filled = np.flatnonzero(np.diff(bounds))
            if not len(filled):
                continue
            at, starts = first + filled, bounds[filled]
            sizes[at] = np.diff(bounds)[filled]
            total[at] = np.add.reduceat(shingles, starts)
            crossed[at] = np.bitwise_xor.reduceat(shingles, starts)
            hashed = np.empty_like(shingles)
            for k in range(BANDS * ROWS):
                np.multiply(shingles, _FACTORS[k], out=hashed)
                hashed += _OFFSETS[k]
                keys[at, k // ROWS] = textarrays.mix(keys[at, k // ROWS] ^ np.minimum.reduceat(hashed, starts)) + np.uint64(k)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(keys.view(np.int64).ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(total.view(np.int64)), pa.array(crossed.view(np.int64)), lists],
            names=["doc_id", "n_shingles", "total", "crossed", "bands"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [b""] * len(batch)
        for first, shingles, bounds in _sets(batch.column("text"), width):
            for k in range(len(bounds) - 1):
                sets[first + k] = shingles[bounds[k] : bounds[k + 1]].tobytes()
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            left, right = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
            common = len(left) + len(right) - len(np.union1d(left, right))
            keep.append(100 * common >= MIN_PERCENT * (len(left) + len(right) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _named_sets(named: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Full shingle sets of the documents in ``named``."""
    chosen = docs.join(named.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return cut_lineage(chosen.mapInArrow(lambda batches: _full_sets(batches, width), "doc_id long, shingles binary"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links among candidate pairs (a, b), decided on full shingle sets."""
    joined = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return cut_lineage(joined.select("a", "b", "left", "right").mapInArrow(_similar, "a long, b long"))


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set."""
    sides = [(np.concatenate(side), np.repeat(np.arange(len(side)), [len(x) for x in side])) for side in (left, right)]
    both = np.intersect1d(sides[0][0], sides[1][0])
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, len(both), COLUMNS):
        part = both[at : at + COLUMNS]
        tables = []
        for (shingles, owner), n in zip(sides, counts.shape):
            column = np.minimum(np.searchsorted(part, shingles), len(part) - 1)
            hit = part[column] == shingles
            table = np.zeros((n, len(part)), dtype=np.float32)
            table[owner[hit], column[hit]] = 1
            tables.append(table)
        counts += tables[0] @ tables[1].T
    return counts


def _links_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between two blocks of one band, among documents of different components."""
    for batch in batches:
        found = [np.zeros((0, 2), dtype=np.int64)]
        for row in batch.to_pylist():
            sides = [[np.frombuffer(x["shingles"], dtype=np.uint64) for x in row[side]] for side in ("left", "right")]
            ids, groups = ([np.array([x[k] for x in row[side]]) for side in ("left", "right")] for k in ("class_id", "component"))
            sizes = np.add.outer(*[np.array([len(x) for x in side]) for side in sides])
            common = _common(*sides)
            linked = (100 * common >= MIN_PERCENT * (sizes - common)) & (groups[0][:, None] != groups[1])
            at = np.nonzero(linked)
            found.append(np.stack([ids[0][at[0]], ids[1][at[1]]], axis=1))
        links = np.concatenate(found)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def _links_across(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components that share a band, from ``band``, ``class_id`` and ``component``.

    Members outside a band's largest component are compared with all others, a
    block of documents at a time, so that no pair becomes a row.
    """
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    bands = sizes.groupBy("band").agg(F.max_by("component", "n").alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts"))
    left = cut_lineage(placed.join(bands.where("parts > 1"), "band"))
    block = F.pmod(F.xxhash64("class_id"), F.ceil(F.col("n") / BLOCK))
    member = F.collect_list(F.struct("class_id", "component", "shingles"))
    held = left.join(sets.toDF("class_id", "shingles"), "class_id").withColumn("block", block)
    every = held.groupBy("band", "block").agg(member.alias("right")).drop("block")
    outside = held.where("component != main").groupBy("band", "block").agg(member.alias("left")).drop("block")
    return cut_lineage(outside.join(every, "band").select("left", "right").mapInArrow(_links_of_blocks, "a long, b long").distinct())


def link_near_duplicates(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (its smallest document) and ``kept`` for every document.

    ``width`` is the number of words in a shingle.
    """
    docs = docs.select("doc_id", "text")
    sketches = cut_lineage(docs.mapInArrow(lambda batches: _sketch(batches, width), "doc_id long, n_shingles long, total long, crossed long, bands array<long>"))
    same = ["n_shingles", "total", "crossed"]
    classes = cut_lineage(
        sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy(*same)
        .agg(F.min("doc_id").alias("class_id"), F.any_value("bands").alias("bands"))
    )
    in_band = classes.select(F.explode("bands").alias("band"), "class_id")
    shared = in_band.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    members = cut_lineage(in_band.join(shared.select("band", "low"), "band"))

    # Every class of a band against the smallest one and against some neighbour below it.
    spread = F.pmod(F.xxhash64("class_id"), F.lit(64))
    nearby = members.groupBy("band", spread.alias("part")).agg(F.min("class_id").alias("near"))
    star = members.select(F.col("class_id").alias("a"), F.col("low").alias("b"))
    local = members.withColumn("part", spread).join(nearby, ["band", "part"]).select(F.col("class_id").alias("a"), F.col("near").alias("b"))
    tested = cut_lineage(star.union(local).where("a > b").distinct())
    sets = _named_sets(members.select(F.col("class_id").alias("doc_id")), docs, width)
    links = _confirmed(tested, sets)
    grouped = cut_lineage(components(links))

    # Bands that still hold several components: all pairs across these.
    placed = members.join(grouped.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "band", "class_id", F.coalesce("component", "class_id").alias("component")
    )
    more = _links_across(placed, sets)
    if not more.isEmpty():
        grouped = components(links.union(more))

    classes = classes.select(*same, "class_id").join(grouped.withColumnRenamed("node", "class_id"), "class_id", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component", "class_id")).otherwise(F.col("doc_id"))
    return sketches.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.coalesce(component == F.col("doc_id"), F.lit(True))).alias("kept")
    )
