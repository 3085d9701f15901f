"""Compress vectors into short codes: one codebook entry for each part of a vector.

Components are scaled to whole numbers, so that results don't depend on how rows
fall into tasks. Codebooks start as the parts of the first vectors and are
refined by rounds of assignment and averaging. To assign parts, a block of rows
is dictionary-coded dimension by dimension: the squared differences of every
distinct number to all entries are tabulated once, and the distances of all
parts are sums of table rows.

Each round reads the vectors where they lie and sends one partial sum per
entry and task. Only the codebooks, whose size is fixed, pass the driver.

Defined results for odd input: null or empty vectors, and those with a null or
non-finite component, are left out; fewer vectors than entries give shorter
codebooks, none give none; repeated rows count as often as they occur; vectors
of different lengths raise an error; other columns pass through, and existing
columns named ``code`` or ``error`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medalgrid.llm.vectors import whole_vectors

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Rows whose distances to all entries are held at a time.
BLOCK_ROWS = 2048


def first_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, scale: int = SCALE) -> np.ndarray:
    """Parts of the usable vectors with the smallest ``vec_id``, as (part, entry, position)."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _ = whole_vectors(batch.column("embedding"), scale)
            yield batch.take(pa.array(rows))

    whole = vectors.select("vec_id", "embedding").mapInArrow(usable, vectors.select("vec_id", "embedding").schema)
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    _, matrix = whole_vectors(first.column("embedding").combine_chunks(), scale)
    if matrix.shape[1] % parts:
        raise ValueError(f"vectors can't be cut into {parts} equal parts")
    return matrix.reshape(len(matrix), parts, matrix.shape[1] // parts).transpose(1, 0, 2).copy()


def nearest_entries(matrix: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each row and part, the first of equals, and its squared distance."""
    parts, entries, width = codebooks.shape
    codes, errors = (np.empty((len(matrix), parts), dtype=np.int64) for _ in range(2))
    for part in range(parts):
        tables = []
        for position in range(width):
            distinct, places = np.unique(matrix[:, part * width + position], return_inverse=True)
            tables.append(((distinct[:, None] - codebooks[part, :, position]) ** 2, places))
        for start in range(0, len(matrix), BLOCK_ROWS):
            block = slice(start, start + BLOCK_ROWS)
            distances = np.zeros((len(matrix[block]), entries), dtype=np.int64)
            for squares, places in tables:
                distances += squares[places[block]]
            codes[block, part] = distances.argmin(axis=1)
            errors[block, part] = distances.min(axis=1)
    return codes, errors


def refine(vectors: DataFrame, codebooks: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Assign every part and move each used entry to the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(parts * entries, dtype=np.int64), np.zeros((parts * entries, width), dtype=np.int64)
        for batch in batches:
            _, matrix = whole_vectors(batch.column("embedding"), scale)
            if not len(matrix):
                continue
            codes, _ = nearest_entries(matrix, codebooks)
            cells = (codes + np.arange(parts) * entries).ravel()
            counts += np.bincount(cells, minlength=len(counts))
            np.add.at(totals, cells, matrix.reshape(-1, width))
        used = np.flatnonzero(counts)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(totals[used].ravel()), width).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), lists], names=["cell", "n", "total"])

    partial = vectors.select("embedding").mapInArrow(sums, "cell long, n long, total array<long>")
    totals = F.array(*(F.sum(F.col("total")[k]) for k in range(width)))
    moved = codebooks.copy()
    for cell, n, total in partial.groupBy("cell").agg(F.sum("n"), totals).collect():  # one row per entry at most
        moved[divmod(cell, entries)] = np.array(total) // n
    return moved


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks of all vectors, as whole numbers by (part, entry, position)."""
    codebooks = first_codebooks(vectors, parts, entries, scale)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = refine(vectors, codebooks, scale)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, scale: int = SCALE) -> DataFrame:
    """Add each usable vector's ``code``, one index per part, and its squared ``error``."""
    kept = [field for field in vectors.schema if field.name not in ("code", "error")]
    schema = T.StructType([*kept, T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, matrix = whole_vectors(batch.column("embedding"), scale)
            if not len(rows):
                continue
            codes, errors = nearest_entries(matrix, codebooks)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.astype(np.int32).ravel()), codes.shape[1]).cast(pa.list_(pa.int32()))
            columns = batch.select([field.name for field in kept]).take(pa.array(rows)).columns
            yield pa.RecordBatch.from_arrays([*columns, lists, pa.array(errors.sum(axis=1))], names=schema.names)

    return vectors.mapInArrow(encode, schema)
