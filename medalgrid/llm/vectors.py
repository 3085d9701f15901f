"""Embedding columns as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Components stay below this, so that sums of their products are exact.
MAX_COMPONENT = 1 << 23


def whole_vectors(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` that hold a usable vector, and floor(scale * x) of their components.

    Null or empty vectors and vectors with a null, infinite or not-a-number component are left out.
    Vectors of different lengths, or components beyond `MAX_COMPONENT`, raise ``ValueError``.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy().astype(np.int64)
    values = pc.list_flatten(column).cast(pa.float64())
    values = np.asarray(pc.fill_null(values, np.nan), dtype=np.float64)
    bad = np.r_[0, np.cumsum(~np.isfinite(values))]
    ends = np.cumsum(sizes)
    whole = (sizes > 0) & (bad[ends] == bad[ends - sizes])
    rows = np.flatnonzero(whole)
    if not len(rows):
        return rows, np.zeros((0, 0), dtype=np.int64)
    if (sizes[rows] != sizes[rows[0]]).any():
        raise ValueError("vectors have to be of one length")
    matrix = np.floor(values[np.repeat(whole, sizes)] * scale).reshape(len(rows), -1)
    if np.abs(matrix).max() > MAX_COMPONENT:
        raise ValueError(f"scaled components have to stay within {MAX_COMPONENT}")
    return rows, matrix.astype(np.int64)
