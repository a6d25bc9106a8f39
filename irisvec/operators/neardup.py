"""Near-duplicate vectors: every pair with cosine at least a threshold, exactly.

The items are dealt once into cells of equal size, stored in the shared
checkpoint folder. Each task takes one cell and reads half of the others,
block by block, so that every pair of cells meets once. No vector is copied
for a comparison, and a task holds one cell and one block, so disk grows
with the items and memory does not grow at all.

Most pairs are ruled out by a short sketch of each unit vector: its
coordinates along the main directions of the cell, and the length of what
is left. By the Cauchy-Schwarz inequality the product of two sketches is
never below the cosine, so no pair is lost. The others are scored in
double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from irisvec.session import ensure_worker_imports, new_work_dir
from irisvec.sources.storage import open_storage

PAIR_SCHEMA = T.StructType(
    [T.StructField("id_a", T.LongType()), T.StructField("id_b", T.LongType()), T.StructField("score", T.DoubleType())]
)

# Directions of a sketch.
DIRECTIONS = 64
# Sketches are 32-bit floats; their products are off by less than this.
SKETCH_ERROR = 1e-5
# Sketches multiplied with a block at a time.
SKETCH_ROWS = 2048
# Pairs whose vectors are held side by side, to compute their exact scores.
PAIR_CHUNK = 4096


def _runs(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (rows[start : start + SKETCH_ROWS] for start in range(0, len(rows), SKETCH_ROWS))


class _Rows:
    """A run of a cell's items: their ids, vectors and norms, and the place of the first one in the cell."""

    def __init__(self, batch: pa.RecordBatch, start: int):
        self.start = start
        self.ids = batch.column(0).to_numpy()
        self.X = pc.list_flatten(batch.column(1)).to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        self.norms = np.concatenate([np.linalg.norm(x.astype(np.float64), axis=1) for x in _runs(self.X)])

    def units(self) -> Iterator[np.ndarray]:
        for x, norm in zip(_runs(self.X), _runs(self.norms)):
            with np.errstate(invalid="ignore", divide="ignore"):
                yield np.nan_to_num(x / norm[:, None], posinf=0.0, neginf=0.0)  # a vector without direction pairs with none

    def directions(self) -> np.ndarray:
        """The directions along which these vectors are longest, as columns."""
        return np.linalg.eigh(sum(u.T @ u for u in self.units()))[1][:, -DIRECTIONS:]

    def sketch(self, directions: np.ndarray) -> np.ndarray:
        along = np.concatenate([u @ directions for u in self.units()])
        left = np.sqrt(np.maximum(1.0 - np.einsum("ij,ij->i", along, along), 0.0))
        return np.column_stack([along, left]).astype(np.float32)


def _read_runs(files: pafs.FileSystem, path: str, rows: int) -> Iterator[_Rows]:
    start = 0
    with files.open_input_file(path) as source:
        for batch in pq.ParquetFile(source).iter_batches(batch_size=rows):
            yield _Rows(batch, start)
            start += batch.num_rows


def _pairs(held: _Rows, sketch: np.ndarray, other: _Rows, other_sketch: np.ndarray, threshold: float, one_cell: bool):
    """Record batches of the pairs between two runs; within one cell each pair is taken in one order only."""
    for first in range(0, len(sketch), SKETCH_ROWS):
        ii, jj = np.nonzero(sketch[first : first + SKETCH_ROWS] @ other_sketch.T >= threshold - SKETCH_ERROR)
        ii += first
        if one_cell:
            ordered = held.start + ii < other.start + jj
            ii, jj = ii[ordered], jj[ordered]
        for at in range(0, len(ii), PAIR_CHUNK):
            i, j = ii[at : at + PAIR_CHUNK], jj[at : at + PAIR_CHUNK]
            dots = np.einsum("ij,ij->i", held.X[i].astype(np.float64), other.X[j].astype(np.float64))
            with np.errstate(invalid="ignore", divide="ignore"):
                score = dots / (held.norms[i] * other.norms[j])
            a, b = held.ids[i], other.ids[j]
            found = (score >= threshold) & (a != b)
            if found.any():
                columns = np.minimum(a, b)[found], np.maximum(a, b)[found], score[found]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=PAIR_SCHEMA.names)


def _cell_kernel(folder: str, held_rows: int, block_rows: int, threshold: float):
    """For each cell number: the pairs within the cell, and those with half of the other cells."""

    def kernel(batches):
        files, root = open_storage(folder)
        cells = sorted(f.path for f in files.get_file_info(pafs.FileSelector(root)) if f.path.endswith(".parquet"))
        n = len(cells)
        for cell in (c for batch in batches for c in batch.column(0).to_pylist() if c < n):
            # of an even number of cells, those half-way round meet from one side only
            steps = [step for step in range(n // 2 + 1) if 2 * step < n or cell < n // 2]
            for held in _read_runs(files, cells[cell], held_rows):
                directions = held.directions()
                sketch = held.sketch(directions)
                for step in steps:
                    for other in _read_runs(files, cells[(cell + step) % n], block_rows):
                        yield from _pairs(held, sketch, other, other.sketch(directions), threshold, step == 0)

    return kernel


def near_duplicates(
    items: DataFrame,
    threshold: float = 0.98,
    key: str = "id",
    vector: str = "vector",
    rows_per_cell: int = 16384,
    block_rows: int = 2048,
    split_over: int | None = None,
) -> DataFrame:
    """(id_a, id_b, score) for every pair of distinct items with cosine >= ``threshold``, id_a < id_b.

    A task compares one cell of about ``rows_per_cell`` items with blocks
    of ``block_rows`` others. A cell with more than ``split_over`` items
    (twice ``rows_per_cell`` by default) is held in parts.
    """
    spark = items.sparkSession
    ensure_worker_imports(spark)
    base = items.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    cells = max(1, math.ceil(base.count() / rows_per_cell))
    folder = new_work_dir(spark, "near-duplicate-cells")
    base.repartition(cells).write.option("maxRecordsPerFile", 0).parquet(folder)
    kernel = _cell_kernel(folder, split_over or 2 * rows_per_cell, block_rows, threshold)
    return spark.range(0, cells, 1, cells).mapInArrow(kernel, PAIR_SCHEMA)
