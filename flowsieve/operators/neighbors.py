"""k-nearest-neighbour joins in Euclidean space, over an index of blocks.

The index rows are written once to the shared folder, in blocks of nearby rows: a tree of
median cuts along the leading principal directions.  A task takes some query rows and reads
the blocks it needs, so no row is sent to a task for each block it meets, and a task holds
two blocks at a time, whatever the data size.

The projected rows of a block lie in a box, and projecting never lengthens a distance.  So a
block can be left out for a query whose k neighbours so far are nearer than the box.  The exact
join looks into all other blocks, the approximate one into a few of the nearest.  Where no
box can be left out the exact join compares all pairs, as exact neighbours may need.

Distances are screened with the dot-product form and then recomputed exactly for the
candidates, so duplicate vectors are at exactly 0 and ties are broken by the neighbour's id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from flowsieve.session import run_dir

BLOCK_ROWS = 4096
#: Rows, chosen by a hash of their ids, that the cuts between blocks are taken from.  All rows are indexed.
SAMPLE_ROWS = 40_000
#: Principal directions that tell blocks apart.
DIRECTIONS = 16
#: Relative error of screened squared distances, at most.
SLACK = 1e-11
PAIRS = "query_id long, neighbor_id long, distance double"


@dataclass
class BlockIndex:
    """Rows in blocks, written to ``path``, and the boxes (``low`` to ``high``) around their projections."""
    path: str
    id_col: str
    features: list[str]
    center: np.ndarray
    directions: np.ndarray
    cuts: list[tuple[int, float, int, int]]
    blocks: int = 1
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    def projected(self, x: np.ndarray) -> np.ndarray:
        return (x - self.center) @ self.directions.T

    def block_of(self, ids: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The block of each row, by following the cuts."""
        at, places = np.zeros(len(ids), np.int32), np.column_stack([self.projected(x), ids])
        for node, (axis, value, below, above) in enumerate(self.cuts):
            here = np.flatnonzero(at == node)
            at[here] = np.where(places[here, axis] < value, below, above)
        return -1 - at if self.cuts else at

    def read(self, block: int, more: Sequence[str] = ()) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Ids, features and ``more`` columns of a block's rows."""
        files, folder = pyarrow.fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(pyarrow.fs.FileSelector(f"{folder}/block={block}", allow_not_found=True))
        names = [self.id_col, *self.features, *more]
        parts = [pq.ParquetFile(files.open_input_file(f.path)).read(names) for f in found if f.path.endswith(".parquet")]
        if not parts:
            return np.zeros(0, np.int64), np.zeros((0, len(self.features))), [np.zeros(0) for _ in more]
        rows = pa.concat_tables(parts)
        ids, *values = [rows.column(name).to_numpy() for name in names]
        return ids, matrix(values[:len(self.features)], len(ids)), values[len(self.features):]


def matrix(columns: Sequence[np.ndarray], rows: int) -> np.ndarray:
    out = np.empty((rows, len(columns)))
    for k, column in enumerate(columns):
        out[:, k] = column
    return out


def _cut(places: np.ndarray, most: float) -> list[tuple[int, float, int, int]]:
    """Cuts (axis, value, node below, node above) into parts of at most ``most`` rows; block b is node -1 - b.

    The last axis, the ids, parts rows that are equal in all others.
    """
    cuts, blocks = [], 0
    waiting = [(np.arange(len(places)), None, 0)]
    while waiting:
        rows, parent, side = waiting.pop(0)
        here = places[rows]
        spread = here[:, :-1].std(0) if len(rows) > 1 else np.zeros(1)
        spread[np.ptp(here[:, :-1], 0) == 0 if len(rows) > 1 else [0]] = 0
        axis = int(np.argmax(spread)) if spread.max() > 0 else places.shape[1] - 1
        if len(rows) <= most or len(rows) < 2 or np.ptp(here[:, axis]) == 0:
            node, blocks = -1 - blocks, blocks + 1
        else:
            node, value = len(cuts), np.partition(here[:, axis], len(rows) // 2)[len(rows) // 2]
            if value == here[:, axis].min():
                value = here[here[:, axis] > value, axis].min()
            cuts.append((axis, float(value), 0, 0))
            below = here[:, axis] < value
            waiting += [(rows[below], node, 2), (rows[~below], node, 3)]
        if parent is not None:
            cuts[parent] = (*cuts[parent][:side], node, *cuts[parent][side + 1:])
    return cuts


def index_rows(df: DataFrame, features: Sequence[str], id_col: str = "flow_id", more: Sequence[str] = (),
               block_rows: int = BLOCK_ROWS) -> BlockIndex:
    """Write ``df`` (ids, features and ``more`` columns) in blocks of about ``block_rows`` nearby rows."""
    spark, cols = df.sparkSession, list(features)
    rows = df.select(F.col(id_col).cast("long"), *[F.col(c).cast("double") for c in cols], *more)
    n = df.count()
    share = min(1.0, SAMPLE_ROWS / max(n, 1))
    chosen = F.pmod(F.xxhash64(F.lit("blocks"), id_col), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = rows.select(id_col, *cols).filter(chosen).toArrow() if n > block_rows else None
    if sample is None or not sample.num_rows:
        index = BlockIndex(run_dir(spark, "neighbours"), id_col, cols, np.zeros(len(cols)), np.eye(len(cols))[:1], [])
    else:
        ids, *values = [column.to_numpy() for column in sample.columns]
        order = np.lexsort((*values[::-1], ids))
        ids, x = ids[order], matrix(values, len(ids))[order]
        center = x.mean(0)
        vecs = np.linalg.eigh((x - center).T @ (x - center))[1]
        index = BlockIndex(run_dir(spark, "neighbours"), id_col, cols, center, vecs[:, ::-1][:, :DIRECTIONS].T, [])
        index.cuts = _cut(np.column_stack([index.projected(x), ids]), block_rows * len(ids) / n)
    index.blocks = len(index.cuts) + 1

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix([batch.column(c).to_numpy(zero_copy_only=False) for c in cols], batch.num_rows)
            block = index.block_of(batch.column(id_col).to_numpy(zero_copy_only=False), x)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block, pa.int32())], [*batch.schema.names, "block"])

    (rows.mapInArrow(placed, StructType([*rows.schema.fields, StructField("block", IntegerType())]))
         .repartition("block").write.partitionBy("block").parquet(index.path, compression="zstd"))

    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).to_pylist():
                places = index.projected(index.read(block)[1])
                low, high = places.min(0, initial=np.inf), places.max(0, initial=-np.inf)
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([low.tolist()]), pa.array([high.tolist()])],
                                                 ["block", "low", "high"])

    found = sorted(each_block(index, df).mapInArrow(boxes, "block long, low array<double>, high array<double>").collect())
    index.low, index.high = np.array([row.low for row in found]), np.array([row.high for row in found])
    return index


def each_block(index: BlockIndex, df: DataFrame) -> DataFrame:
    """The numbers of all blocks, a task for each."""
    return df.sparkSession.range(0, index.blocks, 1, index.blocks)


def _few_copies(ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Places of the rows that can be among k neighbours: of equal rows, those with the k + 1 lowest ids."""
    _, copy_of = np.unique(x.view(np.dtype((np.void, x.itemsize * x.shape[1]))).ravel(), return_inverse=True)
    order = np.lexsort((ids, copy_of))
    ids, copy_of = ids[order], copy_of[order]
    new = np.append(True, copy_of[1:] != copy_of[:-1])
    number = np.cumsum(new | np.append(True, ids[1:] != ids[:-1]))
    return order[number - np.maximum.accumulate(np.where(new, number, 0)) <= k]


class Nearest:
    """The k nearest rows so far of each query row: ``distance``, ``id`` and ``values`` by (row, rank).

    ``values`` are the neighbours' features or, with ``label``, that column.  Missing neighbours are at infinity.
    """

    def __init__(self, index: BlockIndex, ids: np.ndarray | None, q: np.ndarray, k: int, label: str | None = None):
        self.index, self.ids, self.q, self.k, self.label = index, ids, q, k, label
        self.distance = np.full((len(q), k), np.inf)
        self.id = np.full((len(q), k), np.iinfo(np.int64).max)
        self.values = np.zeros((len(q), k, 1 if label else q.shape[1]))

    def search(self, most_blocks: int | None = None) -> "Nearest":
        """Look into all blocks that may hold neighbours, or for each row into the ``most_blocks`` nearest of them."""
        if not len(self.q):
            return self
        gaps, places = np.zeros((len(self.q), self.index.blocks)), self.index.projected(self.q)
        for place, low, high in zip(places.T, self.index.low.T, self.index.high.T):
            gaps += np.maximum(np.maximum(low - place[:, None], place[:, None] - high), 0) ** 2
        if most_blocks and most_blocks < self.index.blocks:
            far = np.argpartition(gaps, most_blocks - 1, axis=1)[:, most_blocks:]
            np.put_along_axis(gaps, far, np.inf, axis=1)
        # The nearest block first: its neighbours leave out most others.
        first = gaps.argmin(1)
        for block in np.unique(first):
            self.meet(block, np.flatnonzero(first == block))
        gaps[np.arange(len(gaps)), first] = np.inf
        gaps = np.sqrt(gaps) * (1 - 1e-9) - 1e-9
        for block in np.argsort(gaps.min(0)):
            rows = np.flatnonzero((gaps[:, block] <= self.distance[:, -1]) & (gaps[:, block] < np.inf))
            if len(rows):
                self.meet(block, rows)
        return self

    def meet(self, block: int, rows: np.ndarray) -> None:
        ids, x, more = self.index.read(block, [self.label] if self.label else [])
        if not len(ids):
            return
        kept = _few_copies(ids, x, self.k)
        ids, x = ids[kept], x[kept]
        values = more[0][kept][:, None] if self.label else x
        norms = np.einsum("ij,ij->i", x, x)
        for s in range(0, len(rows), 512):
            self._compare(rows[s:s + 512], ids, x, norms, values)

    def _compare(self, at: np.ndarray, ids: np.ndarray, x: np.ndarray, norms: np.ndarray, values: np.ndarray) -> None:
        q, k = self.q[at], self.k
        # Squared distances, less what rounding may have added.
        d2 = (np.einsum("ij,ij->i", q, q)[:, None] + norms) * (1 - SLACK) - 2.0 * (q @ x.T)
        if self.ids is not None:
            d2[self.ids[at][:, None] == ids] = np.inf
        limit = self.distance[at, -1]
        if np.isinf(limit).any() and len(ids) > k:
            some = np.argpartition(d2, k - 1, axis=1)[:, :k]
            exact = np.where(np.isinf(np.take_along_axis(d2, some, 1)), np.inf, np.sqrt(((x[some] - q[:, None]) ** 2).sum(2)))
            limit = np.minimum(limit, exact.max(1))
        r, c = np.nonzero((d2 <= (limit * limit * (1 + 1e-9))[:, None]) & (d2 < np.inf))
        if not len(r):
            return
        diff = x[c] - q[r]
        hit, r = np.unique(r, return_inverse=True)
        to = at[hit]
        r = np.concatenate([np.repeat(np.arange(len(hit)), k), r])
        distance = np.concatenate([self.distance[to].ravel(), np.sqrt(np.einsum("ij,ij->i", diff, diff))])
        found = np.concatenate([self.id[to].ravel(), ids[c]])
        order = np.lexsort((found, distance, r))
        # Every row has its k old neighbours at least.
        starts = np.searchsorted(r[order], np.arange(len(hit)))
        best = order[starts[:, None] + np.arange(k)]
        self.distance[to], self.id[to] = distance[best], found[best]
        self.values[to] = np.concatenate([self.values[to].reshape(len(hit) * k, -1), values[c]])[best]

    def pairs(self, ids: np.ndarray) -> pa.RecordBatch:
        real = np.isfinite(self.distance)
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, self.k).reshape(real.shape)[real]), pa.array(self.id[real]),
                                           pa.array(self.distance[real])], ["query_id", "neighbor_id", "distance"])


def _best_k(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return (cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                 .select("query_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance"))


def _query_blocks(batches: Iterator[pa.RecordBatch], id_col: str, cols: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield (batch.column(id_col).to_numpy(zero_copy_only=False),
               matrix([batch.column(c).to_numpy(zero_copy_only=False) for c in cols], batch.num_rows))


def knn_join(query: DataFrame, index: DataFrame, k: int, features: Sequence[str], id_col: str = "flow_id",
             exclude_self: bool = True, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k nearest index rows of every query row: query_id, rank (1..k), neighbor_id, distance.

    With ``exclude_self`` a row is never its own neighbour (same id); other
    rows with an identical vector are neighbours at distance 0.  Ties are
    broken by the smaller neighbour id.
    """
    cols = list(features)
    blocks = index_rows(index, cols, id_col, block_rows=block_rows)
    if index is query:
        return _self_join(index, blocks, k, exclude_self)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, q in _query_blocks(batches, id_col, cols):
            yield Nearest(blocks, ids if exclude_self else None, q, k).search().pairs(ids)

    rows = query.select(F.col(id_col).cast("long"), *[F.col(c).cast("double") for c in cols])
    return _best_k(rows.mapInArrow(search, PAIRS), k)


def _self_join(df: DataFrame, blocks: BlockIndex, k: int, exclude_self: bool = True, most_blocks: int | None = None) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).to_pylist():
                ids, q, _ = blocks.read(block)
                yield Nearest(blocks, ids if exclude_self else None, q, k).search(most_blocks).pairs(ids)

    return _best_k(each_block(blocks, df).mapInArrow(search, PAIRS), k)


def approx_knn_join(df: DataFrame, k: int, features: Sequence[str], id_col: str = "flow_id",
                    tables: int = 4, block_rows: int = 2048) -> DataFrame:
    """Approximate k nearest neighbours of every row among the other rows, with their true distances.

    Each row is compared with those of the 2 x ``tables`` blocks whose boxes are nearest, so the
    work per row is bounded whatever the data.  Masses of equal rows are parted by their ids.
    """
    return _self_join(df, index_rows(df, features, id_col, block_rows=block_rows), k, most_blocks=2 * tables)


def nearest_in_index(df: DataFrame, index: BlockIndex, k: int, label: str) -> DataFrame:
    """``df`` with the k nearest rows of ``index``, nearest first: arrays ``distances`` and ``labels``.

    The rows of ``df`` stay where they are; tasks read the blocks they need.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = matrix([batch.column(c).to_numpy(zero_copy_only=False) for c in index.features], batch.num_rows)
            near = Nearest(index, None, q, k, label).search()
            real = np.isfinite(near.distance)
            ends = pa.array(np.append(0, np.cumsum(real.sum(1))), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(values[real], pa.float64()))
                     for values in (near.distance, near.values[:, :, 0])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, "distances", "labels"])

    schema = StructType([*df.schema.fields, StructField("distances", ArrayType(DoubleType())),
                         StructField("labels", ArrayType(DoubleType()))])
    return df.mapInArrow(look_up, schema)
