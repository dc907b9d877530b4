"""Exact search for the vectors with the highest inner products.

Vectors lie in columns: block after block of dimensions is added to the scores of the
candidates that are left.  What the remaining dimensions can still add is bounded by the
product of the lengths of both vectors there, so candidates that can no longer reach the
best scores are dropped early, and the columns are compacted to those that can.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm.tables import quoted, written

#: Vectors in a block of candidates and of queries.  One task compares one pair of blocks.
CANDIDATES = 16_384
QUERIES = 2_048
DIMENSIONS = 16


def _top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """For each query its ``k`` best of ``vectors`` (a column each; ids ascending): rows of
    query, vector and score.  All values are whole numbers."""
    dims = len(vectors)
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * dims
    if bound >= 2.0 ** 63:
        raise OverflowError("inner products of these vectors do not fit into 64 bits")
    exact = np.float64 if bound < 2.0 ** 53 else np.int64
    queries, vectors = queries.astype(exact), vectors.astype(exact)
    # The dimensions that hold most of the queries' mass come first.
    order = np.argsort(-np.square(queries, dtype=float).sum(0), kind="stable")
    queries, vectors = queries[:, order], vectors[order]
    cuts = list(range(0, dims, DIMENSIONS))
    # Lengths of what is left behind each block of dimensions, a little too long rather than too short.
    left = lambda x, axis: [np.sqrt(np.square(x[..., c:] if axis else x[c:], dtype=float).sum(axis)) * (1 + 1e-9)
                            for c in cuts[1:]] + [None]
    rest_q, rest_v = left(queries, 1), left(vectors, 0)
    start = queries[:, :DIMENSIONS] @ vectors[:DIMENSIONS]
    found = []
    for q, row in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[q])
        scores = start[q, alive]
        for block, cut in enumerate(cuts):
            if block:
                scores = scores + row[cut:cut + DIMENSIONS] @ vectors[cut:cut + DIMENSIONS, alive]
            if rest_v[block] is not None and len(alive) > k:
                slack = rest_q[block][q] * rest_v[block][alive] + 0.5
                least = np.partition(scores - slack, len(alive) - k)[len(alive) - k]
                going = scores + slack >= least
                alive, scores = alive[going], scores[going]
        best = np.lexsort((ids[alive], -scores))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[alive][best], scores[best].astype(np.int64)))
    return [np.concatenate(x) for x in zip(*found)]


def _compare(k: int):
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        right = right.sort_by("id")
        return pa.table(_top(matrix(left), left.column("id").to_numpy(),
                             np.ascontiguousarray(matrix(right).T), right.column("id").to_numpy(), k), names)
    return compare


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``,
    ``rank``, ``vec_id``, ``score``.

    Each component x counts as floor(scale * x).  Queries are the rows for which ``is_query``
    holds; candidates are all rows with another id.  Ties go to the smaller id.  A row
    takes no part if its id or vector is null or a component is null or not finite.
    Vectors are compared with those of the same length only.  Rows that repeat id and
    vector count once.  Scores beyond 64 bits raise an error.
    """
    component = lambda x: F.floor(x.cast("double") * F.lit(scale)).cast("long")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    vector = quoted(vector_column)
    usable = vectors.filter(quoted(id_column).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)).select(
        quoted(id_column).cast("long").alias("id"), F.transform(vector, component).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query"))
    usable = written(usable.distinct(), "vectors")
    count, asked = usable.agg(F.count("*"), F.count_if("query")).first()
    blocks, query_blocks = 1 + count // CANDIDATES, 1 + asked // QUERIES
    # Every block of queries meets every block of candidates once.
    size = F.size("vector").alias("size")
    queries = usable.filter("query").select(
        "id", "vector", size, F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("q"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("c"))
    candidates = usable.select(
        "id", "vector", size, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("c"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"))
    best = (queries.groupBy("q", "c", "size").cogroup(candidates.groupBy("q", "c", "size"))
            .applyInArrow(_compare(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
