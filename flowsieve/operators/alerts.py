"""Ranked views of scored flows: top alerts per group, pages and positions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.operators.evaluation import _bucketize

WINDOW_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a 1-based rank.

    Spark plans ``row_number() <= k`` as a partial per-partition group limit
    before the shuffle (when ``k`` is within the optimizer's group-limit
    threshold, raised here if needed), so each group ships at most k rows
    per input partition instead of all its rows.
    """
    spark = df.sparkSession
    current = int(spark.conf.get(WINDOW_LIMIT_CONF, "1000"))
    if current < k:
        spark.conf.set(WINDOW_LIMIT_CONF, str(k))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= k).withColumn(
        out, F.col(out).cast("int"))


def page_of(df: DataFrame, order: Sequence[Column], page: int, size: int) -> DataFrame:
    """Rows at 1-based positions (page-1)*size+1 .. page*size of ``order``.

    The page is clamped to [1, max(1, ceil(n / size))].  Spark evaluates the
    ordered offset and limit as a per-partition top-(offset+size) merge.
    """
    n = df.count()
    pages = max(1, math.ceil(n / size))
    page = min(max(1, page), pages)
    start = (page - 1) * size
    rows = df.orderBy(*order).offset(start).limit(size)
    w = Window.orderBy(*order)
    return rows.withColumn("position", (F.lit(start) + F.row_number().over(w)).cast("long"))


def dense_position(df: DataFrame, group_cols: Sequence[str], order_col: str, out: str = "position",
                   buckets: int = 256) -> DataFrame:
    """0-based position of each row within its group by ascending ``order_col``.

    ``order_col`` should be unique within a group.  Rows are cut into
    order-preserving buckets at approximate quantiles; bucket sizes give
    offsets and a window inside each bucket finishes the rank, so no task
    ever holds a whole group.
    """
    b = _bucketize(df, order_col, buckets)
    counts = b.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_b", F.coalesce(F.sum("_nb").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*group_cols, "_b").orderBy(order_col)
    return (b.join(offsets, [*group_cols, "_b"])
             .withColumn(out, (F.col("_off") + F.row_number().over(inside) - 1).cast("long"))
             .drop("_b", "_off"))
