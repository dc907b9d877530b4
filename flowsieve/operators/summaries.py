"""Row counts per capture file, per raw label and per truth class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import truth


def rows_per_source(flows: DataFrame, source: str = "source_file") -> DataFrame:
    """Rows per capture file plus a total row whose file is null.

    ``rollup`` computes both levels from one partial aggregate.
    """
    return (flows.rollup(source).agg(F.count(F.lit(1)).alias("n"))
                 .select(F.col(source).alias("source_file"), "n"))


def label_distribution(flows: DataFrame, label: str = "label") -> DataFrame:
    """Rows per raw label (kept exactly as stored), largest first.

    ``rank`` orders by n descending, then label ascending with null last.
    The ranked table has one row per distinct label, so the global window
    runs over a small aggregate, not over flows.
    """
    counts = flows.groupBy(F.col(label).alias("label_raw")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.asc_nulls_last("label_raw"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def class_balance(df: DataFrame, by: Sequence[str] = (), y: str | None = None,
                  label: str = "label") -> DataFrame:
    """size, benign, malicious and pct_malicious of the truth, per group and overall.

    The overall row carries null in every ``by`` column.  Truth is ``y`` when
    given, else derived from ``label``.
    """
    yc = F.col(y) if y else truth(label)
    agg = [F.count(F.lit(1)).alias("size"),
           F.sum((yc == 0).cast("long")).alias("benign"),
           F.sum((yc == 1).cast("long")).alias("malicious")]
    grouped = df.rollup(*by).agg(*agg) if by else df.agg(*agg)
    return grouped.withColumn("pct_malicious", F.col("malicious") * 100.0 / F.col("size"))


def filter_by_label(flows: DataFrame, pattern: str = r"^Web Attack.*XSS$",
                    label: str = "label") -> DataFrame:
    """Rows whose raw label contains a match of ``pattern`` (case-sensitive)."""
    return flows.filter(F.col(label).rlike(pattern))
