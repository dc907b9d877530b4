"""Column expressions: cleaning, truth, thresholds, hashing and rates.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.schema import BENIGN, FEATURES, MALICIOUS, THRESHOLD

INF = float("inf")


def clean_value(col: str | Column) -> Column:
    """A feature as double with null, NaN and +/-infinity replaced by 0.0."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(0.0)).otherwise(c)


def clean_features(features: Iterable[str] = FEATURES) -> list[Column]:
    """Cleaned copies of the feature columns under their own names."""
    return [clean_value(f).alias(f) for f in features]


def truth(label: str | Column = "label") -> Column:
    """y = 0 when the label upper-cased (not trimmed) is BENIGN, else 1.

    Null, padded and every other label are malicious (1).
    """
    c = F.col(label) if isinstance(label, str) else label
    return F.when(F.upper(c) == F.lit("BENIGN"), F.lit(0)).otherwise(F.lit(1)).cast("int")


def predicted_label(p: str | Column, threshold: float = THRESHOLD) -> Column:
    """'Malicious' when p >= threshold on the unrounded value, else 'Benign' (also for NaN)."""
    return F.when(is_flagged(p, threshold) == 1, F.lit(MALICIOUS)).otherwise(F.lit(BENIGN))


def is_flagged(p: str | Column, threshold: float = THRESHOLD) -> Column:
    """1 when p >= threshold, else 0 (NaN never counts as flagged)."""
    c = F.col(p) if isinstance(p, str) else p
    return F.when((c >= F.lit(threshold)) & ~F.isnan(c), F.lit(1)).otherwise(F.lit(0)).cast("int")


def row_hash(seed: int | str, *cols: str | Column) -> Column:
    """Seeded 64-bit hash of the row identity; independent of partitioning."""
    return F.xxhash64(F.lit(f"flowsieve:{seed}"), *[F.col(c) if isinstance(c, str) else c for c in cols])


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0.0 when the denominator is zero."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def half_even(col: Column, digits: int) -> Column:
    """Round half to even, as Python's round() does on exact ties."""
    return F.bround(col, digits)
