"""Distributed, partition-independent ranks and exact per-group cuts.

A window partitioned by a two-valued class runs in two tasks, and an
unpartitioned window runs in one.  Instead, rows are ordered by a seeded
64-bit hash of their identity and split into ``2**bits`` buckets by the
hash's top bits, which preserves the order.  Counting rows per (group,
bucket) gives a small table; a running sum over it yields each bucket's
offset, and ranks inside a bucket finish the job.  The result does not
depend on partitioning or file layout, only on the seed and row identity.

``assign_segments`` avoids even the in-bucket sort for buckets that lie
wholly on one side of every cut, so choosing exactly n rows per class costs
one aggregate and one scan; only the few buckets straddling a cut are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import row_hash

MIN_BITS, MAX_BITS = 10, 16


def bucket_bits(df: DataFrame) -> int:
    """Bucket bits for a ranking: about four buckets per shuffle partition.

    More partitions (larger data) give more, smaller buckets, so a bucket's
    in-bucket sort stays within one task's memory; the per-bucket count
    table (broadcast) stays within 2**16 rows per group.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(MIN_BITS, min(MAX_BITS, (4 * parts - 1).bit_length()))


def with_hash_bucket(df: DataFrame, seed: int | str, id_col: str = "flow_id",
                     bits: int = MIN_BITS) -> DataFrame:
    """Add ``_h`` (seeded hash of the identity) and its order-preserving bucket ``_b``."""
    return (df.withColumn("_h", row_hash(seed, id_col))
              .withColumn("_b", F.shiftright(F.col("_h"), 64 - bits)))


def _bucket_offsets(hashed: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows per (group, bucket) and the number of rows in earlier buckets."""
    counts = hashed.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_off", F.coalesce(F.sum("_nb").over(before), F.lit(0)).cast("long"))


def hash_rank(df: DataFrame, group_cols: Sequence[str] = (), seed: int | str = 7,
              id_col: str = "flow_id", out: str = "rank", bits: int | None = None) -> DataFrame:
    """0-based rank of each row within its group by (seeded hash, identity).

    Group columns must be non-null; their number of distinct values times
    ``2**bits`` bounds the broadcast offset table.
    """
    hashed = with_hash_bucket(df, seed, id_col, bits or bucket_bits(df))
    offsets = F.broadcast(_bucket_offsets(hashed, group_cols).drop("_nb"))
    in_bucket = Window.partitionBy(*group_cols, "_b").orderBy("_h", id_col)
    return (hashed.join(offsets, [*group_cols, "_b"])
                  .withColumn(out, (F.col("_off") + F.row_number().over(in_bucket) - 1).cast("long"))
                  .drop("_h", "_b", "_off"))


SUB_BITS = 12


def _segment_of(rank_col, cut_cols):
    return sum((rank_col >= F.col(c)).cast("int") for c in cut_cols)


def assign_segments(df: DataFrame, cuts: DataFrame, group_cols: Sequence[str],
                    cut_cols: Sequence[str], seed: int | str = 7, id_col: str = "flow_id",
                    out: str = "segment", bits: int | None = None) -> DataFrame:
    """Segment index of each row: how many cuts its hash rank reaches.

    ``cuts`` has one row per group with non-decreasing cut positions in
    ``cut_cols``; a row of 0-based rank r gets segment = number of cuts <= r.
    So with one cut n, segment 0 holds exactly min(n, group size) rows.
    Groups absent from ``cuts`` are dropped.  ``cuts`` must be small (one
    row per group); it is broadcast.

    All counting and ranking runs on the narrow (group, id) projection:
    bucket counts locate the buckets a cut falls in, counts of the next
    ``SUB_BITS`` hash bits locate the sub-bucket inside them, and only the
    rows of those few sub-buckets are ranked.  The wide rows are then read
    once and tagged through three small broadcast tables.
    """
    bits = bits or bucket_bits(df)
    group_cols = list(group_cols)
    keys = with_hash_bucket(df.select(*group_cols, id_col), seed, id_col, bits)
    keys = keys.withColumn("_sb", F.shiftright(F.col("_h"), 64 - bits - SUB_BITS)
                           .bitwiseAND(F.lit((1 << SUB_BITS) - 1)))
    cuts = F.broadcast(cuts)

    # Level 1: per (group, bucket) offsets and segment span.
    buckets = _bucket_offsets(keys, group_cols).join(cuts, group_cols)
    first = _segment_of(F.col("_off"), cut_cols)
    last = _segment_of(F.col("_off") + F.col("_nb") - 1, cut_cols)
    buckets = buckets.select(*group_cols, "_b", "_off", *cut_cols,
                             first.alias("_f"), last.alias("_l"))
    straddling = buckets.filter(F.col("_f") != F.col("_l")).drop("_f", "_l")

    # Level 2: inside straddling buckets, per sub-bucket offsets and span.
    sub_keys = keys.join(F.broadcast(straddling.select(*group_cols, "_b")), [*group_cols, "_b"])
    sub_counts = sub_keys.groupBy(*group_cols, "_b", "_sb").agg(F.count(F.lit(1)).alias("_ns"))
    before = Window.partitionBy(*group_cols, "_b").orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    subs = (sub_counts.join(straddling, [*group_cols, "_b"])
                      .withColumn("_soff", F.col("_off") + F.coalesce(F.sum("_ns").over(before), F.lit(0))))
    subs = subs.select(*group_cols, "_b", "_sb", "_soff", *cut_cols,
                       _segment_of(F.col("_soff"), cut_cols).alias("_f"),
                       _segment_of(F.col("_soff") + F.col("_ns") - 1, cut_cols).alias("_l"))

    # Level 3: exact ranks only for the rows of straddling sub-buckets.
    tight = subs.filter(F.col("_f") != F.col("_l")).drop("_f", "_l")
    in_sub = Window.partitionBy(*group_cols, "_b", "_sb").orderBy("_h", id_col)
    exact = (sub_keys.join(F.broadcast(tight), [*group_cols, "_b", "_sb"])
                     .withColumn("_r", F.col("_soff") + F.row_number().over(in_sub) - 1)
                     .select(*group_cols, id_col, _segment_of(F.col("_r"), cut_cols).alias("_seg_row")))

    whole = buckets.filter(F.col("_f") == F.col("_l")).select(*group_cols, "_b", F.col("_f").alias("_seg_b"))
    sub_whole = subs.filter(F.col("_f") == F.col("_l")).select(*group_cols, "_b", "_sb",
                                                               F.col("_f").alias("_seg_sb"))
    rows = (with_hash_bucket(df, seed, id_col, bits)
            .withColumn("_sb", F.shiftright(F.col("_h"), 64 - bits - SUB_BITS)
                        .bitwiseAND(F.lit((1 << SUB_BITS) - 1))))
    # Groups absent from `cuts` have no bucket rows and are dropped here.
    known = F.broadcast(buckets.select(*group_cols, "_b").distinct())
    tagged = (rows.join(known, [*group_cols, "_b"])
                  .join(F.broadcast(whole), [*group_cols, "_b"], "left")
                  .join(F.broadcast(sub_whole), [*group_cols, "_b", "_sb"], "left")
                  .join(F.broadcast(exact), [*group_cols, id_col], "left"))
    seg = F.coalesce(F.col("_seg_b"), F.col("_seg_sb"), F.col("_seg_row"))
    return tagged.withColumn(out, seg).drop("_h", "_b", "_sb", "_seg_b", "_seg_sb", "_seg_row")


def largest_remainder(total: int, sizes: dict, amount: int) -> dict:
    """Split ``amount`` over groups in proportion to ``sizes``.

    Each group gets floor(amount * size / total); leftover rows go one each
    to the groups with the largest fractional parts (earlier key on a tie).
    Works on exact integers, so no rounding error creeps in.
    """
    if total <= 0:
        return {k: 0 for k in sizes}
    base = {k: (amount * n) // total for k, n in sizes.items()}
    rema = {k: (amount * n) % total for k, n in sizes.items()}
    left = amount - sum(base.values())
    for k in sorted(sizes, key=lambda k: (-rema[k], k))[:left]:
        base[k] += 1
    return base
