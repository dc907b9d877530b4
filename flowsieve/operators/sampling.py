"""Exact-count samplers and splitters.

Row choice follows a seeded hash of the row identity, so every sampler gives
the same rows at any partitioning.  Counts per class are computed on the
driver from a two-row aggregate and are exact; the rows themselves are
picked on the executors by ``assign_segments``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, IntegerType

from flowsieve.functions.columns import truth
from flowsieve.operators.ranking import assign_segments, hash_rank, largest_remainder

SPLITS = ("train", "validation", "test")


def class_counts(df: DataFrame, y: str = "y") -> dict[int, int]:
    """Rows per class value (a tiny aggregate brought to the driver)."""
    return {r[0]: r[1] for r in df.groupBy(y).count().collect()}


def _cuts_frame(spark, key: str, key_type, rows: list[tuple], cut_names: Sequence[str]) -> DataFrame:
    fields = [StructField(key, key_type, False)] + [StructField(c, LongType(), False) for c in cut_names]
    return spark.createDataFrame(rows, StructType(fields))


def split_counts(sizes: dict[int, int], holdout: float = 0.3) -> dict[int, dict[str, int]]:
    """Per-class train / validation / test counts of the 70/15/15 split.

    The hold-out is ceil(0.3 N), shared by class by largest remainder; the
    test part is ceil(hold-out / 2), shared the same way; the rest of the
    hold-out is validation.
    """
    n = sum(sizes.values())
    h = math.ceil(holdout * n - 1e-9) if n else 0
    h = min(h, n)
    held = largest_remainder(n, sizes, h)
    t = math.ceil(h / 2)
    test = largest_remainder(h, held, t)
    return {c: {"test": test[c], "validation": held[c] - test[c], "train": sizes[c] - held[c]}
            for c in sizes}


def stratified_split(staged: DataFrame, seed: int = 7, y: str = "y",
                     id_col: str = "flow_id") -> DataFrame:
    """Add ``split`` in {'train','validation','test'} with exact per-class counts."""
    counts = split_counts(class_counts(staged, y))
    rows = [(c, v["test"], v["test"] + v["validation"]) for c, v in counts.items()]
    cuts = _cuts_frame(staged.sparkSession, y, IntegerType(), rows, ["_c1", "_c2"])
    seg = assign_segments(staged, cuts, [y], ["_c1", "_c2"], seed=f"split:{seed}", id_col=id_col)
    name = F.when(F.col("segment") == 0, "test").when(F.col("segment") == 1, "validation").otherwise("train")
    return seg.withColumn("split", name).drop("segment")


def _keep_first(df: DataFrame, quota: dict[int, int], y: str, seed: str, id_col: str) -> DataFrame:
    cuts = _cuts_frame(df.sparkSession, y, IntegerType(), list(quota.items()), ["_n"])
    seg = assign_segments(df, cuts, [y], ["_n"], seed=seed, id_col=id_col)
    return seg.filter(F.col("segment") == 0).drop("segment")


def stratified_subsample(df: DataFrame, n: int, seed: int = 7, y: str = "y",
                         id_col: str = "flow_id") -> DataFrame:
    """Exactly n rows in class proportion (largest remainder); all rows if n >= N."""
    sizes = class_counts(df, y)
    total = sum(sizes.values())
    if n >= total:
        return df
    return _keep_first(df, largest_remainder(total, sizes, n), y, f"subsample:{seed}", id_col)


def stratified_fraction(df: DataFrame, n: int, seed: int = 7, y: str = "y",
                        id_col: str = "flow_id") -> DataFrame:
    """The fraction n / N of each class, rounded half-even per class."""
    sizes = class_counts(df, y)
    total = sum(sizes.values())
    if n >= total:
        return df
    quota = {c: round(sizes[c] * n / total) for c in sizes}
    return _keep_first(df, quota, y, f"fraction:{seed}", id_col)


def uniform_sample(df: DataFrame, n: int = 500_000, seed: int = 7,
                   id_col: str = "flow_id") -> DataFrame:
    """Exactly min(n, N) distinct rows, each equally likely."""
    g = df.withColumn("_all", F.lit(0))
    cuts = _cuts_frame(df.sparkSession, "_all", IntegerType(), [(0, n)], ["_n"])
    seg = assign_segments(g, cuts, ["_all"], ["_n"], seed=f"uniform:{seed}", id_col=id_col)
    return seg.filter(F.col("segment") == 0).drop("segment", "_all")


def shuffle_rows(df: DataFrame, seed: int = 7, id_col: str = "flow_id",
                 out: str = "position", group_cols: Sequence[str] = ()) -> DataFrame:
    """A seeded permutation: positions 0..N-1 (per group), each once."""
    return hash_rank(df, group_cols, seed=f"shuffle:{seed}", id_col=id_col, out=out)


def stratified_kfold(df: DataFrame, k: int = 5, seed: int = 7, y: str = "y",
                     id_col: str = "flow_id") -> DataFrame:
    """Fold 0..k-1 per row, dealt round-robin over rows listed by ascending y.

    A row's position is (rows of smaller classes) + its shuffled rank within
    its class; fold = position mod k.  Fold sizes differ by at most one,
    per class and overall.
    """
    sizes = class_counts(df, y)
    start, acc = {}, 0
    for c in sorted(sizes):
        start[c] = acc
        acc += sizes[c]
    starts = df.sparkSession.createDataFrame(
        list(start.items()), StructType([StructField(y, IntegerType(), False),
                                         StructField("_start", LongType(), False)]))
    ranked = hash_rank(df, [y], seed=f"kfold:{seed}", id_col=id_col, out="_r")
    return (ranked.join(F.broadcast(starts), y)
                  .withColumn("fold", ((F.col("_start") + F.col("_r")) % k).cast("int"))
                  .drop("_start", "_r"))


def balanced_sample(flows: DataFrame, rows: int = 500, seed: int = 7,
                    label: str = "label", id_col: str = "flow_id") -> DataFrame:
    """rows // 2 benign and the rest attack rows, shuffled into ``position``.

    A pool smaller than its count is an error (nothing is returned).
    """
    pooled = flows.withColumn("_pool", truth(label))
    sizes = class_counts(pooled, "_pool")
    want = {0: rows // 2, 1: rows - rows // 2}
    for c, n in want.items():
        if sizes.get(c, 0) < n:
            raise ValueError(f"{'benign' if c == 0 else 'attack'} pool has {sizes.get(c, 0)} rows, "
                             f"fewer than the {n} requested")
    picked = _keep_first(pooled, want, "_pool", f"balanced:{seed}", id_col).drop("_pool")
    return shuffle_rows(picked, seed=seed, id_col=id_col).withColumn(
        "position", F.col("position").cast("int"))


def quota_counts(weights: Sequence[int], attack_frac: float, rows: int) -> list[int]:
    """Rows asked per pattern: max(1, round-half-even(weight * scale))."""
    target = int(rows * attack_frac)
    scale = target / sum(weights)
    return [max(1, round(w * scale)) for w in weights]


def _draw_quotas(pool: DataFrame, specs: list[tuple[str, int, str, int]], seed: str,
                 label: str, id_col: str) -> DataFrame:
    """Draw per (preset, position) quotas from ``pool`` in list order.

    ``specs`` holds (preset, position, pattern, asked).  Within a preset, a
    pattern draws from rows whose label it matches and no earlier pattern
    drew.  Presets whose patterns never overlap on the data are drawn in
    one pass; overlapping ones pattern by pattern.  Output: preset,
    quota (the pattern), flow_id and the pool's other columns.
    """
    spark = pool.sparkSession
    by_preset: dict[str, list[tuple[int, str, int]]] = {}
    for preset, pos, pattern, asked in specs:
        by_preset.setdefault(preset, []).append((pos, pattern, asked))
    lab = F.col(label)

    def matches(pattern: str):
        return F.coalesce(lab.rlike(pattern), F.lit(False))

    # Which presets have a row matched by two of their patterns?
    overlap_flags = []
    for preset, items in by_preset.items():
        n_match = sum(matches(p).cast("int") for _, p, _ in items)
        overlap_flags.append(F.max((n_match > 1).cast("int")).alias(f"o{len(overlap_flags)}"))
    flags = pool.select(*overlap_flags).first() if overlap_flags else []
    presets = list(by_preset)
    disjoint = [p for i, p in enumerate(presets) if not flags[i]]
    overlapping = [p for i, p in enumerate(presets) if flags[i]]

    drawn: list[DataFrame] = []
    schema = StructType([StructField("preset", StringType(), False),
                         StructField("quota", StringType(), False),
                         StructField("_n", LongType(), False)])
    if disjoint:
        # One row per (preset, matching pattern); disjoint patterns mean at most
        # one match per preset, so explode over presets.
        per_preset = F.array(*[
            F.struct(F.lit(preset).alias("preset"), _first_match(by_preset[preset], matches).alias("quota"))
            for preset in disjoint])
        tagged = (pool.withColumn("_m", F.explode(per_preset))
                      .select("*", "_m.preset", "_m.quota").drop("_m")
                      .filter(F.col("quota").isNotNull()))
        cut_rows = [(preset, pattern, asked) for preset in disjoint
                    for _, pattern, asked in by_preset[preset]]
        cuts = spark.createDataFrame(cut_rows, schema)
        seg = assign_segments(tagged, cuts, ["preset", "quota"], ["_n"], seed=seed, id_col=id_col)
        drawn.append(seg.filter(F.col("segment") == 0).drop("segment"))
    for preset in overlapping:
        taken = None
        for pos, pattern, asked in by_preset[preset]:
            cand = pool.filter(matches(pattern))
            if taken is not None:
                cand = cand.join(taken.select(id_col), id_col, "left_anti")
            cand = cand.withColumn("preset", F.lit(preset)).withColumn("quota", F.lit(pattern))
            cuts = spark.createDataFrame([(preset, pattern, asked)], schema)
            got = (assign_segments(cand, cuts, ["preset", "quota"], ["_n"], seed=seed, id_col=id_col)
                   .filter(F.col("segment") == 0).drop("segment"))
            # A draw holds at most `asked` rows: persist it so the next pattern's
            # anti-join does not recompute the whole chain.
            got = got.checkpoint()
            taken = got if taken is None else taken.unionByName(got)
            drawn.append(got)
    if not drawn:
        return None
    out = drawn[0]
    for d in drawn[1:]:
        out = out.unionByName(d)
    return out


def _first_match(items: list[tuple[int, str, int]], matches) -> F.Column:
    expr = None
    for _, pattern, _ in items:
        expr = (F.when(matches(pattern), F.lit(pattern)) if expr is None
                else expr.when(matches(pattern), F.lit(pattern)))
    return expr


def quota_sample(flows: DataFrame, presets: dict[str, tuple[list[tuple[str, int]], float]],
                 rows: int = 5000, seed: int = 7, label: str = "label",
                 id_col: str = "flow_id") -> DataFrame:
    """Quota samples for several presets at once.

    ``presets`` maps a preset name to ([(pattern, weight), ...], attack_frac).
    Per preset: each pattern, in list order, asks max(1, round-half-even(
    weight * scale)) rows, scale = trunc(rows * attack_frac) / sum(weights),
    among label matches not yet drawn (case-sensitive regex search, null never
    matches) and gets what is available; benign rows fill rows - attacks
    drawn.  Rows are shuffled per preset.  Output: preset, position, quota
    (pattern or 'BENIGN') and the flow's columns.
    """
    from flowsieve.session import ensure_checkpoint_dir

    spark = flows.sparkSession
    ensure_checkpoint_dir(spark)
    specs = []
    for preset, (quotas, frac) in presets.items():
        asked = quota_counts([w for _, w in quotas], frac, rows)
        specs += [(preset, i, p, a) for i, ((p, _), a) in enumerate(zip(quotas, asked))]
    # The drawn attack rows are bounded by `rows` per preset; write them once
    # so counting them and filling with benign rows do not redraw.
    attacks = _draw_quotas(flows, specs, f"quota:{seed}", label, id_col).checkpoint()
    got = {r[0]: r[1] for r in attacks.groupBy("preset").count().collect()}
    benign_quota = []
    for preset in presets:
        fill = rows - got.get(preset, 0)
        if fill < 0:
            raise ValueError(f"preset {preset!r}: {rows} rows is too few for its quotas")
        benign_quota.append((preset, "BENIGN", fill))
    benign = (flows.filter(truth(label) == 0)
                   .withColumn("preset", F.explode(F.array(*[F.lit(p) for p in presets])))
                   .withColumn("quota", F.lit("BENIGN")))
    # A row a preset already drew as an attack is not part of its benign pool
    # (the drawn set is bounded by `rows` per preset).
    benign = benign.join(attacks.select("preset", id_col), ["preset", id_col], "left_anti")
    schema = StructType([StructField("preset", StringType(), False),
                         StructField("quota", StringType(), False),
                         StructField("_n", LongType(), False)])
    cuts = spark.createDataFrame(benign_quota, schema)
    filled = (assign_segments(benign, cuts, ["preset", "quota"], ["_n"], seed=f"quota:{seed}", id_col=id_col)
              .filter(F.col("segment") == 0).drop("segment"))
    sample = attacks.unionByName(filled)
    return (shuffle_rows(sample, seed=seed, id_col=id_col, group_cols=["preset"])
            .withColumn("position", F.col("position").cast("int")))
