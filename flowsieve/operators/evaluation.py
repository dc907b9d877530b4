"""Binary-classification evaluation over any number of groups at once.

Every operator takes ``by`` columns (for example model name and version, or
a capture file), a truth column ``y`` (1 = malicious) and a probability
column ``p``, and evaluates all groups in one pass.

Cells, rates, AUC and ROC curve all follow from the score histogram: the counts of both
classes at each distinct score of a group.  ``saved_histogram`` reads the scored rows
once; what is derived from it reads only the histogram.  Histograms of separate batches
add up to that of all rows (``merge_histograms``).

Running totals over ordered scores use a two-level scheme:
scores are cut into order-preserving buckets at approximate quantiles of
the distinct scores, bucket totals give each bucket's offset, and a window
inside each bucket finishes the sum.  No window ever covers a whole group,
so a model with billions of distinct scores still spreads over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import is_flagged, ratio
from flowsieve.schema import BENIGN, MALICIOUS, ROC_MAX_POINTS
from flowsieve.session import ensure_checkpoint_dir

SCORE_BUCKETS = 256


def confusion_cells(df: DataFrame, by: Sequence[str] = (), y: str = "y", p: str = "p",
                    flag: str | None = None) -> DataFrame:
    """n, tn, fp, fn, tp per group.  Malicious (1) is positive; flagged = p >= 0.5."""
    f = F.col(flag) if flag else is_flagged(p)
    t = F.col(y)
    aggs = [F.count(F.lit(1)).alias("n"),
            F.sum(((t == 0) & (f == 0)).cast("long")).alias("tn"),
            F.sum(((t == 0) & (f == 1)).cast("long")).alias("fp"),
            F.sum(((t == 1) & (f == 0)).cast("long")).alias("fn"),
            F.sum(((t == 1) & (f == 1)).cast("long")).alias("tp")]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return out.select(*by, "n", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in ("tn", "fp", "fn", "tp")])


def rates(cells: DataFrame) -> DataFrame:
    """accuracy, precision, recall, f1, tpr, fpr from the four cells; 0 on a zero denominator."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return (cells.withColumn("accuracy", ratio(tp + tn, tp + tn + fp + fn))
                 .withColumn("precision", ratio(tp, tp + fp))
                 .withColumn("recall", ratio(tp, tp + fn))
                 .withColumn("f1", ratio(2 * tp, 2 * tp + fp + fn))
                 .withColumn("tpr", ratio(tp, tp + fn))
                 .withColumn("fpr", ratio(fp, fp + tn)))


def score_histogram(df: DataFrame, by: Sequence[str], y: str = "y", p: str = "p") -> DataFrame:
    """One row per group and distinct score: pos and neg counts."""
    return df.groupBy(*by, p).agg(F.sum(F.col(y).cast("long")).alias("pos"),
                                  F.sum((1 - F.col(y)).cast("long")).alias("neg"))


def saved_histogram(df: DataFrame, by: Sequence[str] = (), y: str = "y", p: str = "p") -> DataFrame:
    """The score histogram, written to the shared folder: the only read of the scored rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return score_histogram(df, by, y, p).checkpoint()


def merge_histograms(histograms: Sequence[DataFrame], by: Sequence[str] = (), p: str = "p") -> DataFrame:
    """The histogram of all rows from those of disjoint parts, for example of single days."""
    rows = histograms[0]
    for more in histograms[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(*by, p).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))


def _bucketize(hist: DataFrame, p: str, buckets: int) -> DataFrame:
    """Order-preserving bucket ``_b`` of each distinct score (quantile cut points)."""
    cuts = sorted(set(hist.approxQuantile(p, [k / buckets for k in range(1, buckets)], 0.001)))
    if not cuts:  # no scores
        return hist.withColumn("_b", F.lit(0))
    bucketizer = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=p, outputCol="_bd", handleInvalid="keep")
    return bucketizer.transform(hist).withColumn("_b", F.col("_bd").cast("int")).drop("_bd")


def running_desc(hist: DataFrame, by: Sequence[str], p: str, cols: Sequence[str],
                 buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Inclusive running sums ``cum_<col>`` over scores in descending order, per group.

    Also returns ``_b`` (the score bucket) for callers that need a second
    ordered pass over the same buckets.
    """
    b = _bucketize(hist, p, buckets)
    totals = b.groupBy(*by, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    later = Window.partitionBy(*by).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(later), F.lit(0))
                                         .alias(f"_o_{c}") for c in cols])
    inside = Window.partitionBy(*by, "_b").orderBy(F.desc(p)).rowsBetween(Window.unboundedPreceding, 0)
    joined = b.join(offsets, [*by, "_b"])
    for c in cols:
        joined = joined.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(inside))
    return joined.drop(*[f"_o_{c}" for c in cols])


#: Width of a bin of log-odds, and the error in AUC up to which bins may stand for scores.
LOGIT_WIDTH = 1 / 1024
AUC_TOLERANCE = 0.001


def histogram_auc(df: DataFrame, by: Sequence[str], y: str = "y", p: str = "p",
                  width: float = LOGIT_WIDTH, tolerance: float = AUC_TOLERANCE) -> DataFrame:
    """Approximate AUC per group from equal-width bins of log(p / (1 - p)).

    Log-odds keep resolution where calibrated scores crowd (near 0 and 1), down to the
    least double.  Pairs of different scores within a bin count as ties, so half their
    share bounds the error.  If that exceeds ``tolerance`` in any group, the exact AUC is
    returned for all.
    """
    pc = F.col(p)
    inner = F.floor((F.log(pc) - F.log(F.lit(1.0) - pc)) / F.lit(width))
    b = F.when(pc <= 0, F.lit(-(1 << 40))).when(pc >= 1, F.lit(1 << 40)).otherwise(inner).cast("long")
    hist = (df.groupBy(*by, b.alias("_bin"))
              .agg(F.sum(F.col(y).cast("long")).alias("pos"), F.sum((1 - F.col(y)).cast("long")).alias("neg"),
                   (F.min(p) < F.max(p)).alias("_mixed")))
    above = Window.partitionBy(*by).orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.withColumn("_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    neg = F.col("neg").cast("double")
    g = cum.groupBy(*by).agg(
        F.sum(neg * (F.col("_above").cast("double") + F.col("pos") / 2.0)).alias("_u"),
        F.sum(F.when(F.col("_mixed"), neg * F.col("pos") / 2.0).otherwise(F.lit(0.0))).alias("_loose"),
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    ensure_checkpoint_dir(df.sparkSession)
    g = g.checkpoint()
    pairs = F.col("_P").cast("double") * F.col("_N").cast("double")
    if g.filter(F.col("_loose") > F.lit(tolerance) * pairs).limit(1).count():
        exact = roc_auc(df, by, y, p).withColumnRenamed("auc", "auc_approx")
        sizes = g.select(*by, (F.col("_P") + F.col("_N")).alias("n"))
        return sizes.join(exact, list(by)) if by else sizes.crossJoin(exact)  # a single row each
    auc = F.when(pairs > 0, F.col("_u") / pairs)
    return g.select(*by, (F.col("_P") + F.col("_N")).alias("n"), auc.alias("auc_approx"))


def histogram_metrics(hist: DataFrame, by: Sequence[str] = (), p: str = "p") -> DataFrame:
    """n, the four cells, their rates and the exact AUC per group of a score histogram.

    AUC = sum over distinct scores of neg * (positives above + pos / 2) / (P N): ties
    count half, and it is null when a class is absent.
    """
    cum = running_desc(hist, by, p, ["pos"])
    above = F.col("cum_pos") - F.col("pos")
    flagged = is_flagged(p)
    sums = {"tn": F.col("neg") * (1 - flagged), "fp": F.col("neg") * flagged,
            "fn": F.col("pos") * (1 - flagged), "tp": F.col("pos") * flagged}
    area = F.sum(F.col("neg").cast("double") * (above.cast("double") + F.col("pos") / 2.0))
    g = cum.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in sums.items()],
                             area.alias("_u"))
    pos, neg = F.col("fn") + F.col("tp"), F.col("tn") + F.col("fp")
    auc = F.when((pos > 0) & (neg > 0), F.col("_u") / (pos.cast("double") * neg.cast("double")))
    return rates(g.select(*by, (pos + neg).alias("n"), "tn", "fp", "fn", "tp", auc.alias("auc")))


def metrics(df: DataFrame, by: Sequence[str] = (), y: str = "y", p: str = "p") -> DataFrame:
    """``histogram_metrics`` of scored rows, which are read once."""
    return histogram_metrics(saved_histogram(df, by, y, p), by, p)


def roc_auc(df: DataFrame, by: Sequence[str] = (), y: str = "y", p: str = "p") -> DataFrame:
    """Exact ROC AUC per group, ties counting half; null when a class is absent."""
    return metrics(df, by, y, p).select(*by, "auc")


def roc_points(df: DataFrame, by: Sequence[str] = (), y: str = "y", p: str = "p",
               buckets: int = SCORE_BUCKETS) -> DataFrame:
    """``histogram_curve`` of scored rows, which are read once."""
    return histogram_curve(saved_histogram(df, by, y, p), by, p, buckets)


def histogram_curve(hist: DataFrame, by: Sequence[str] = (), p: str = "p",
                    buckets: int = SCORE_BUCKETS) -> DataFrame:
    """ROC curve per group with both classes, from a score histogram: idx, fpr, tpr.

    Distinct scores in descending order give running (fp, tp).  A point is
    kept when it is the first or last, or its (pos, neg) differs from the
    next score's, so collinear points drop out; (0, 0) is prepended as idx 0.
    """
    if not by:
        return histogram_curve(hist.withColumn("_all", F.lit(0)), ["_all"], p, buckets).drop("_all")
    by = list(by)
    ensure_checkpoint_dir(hist.sparkSession)
    cum = running_desc(hist, by, p, ["pos", "neg"], buckets).checkpoint()

    # Next score's (pos, neg), also across bucket edges: each bucket's first
    # (highest) score, carried back to the preceding non-empty bucket.
    firsts = (cum.groupBy(*by, "_b")
                 .agg(F.max_by(F.struct("pos", "neg"), F.col(p)).alias("_first")))
    nxt_bucket = Window.partitionBy(*by).orderBy(F.desc("_b"))
    firsts = firsts.select(*by, "_b", F.lead("_first").over(nxt_bucket).alias("_next_first"))
    inside = Window.partitionBy(*by, "_b").orderBy(F.desc(p))
    pts = (cum.join(firsts, [*by, "_b"])
              .withColumn("_nxt", F.coalesce(F.lead(F.struct("pos", "neg")).over(inside),
                                             F.col("_next_first"))))
    totals = (hist.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
                  .filter((F.col("_P") > 0) & (F.col("_N") > 0)))
    is_first = (F.col("cum_pos") == F.col("pos")) & (F.col("cum_neg") == F.col("neg"))
    is_last = F.col("_nxt").isNull()
    differs = (F.col("_nxt.pos") != F.col("pos")) | (F.col("_nxt.neg") != F.col("neg"))
    kept = pts.filter(is_first | is_last | differs).join(totals, by)

    # idx = 1 + number of kept points with a higher score (second ordered pass).
    kept_counts = kept.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_k"))
    later = Window.partitionBy(*by).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    kept_off = kept_counts.select(*by, "_b", F.coalesce(F.sum("_k").over(later), F.lit(0)).alias("_ko"))
    in_bucket = Window.partitionBy(*by, "_b").orderBy(F.desc(p))
    curve = (kept.join(kept_off, [*by, "_b"])
                 .select(*by, (F.col("_ko") + F.row_number().over(in_bucket)).cast("int").alias("idx"),
                         (F.col("cum_neg") / F.col("_N")).alias("fpr"),
                         (F.col("cum_pos") / F.col("_P")).alias("tpr")))
    origin = totals.select(*by, F.lit(0).alias("idx"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(curve)


def display_curve(hist: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per group: arrays ``roc_fpr`` and ``roc_tpr`` of the downsampled ROC curve."""
    points = roc_downsample(histogram_curve(hist, by), by)
    curves = points.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("idx", "fpr", "tpr"))).alias("_c"))
    return curves.select(*by, F.col("_c.fpr").alias("roc_fpr"), F.col("_c.tpr").alias("roc_tpr"))


def roc_downsample(points: DataFrame, by: Sequence[str] = (), max_points: int = ROC_MAX_POINTS) -> DataFrame:
    """At most ``max_points`` evenly spaced points per curve, both ends kept.

    With m > max_points points, point i (i < max_points - 1) is the original
    floor(i * ((m - 1) / (max_points - 1))) computed in doubles, and the
    last is m - 1.  Shorter curves pass unchanged.
    """
    sizes = points.groupBy(*by).agg(F.count(F.lit(1)).alias("_m")) if by else \
        points.agg(F.count(F.lit(1)).alias("_m"))
    step = (F.col("_m") - 1).cast("double") / F.lit(float(max_points - 1))
    picks = (sizes.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(max_points - 1))))
                  .withColumn("_src", F.when(F.col("_m") <= max_points, F.col("_i"))
                              .when(F.col("_i") == max_points - 1, F.col("_m") - 1)
                              .otherwise(F.floor(F.col("_i").cast("double") * step)).cast("int"))
                  .filter(F.col("_src") < F.col("_m")))
    joined = points.join(picks.withColumnRenamed("_src", "idx"), [*by, "idx"])
    return joined.select(*by, F.col("_i").cast("int").alias("idx"), "fpr", "tpr")


def classification_report(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means.

    Five rows per group: Benign, Malicious, accuracy, macro avg, weighted avg.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    # Class rows: each class as the positive one.
    mal_p, mal_r, mal_f = ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(2 * tp, 2 * tp + fp + fn)
    ben_p, ben_r, ben_f = ratio(tn, tn + fn), ratio(tn, tn + fp), ratio(2 * tn, 2 * tn + fn + fp)
    s_ben, s_mal = (tn + fp), (fn + tp)
    total = tn + fp + fn + tp
    acc = ratio(tp + tn, total)
    w_b, w_m = ratio(s_ben, total), ratio(s_mal, total)

    def row(label, prec, rec, f1, support):
        return F.struct(F.lit(label).alias("label"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    rows = F.array(
        row(BENIGN, ben_p, ben_r, ben_f, s_ben),
        row(MALICIOUS, mal_p, mal_r, mal_f, s_mal),
        row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), acc, total),
        row("macro avg", (ben_p + mal_p) / 2, (ben_r + mal_r) / 2, (ben_f + mal_f) / 2, total),
        row("weighted avg", ben_p * w_b + mal_p * w_m, ben_r * w_b + mal_r * w_m,
            ben_f * w_b + mal_f * w_m, total),
    )
    return cells.select(*by, F.explode(rows).alias("_r")).select(*by, "_r.*")


def confusion_margins(df: DataFrame, by: Sequence[str] = (), y: str = "y", p: str = "p") -> DataFrame:
    """The 3 x 3 table of truth x predicted with totals (null = total) and row percents.

    Cells are counted once per group (at most four rows per group), and the
    margins are sums over that small table; absent cells are filled with 0.
    """
    if not by:
        return confusion_margins(df.withColumn("_all", F.lit(0)), ["_all"], y, p).drop("_all")
    by = list(by)
    total = "_total"
    truth_c = F.when(F.col(y) == 1, MALICIOUS).otherwise(BENIGN)
    pred_c = F.when(is_flagged(p) == 1, MALICIOUS).otherwise(BENIGN)
    cells = (df.select(*by, truth_c.alias("truth"), pred_c.alias("predicted"))
               .groupBy(*by, "truth", "predicted").agg(F.count(F.lit(1)).alias("n")))
    margins = (cells.unionByName(cells.groupBy(*by, "truth").agg(F.sum("n").alias("n"))
                                      .withColumn("predicted", F.lit(total)))
                    .unionByName(cells.groupBy(*by, "predicted").agg(F.sum("n").alias("n"))
                                      .withColumn("truth", F.lit(total)))
                    .unionByName(cells.groupBy(*by).agg(F.sum("n").alias("n"))
                                      .withColumn("truth", F.lit(total)).withColumn("predicted", F.lit(total))))
    labels = F.array(F.lit(BENIGN), F.lit(MALICIOUS), F.lit(total))
    grid = (cells.select(*by).distinct()
                 .withColumn("truth", F.explode(labels))
                 .withColumn("predicted", F.explode(labels)))
    full = (grid.join(margins, [*by, "truth", "predicted"], "left")
                .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))
    w = Window.partitionBy(*by, "truth")
    truth_total = F.sum(F.when(F.col("predicted") == total, F.col("n"))).over(w)
    pct = F.when((F.col("truth") != total) & (truth_total > 0), F.col("n") * 100.0 / truth_total)

    def untotal(c: str):
        return F.when(F.col(c) != total, F.col(c)).alias(c)

    return full.select(*by, untotal("truth"), untotal("predicted"), "n", pct.alias("pct_of_truth"))
