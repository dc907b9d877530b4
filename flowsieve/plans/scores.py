"""Jobs over the deployed models' score log joined to the labelled flows.

A model key is (model_name, model_version).  Every job evaluates all keys in
one pass; ordered results (ROC, alerts, pages) carry explicit rank columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import half_even, is_flagged, predicted_label, ratio, truth
from flowsieve.operators import evaluation as E
from flowsieve.operators import scored as SC
from flowsieve.operators.alerts import top_k_per_group, page_of
from flowsieve.schema import ALERT_CAP, BASELINE_MALICIOUS_PCT, BENIGN, CONTEXT_COLUMNS, MALICIOUS
from flowsieve.session import run_dir
from flowsieve.sources.files import headed_csv
from flowsieve.sources.tables import flow_records, read_table

KEY = list(SC.KEY)


def _scored(spark: SparkSession, data_dir: str, flow_cols: Sequence[str] = ()) -> DataFrame:
    return SC.scored_set(read_table(spark, data_dir, "flow_scores"),
                         flow_records(spark, data_dir).select("flow_id", "label", *flow_cols),
                         flow_cols)


def evaluate_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells, rates and exact ROC AUC of every model key over its labelled flows."""
    m = E.metrics(_scored(spark, data_dir), KEY)
    return m.select(*KEY, "n", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1",
                    "tpr", "fpr", "auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of every model key from a bounded log-odds histogram.

    One aggregate reduces each key's scores to narrow bins of log-odds;
    pairs that share a bin count half, so the error is at most half the
    share of positive-negative pairs whose scores fall in one bin.
    """
    return E.histogram_auc(_scored(spark, data_dir), KEY).select(*KEY, "n", "auc_approx")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full ROC curve of every model key, collinear points removed."""
    return E.roc_points(_scored(spark, data_dir), KEY).select(*KEY, "idx", "fpr", "tpr")


def roc_curve_downsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ROC curve of every model key, at most 120 evenly spaced points."""
    pts = E.roc_points(_scored(spark, data_dir), KEY)
    return E.roc_downsample(pts, KEY).select(*KEY, "idx", "fpr", "tpr")


def confusion_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth x predicted counts with totals and per-truth percentages per model key."""
    return E.confusion_margins(_scored(spark, data_dir), KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages, per model key."""
    return E.classification_report(E.confusion_cells(_scored(spark, data_dir), KEY), KEY)


def _with_shares(counts: DataFrame) -> DataFrame:
    """Add the benign count, the flagged share and its baseline to ``n`` and ``malicious``."""
    return (counts.withColumn("benign", F.col("n") - F.col("malicious"))
                  .withColumn("malicious_pct",
                              F.coalesce(half_even(F.col("malicious") * 100.0 / F.col("n"), 2), F.lit(0.0)))
                  .withColumn("baseline_malicious_pct", F.lit(BASELINE_MALICIOUS_PCT)))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many flows each model key flags, beside the fixed 17% baseline."""
    counts = _scored(spark, data_dir).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum(is_flagged("p").cast("long")).alias("malicious"))
    return _with_shares(counts).select(
        *KEY, "n", "benign", "malicious", "malicious_pct", "baseline_malicious_pct")


def detection_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rate and mean probability per model key and raw label."""
    scored = _scored(spark, data_dir, ["label"])
    g = scored.groupBy(*KEY, F.col("label").alias("label_raw")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(is_flagged("p").cast("long")).alias("flagged"),
        F.avg("p").alias("mean_p"))
    return g.select(*KEY, "label_raw", "n", "flagged", (F.col("flagged") / F.col("n")).alias("flag_rate"),
                    "mean_p")


def evaluation_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, accuracy, F1 and AUC per model key and capture file."""
    by = [*KEY, "source_file"]
    m = E.metrics(_scored(spark, data_dir, ["source_file"]), by)
    return m.select(*by, "n", "tn", "fp", "fn", "tp", "accuracy", "f1", "auc")


def alerts_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert volume per model key and destination port (null port is its own group)."""
    scored = _scored(spark, data_dir, ["destination_port"])
    g = scored.groupBy(*KEY, "destination_port").agg(
        F.count(F.lit(1)).alias("n"), F.sum(is_flagged("p").cast("long")).alias("alerts"),
        F.sum(F.col("y").cast("long")).alias("true_attacks"))
    return g.select(*KEY, "destination_port", "n", "alerts", (F.col("alerts") / F.col("n")).alias("alert_rate"),
                    "true_attacks")


def alerts_by_file_and_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert volume per model key, capture file and destination port, to find noisy hosts within a day."""
    by = (*KEY, "source_file", "destination_port")
    g = _scored(spark, data_dir, ["source_file", "destination_port"]).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(is_flagged("p").cast("long")).alias("alerts"),
        F.sum(F.col("y").cast("long")).alias("true_attacks"))
    return g.select(*by, "n", "alerts", (F.col("alerts") / F.col("n")).alias("alert_rate"), "true_attacks")


def malicious_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow each model key flags as malicious."""
    scored = _scored(spark, data_dir)
    return scored.filter(is_flagged("p") == 1).select(*KEY, "flow_id", "p")


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every model key rescaled to [0, 1) by the key's min and max."""
    s = SC.minmax_scale(SC.distinct_scores(read_table(spark, data_dir, "flow_scores")))
    return s.select(*KEY, "flow_id", "score", "p_scaled")


def latest_version_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flow and model name, the p of the greatest model version (labelled flows only)."""
    s = SC.probability(SC.distinct_scores(read_table(spark, data_dir, "flow_scores")))
    latest = (s.groupBy("flow_id", "model_name")
               .agg(F.max_by("p", "model_version").alias("p")))
    return latest


def soft_vote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each flow's forest and neural-net probabilities, thresholded at 0.5."""
    latest = latest_version_scores(spark, data_dir).filter(F.col("model_name").isin("random_forest", "mlp"))
    flows = flow_records(spark, data_dir).select("flow_id")
    voted = (latest.groupBy("flow_id")
                   .agg(F.max(F.when(F.col("model_name") == "random_forest", F.col("p"))).alias("rf"),
                        F.max(F.when(F.col("model_name") == "mlp", F.col("p"))).alias("mlp"))
                   .filter(F.col("rf").isNotNull() & F.col("mlp").isNotNull())
                   .join(flows, "flow_id"))
    p = (F.col("rf") + F.col("mlp")) / 2
    return voted.select("flow_id", p.alias("p"), predicted_label(p).alias("predicted"))


MODEL_NAMES = ("random_forest", "mlp", "naive_bayes", "knn", "svm_rbf")


def compare_models_common(spark: SparkSession, data_dir: str, models: Sequence[str] = MODEL_NAMES) -> DataFrame:
    """AUC, accuracy and error counts of every model over the flows all of them scored."""
    latest = latest_version_scores(spark, data_dir).filter(F.col("model_name").isin(*models))
    flows = flow_records(spark, data_dir).select("flow_id", F.when(F.upper("label") == "BENIGN", 0)
                                                 .otherwise(1).cast("int").alias("y"))
    common = (latest.groupBy("flow_id").agg(F.count_distinct("model_name").alias("_k"))
                    .filter(F.col("_k") == len(models)).select("flow_id"))
    scored = latest.join(common, "flow_id").join(flows, "flow_id")
    measured = E.metrics(scored, ["model_name"]).select("model_name", "n", "tn", "fp", "fn", "tp", "auc")
    names = spark.createDataFrame([(m,) for m in models], "model_name string")
    out = (names.join(measured, "model_name", "left")
                .na.fill(0, ["n", "tn", "fp", "fn", "tp"]))
    acc = F.coalesce(F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n").cast("double")),
                     F.lit(0.0))
    return out.select("model_name", F.col("n").cast("long").alias("n"), "auc", acc.alias("accuracy"),
                      F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
                      F.col("fn").cast("long").alias("fn"))


def suspect_labels(spark: SparkSession, data_dir: str, models: Sequence[str] = MODEL_NAMES) -> DataFrame:
    """Flows whose label every model contradicts: mislabelled rows, or attacks that no model sees."""
    latest = latest_version_scores(spark, data_dir).filter(F.col("model_name").isin(*models))
    judged = latest.groupBy("flow_id").agg(F.count(F.lit(1)).alias("_k"), F.sum(is_flagged("p")).alias("_flagged"),
                                           F.avg("p").alias("mean_p"))
    agreed = judged.filter((F.col("_k") == len(models)) & F.col("_flagged").isin(0, len(models)))
    flows = flow_records(spark, data_dir).select("flow_id", "source_file", "line_no", F.col("label").alias("label_raw"),
                                                 truth("label").alias("y"))
    answer = F.when(F.col("_flagged") == 0, F.lit(BENIGN)).otherwise(F.lit(MALICIOUS))
    return (agreed.join(flows, "flow_id").filter((F.col("_flagged") == 0) == (F.col("y") == 1))
                  .select("flow_id", "source_file", "line_no", "label_raw", "y", answer.alias("predicted"), "mean_p"))


def operating_thresholds(spark: SparkSession, data_dir: str, fpr_below: float = 0.05,
                         accuracy_above: float = 0.90) -> DataFrame:
    """The lowest threshold of every model key that keeps false positives rare, and what it detects.

    Thresholds are the key's own scores.  Without one below the false-positive
    target the threshold is null and nothing is flagged.
    """
    hist = E.saved_histogram(_scored(spark, data_dir), KEY)
    totals = SC.per_key(hist.groupBy(*KEY).agg(
        F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"), F.sum(F.col("pos") * is_flagged("p")).alias("_default")))
    steps = E.running_desc(hist, KEY, "p", ["pos", "neg"]).join(totals, KEY)
    best = (steps.filter(ratio(F.col("cum_neg"), F.col("_neg")) < fpr_below)
                 .groupBy(*KEY).agg(F.min(F.struct("p", "cum_pos", "cum_neg")).alias("_best")))
    flagged = totals.join(best, KEY, "left").select(
        *KEY, F.col("_best.p").alias("threshold"), F.coalesce("_best.cum_pos", F.lit(0)).alias("tp"),
        F.coalesce("_best.cum_neg", F.lit(0)).alias("fp"), "_pos", "_neg", "_default")
    cells = flagged.withColumn("tn", F.col("_neg") - F.col("fp")).withColumn("fn", F.col("_pos") - F.col("tp"))
    return E.rates(cells).select(
        *KEY, (F.col("_pos") + F.col("_neg")).alias("n"), "threshold", "tn", "fp", "fn", "tp", "fpr", "recall", "accuracy",
        ratio(F.col("_default"), F.col("_pos")).alias("recall_default"),
        ((F.col("fpr") < fpr_below) & (F.col("accuracy") > accuracy_above)).alias("meets_gate"))


def _alert_order(p: str = "p", row: str = "flow_id") -> list:
    """Flagged first, then unrounded p descending, then input order."""
    return [F.desc(is_flagged(p)), F.desc(p), F.asc(row)]


def top_alerts(spark: SparkSession, data_dir: str, cap: int = ALERT_CAP) -> DataFrame:
    """The ``cap`` highest-ranked flows of every model key."""
    scored = _scored(spark, data_dir).select(*KEY, "flow_id", "predicted", "p")
    top = top_k_per_group(scored, KEY, _alert_order(), cap, out="rank")
    return top.select(*KEY, "rank", "flow_id", "predicted", "p")


def sort_and_page(spark: SparkSession, data_dir: str, model: tuple[str, str] = ("random_forest", "v1"),
                  column: str = "flow_duration", page: int = 3, size: int = 100,
                  descending: bool | None = None) -> DataFrame:
    """One page of a model's scored flows sorted on ``column``, nulls last.

    Numeric columns sort descending by default and text ascending; ties
    follow the alert order.  The page is clamped to the available pages.
    """
    scored = (_scored(spark, data_dir, [column] if column not in ("p", "flow_id") else [])
              .filter((F.col("model_name") == model[0]) & (F.col("model_version") == model[1])))
    dtype = dict(scored.dtypes)[column]
    if descending is None:
        descending = dtype != "string"
    key = F.desc_nulls_last(column) if descending else F.asc_nulls_last(column)
    order = [key, *_alert_order()]
    return page_of(scored.select("flow_id", column, "predicted", "p"), order, page, size).select(
        "position", "flow_id", column, "predicted", "p")


def prediction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction rows with six context columns exactly as captured."""
    scored = _scored(spark, data_dir, ["label", *CONTEXT_COLUMNS])
    return scored.select(*KEY, "flow_id", "predicted", half_even(F.col("p"), 4).alias("proba_malicious"),
                         F.col("label").alias("true"), *CONTEXT_COLUMNS)


def export_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every scored flow per model key, in input order, also written as one headed CSV per key.

    ``row`` is the 0-based position within the key by flow_id, computed
    with a distributed rank (no single-task window).
    """
    from flowsieve.operators.alerts import dense_position
    scored = _scored(spark, data_dir, ["label"])
    rows = dense_position(scored, KEY, "flow_id", out="row")
    out = rows.select(*KEY, "row", "flow_id", "predicted", half_even(F.col("p"), 4).alias("proba_malicious"),
                      F.col("label").alias("true"))
    out_dir = out_dir or run_dir(spark, "predictions")
    ordered = (out.repartitionByRange(*KEY, "row").sortWithinPartitions(*KEY, "row")
                  .select(*KEY, "row", "predicted", "proba_malicious", "true"))
    headed_csv(ordered.write.partitionBy(*KEY)).csv(out_dir)
    return out


def score_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per model key: counts, metrics, confusion cells, display ROC and truncation flag."""
    hist = E.saved_histogram(_scored(spark, data_dir), KEY)
    measured = _with_shares(E.histogram_metrics(hist, KEY).withColumn("malicious", F.col("fp") + F.col("tp")))
    report = (measured.withColumnRenamed("n", "n_rows").join(E.display_curve(hist, KEY), KEY, "left")
                     .withColumn("rows_truncated", F.col("n_rows") > F.lit(ALERT_CAP))
                     .select(*KEY, "n_rows", "benign", "malicious", "malicious_pct", "baseline_malicious_pct",
                             "accuracy", "precision", "recall", "f1", "auc", "tn", "fp", "fn", "tp",
                             "roc_fpr", "roc_tpr", "rows_truncated"))
    report.write.json(out_dir or run_dir(spark, "score-report"))
    return report


def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flagged share and mean probability of every model key, from the score log.

    Uses the day each score was logged (UTC); a sudden change in a model's
    flagged share or mean probability points to drift in traffic or model.
    Labelled flows only, as in the other score-log jobs.
    """
    scores = read_table(spark, data_dir, "flow_scores").filter(F.col("score").isNotNull())
    # The UTC calendar day, whatever the session time zone.
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    utc_day = F.to_date(F.to_utc_timestamp(F.col("scored_at"), tz))
    logged = scores.select(*KEY, "flow_id", "score", utc_day.alias("day")).distinct()
    p = SC.probability(logged.select(*KEY, "flow_id", "score").distinct())
    day_of = logged.groupBy(*KEY, "flow_id", "score").agg(F.min("day").alias("day"))
    scored = (p.join(day_of, [*KEY, "flow_id", "score"])
               .join(flow_records(spark, data_dir).select("flow_id"), "flow_id"))
    g = scored.groupBy(*KEY, "day").agg(F.count(F.lit(1)).alias("n"),
                                        F.sum(is_flagged("p").cast("long")).alias("flagged"),
                                        F.avg("p").alias("mean_p"))
    return g.select(*KEY, "day", "n", "flagged", (F.col("flagged") / F.col("n")).alias("flag_rate"), "mean_p")
