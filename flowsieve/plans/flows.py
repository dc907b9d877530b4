"""Jobs over the labelled capture flows: counts, splits, samples and statistics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import half_even, predicted_label, truth
from flowsieve.operators import evaluation as E
from flowsieve.operators import features as FT
from flowsieve.operators import sampling as S
from flowsieve.operators import summaries as SM
from flowsieve.operators.naive_bayes import fit_naive_bayes
from flowsieve.schema import FEATURES
from flowsieve.session import run_dir
from flowsieve.sources.files import headed_csv
from flowsieve.sources.tables import flow_records, read_table, stage_flows

SEED = 7

# Sampling presets: (label pattern, weight) in draw order, and the attack share.
REALISTIC_QUOTAS = [
    (r"^DoS Hulk$", 200), (r"^PortScan$", 150), (r"^DDoS$", 150), (r"^FTP-Patator$", 80),
    (r"^SSH-Patator$", 80), (r"^DoS GoldenEye$", 60), (r"^DoS slowloris$", 60),
    (r"^DoS Slowhttptest$", 60), (r"^Bot$", 80), (r"^Web Attack.*Brute Force$", 30),
    (r"^Web Attack.*XSS$", 30), (r"^Web Attack.*Sql Injection$", 10), (r"^Infiltration$", 10),
    (r"^Heartbleed$", 11),
]
STRESS_QUOTAS = [
    (r"^DoS slowloris$", 250), (r"^DoS Slowhttptest$", 250), (r"^Bot$", 600),
    (r"^Web Attack.*Brute Force$", 800), (r"^Web Attack.*XSS$", 562),
    (r"^Web Attack.*Sql Injection$", 21), (r"^Infiltration$", 36), (r"^Heartbleed$", 11),
]
PRESETS = {"realistic": (REALISTIC_QUOTAS, 0.20), "stress": (STRESS_QUOTAS, 0.50)}


# ---------------------------------------------------------------- counts

def capture_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per capture file and in total (source_file null)."""
    return SM.rows_per_source(flow_records(spark, data_dir).select("source_file"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per raw label, largest first, with a 1-based rank."""
    return SM.label_distribution(flow_records(spark, data_dir).select("label"))


def class_balance_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benign and malicious truth counts per capture file and overall."""
    flows = flow_records(spark, data_dir).select("source_file", "label")
    return SM.class_balance(flows, by=["source_file"]).select(
        "source_file", "size", "benign", "malicious", "pct_malicious")


def filter_by_label(spark: SparkSession, data_dir: str, pattern: str = r"^Web Attack.*XSS$") -> DataFrame:
    """Flows whose raw label contains a match of ``pattern``."""
    flows = flow_records(spark, data_dir).select("flow_id", "label")
    return SM.filter_by_label(flows, pattern).select("flow_id", F.col("label").alias("label_raw"))


# ---------------------------------------------------------------- staging and splits

def staged_split(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 seed: int = SEED, flows: DataFrame | None = None) -> DataFrame:
    """Validate, clean and split the flows 70/15/15; write them partitioned by split.

    Returns the written table read back, so later jobs prune by ``split``
    and never recompute the split.
    """
    flows = flow_records(spark, data_dir) if flows is None else flows
    staged = stage_flows(flows)
    split = S.stratified_split(staged, seed=seed)
    out_dir = out_dir or run_dir(spark, "staged")
    split.write.partitionBy("split").parquet(out_dir, compression="zstd")
    return spark.read.parquet(out_dir)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow's split with exact per-class counts (staged table written by split)."""
    return staged_split(spark, data_dir).select("flow_id", "y", "split")


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth counts of train, validation and test, and overall (split null)."""
    split = S.stratified_split(stage_flows(flow_records(spark, data_dir)).select("flow_id", "y"), seed=SEED)
    return SM.class_balance(split, by=["split"], y="y").select(
        "split", "size", "benign", "malicious", "pct_malicious")


def _labelled(spark, data_dir) -> DataFrame:
    return flow_records(spark, data_dir).select("flow_id", truth("label").alias("y"))


def stratified_subsample(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    """Exactly n flows in class proportion (all flows when n >= N)."""
    return S.stratified_subsample(_labelled(spark, data_dir), n, seed=SEED).select("flow_id", "y")


def stratified_fraction(spark: SparkSession, data_dir: str, n: int = 200_000) -> DataFrame:
    """The fraction n / N of each class, rounded per class."""
    return S.stratified_fraction(_labelled(spark, data_dir), n, seed=SEED).select("flow_id", "y")


def uniform_sample(spark: SparkSession, data_dir: str, n: int = 500_000) -> DataFrame:
    """min(n, N) flows drawn uniformly without replacement."""
    return S.uniform_sample(flow_records(spark, data_dir).select("flow_id"), n, seed=SEED)


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """A seeded permutation of all flows: positions 0..N-1."""
    return S.shuffle_rows(flow_records(spark, data_dir).select("flow_id"), seed=seed).select(
        "flow_id", "position")


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each flow's fold 0..k-1, keeping class proportions."""
    return S.stratified_kfold(_labelled(spark, data_dir), k, seed=SEED).select("flow_id", "y", "fold")


# ---------------------------------------------------------------- evaluation samples

def _write_sample_csv(sample: DataFrame, out_dir: str) -> None:
    """All original columns, uncleaned, as one headed CSV folder."""
    headed_csv(sample.write).csv(out_dir)


def balanced_sample(spark: SparkSession, data_dir: str, rows: int = 500,
                    out_dir: str | None = None) -> DataFrame:
    """Half benign, half attack flows, shuffled; also written as a headed CSV."""
    flows = flow_records(spark, data_dir)
    sample = S.balanced_sample(flows, rows=rows, seed=SEED)
    _write_sample_csv(sample.orderBy("position").drop("position"), out_dir or run_dir(spark, "balanced-sample"))
    return sample.select("position", "flow_id", F.col("label").alias("label_raw"))


def quota_samples(spark: SparkSession, flows: DataFrame, presets: dict, rows: int = 5000,
                  out_dir: str | None = None) -> DataFrame:
    """Quota samples for ``presets``; each written as a headed CSV with its label counts."""
    sample = S.quota_sample(flows, presets, rows=rows, seed=SEED).checkpoint()
    out_dir = out_dir or run_dir(spark, "quota-sample")
    flow_cols = [c for c in flows.columns]
    for preset in presets:
        part = sample.filter(F.col("preset") == preset)
        _write_sample_csv(part.orderBy("position").select(*flow_cols), os.path.join(out_dir, preset))
        (part.groupBy(F.col("label").alias("label_raw")).count()
             .write.parquet(os.path.join(out_dir, f"{preset}-label-counts")))
    return sample


def realistic_quota_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """5,000 flows: 20% attacks drawn by per-family quotas, topped up with benign flows."""
    s = quota_samples(spark, flow_records(spark, data_dir), {"realistic": PRESETS["realistic"]})
    return s.select("position", "flow_id", "quota", F.col("label").alias("label_raw"))


def stress_quota_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """5,000 flows: half hard-to-detect attacks by quota, half benign."""
    s = quota_samples(spark, flow_records(spark, data_dir), {"stress": PRESETS["stress"]})
    return s.select("position", "flow_id", "quota", F.col("label").alias("label_raw"))


def presets_from_table(specs: DataFrame) -> dict:
    """Sampling presets from a (preset, position, pattern, weight, attack_frac) table.

    The preset table is a small parameter table (a few rows per preset).
    """
    presets: dict = {}
    for r in specs.dropDuplicates(["preset", "position"]).orderBy("preset", "position").collect():
        quotas, _ = presets.setdefault(r["preset"], ([], r["attack_frac"]))
        quotas.append((r["pattern"], int(r["weight"])))
    return presets


def quota_sample_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quota sample per preset of the sampling-preset table, in one job."""
    presets = presets_from_table(read_table(spark, data_dir, "quota_specs"))
    s = quota_samples(spark, flow_records(spark, data_dir), presets)
    return s.select("preset", "position", "flow_id", "quota", F.col("label").alias("label_raw"))


# ---------------------------------------------------------------- feature statistics

def standard_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of every clean feature, in canonical order."""
    staged = stage_flows(flow_records(spark, data_dir))
    mean, std, _ = FT.scaler_stats(staged, FEATURES)
    return FT.scaler_table(spark, FEATURES, mean, std)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of distinct clean features."""
    staged = stage_flows(flow_records(spark, data_dir))
    return FT.correlation_pairs(spark, FEATURES, FT.correlation(staged, FEATURES))


def correlation_filter(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Which features the correlation filter keeps (greedy, canonical order)."""
    staged = stage_flows(flow_records(spark, data_dir))
    keep = FT.greedy_keep(FT.correlation(staged, FEATURES), threshold)
    rows = [(i, f, bool(k)) for i, (f, k) in enumerate(zip(FEATURES, keep))]
    return spark.createDataFrame(rows, "position int, feature string, kept boolean")


# ---------------------------------------------------------------- naive Bayes

def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on all clean flows: priors, means and smoothed variances."""
    staged = stage_flows(flow_records(spark, data_dir))
    return fit_naive_bayes(staged, FEATURES).params_table(spark)


def naive_bayes_score_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow scored by naive Bayes fitted on all flows, thresholded at 0.5."""
    staged = stage_flows(flow_records(spark, data_dir))
    model = fit_naive_bayes(staged, FEATURES)
    return model.transform(staged).select("flow_id", "p", predicted_label("p").alias("predicted"))


def minimum_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out flows a freshly trained naive Bayes model flags, and how often it is right.

    Stage and split the flows, fit the standard scaler and naive Bayes on the
    training rows, score the test rows and report one row of counts and rates.
    """
    staged = staged_split(spark, data_dir)
    train = staged.filter(F.col("split") == "train")
    test = staged.filter(F.col("split") == "test")
    mean, std, _ = FT.scaler_stats(train, FEATURES)
    scaling = FT.scaled_columns(FEATURES, mean, std)
    model = fit_naive_bayes(train.select("flow_id", "y", *scaling), FEATURES)
    scored = model.transform(test.select("flow_id", "y", *scaling)).select("y", "p")
    cells = E.rates(E.confusion_cells(scored))
    flagged = F.col("fp") + F.col("tp")
    return cells.select(
        F.col("n").alias("n_test"), (F.col("n") - flagged).alias("benign"), flagged.alias("malicious"),
        F.coalesce(half_even(flagged * 100.0 / F.col("n"), 2), F.lit(0.0)).alias("malicious_pct"),
        "accuracy", "precision", "recall", "f1", "tpr", "fpr")


# ---------------------------------------------------------------- neighbours

def knn_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact k nearest malicious neighbours of every malicious flow in standardised space."""
    from flowsieve.operators.neighbors import knn_join
    staged = stage_flows(flow_records(spark, data_dir))
    mean, std, _ = FT.scaler_stats(staged, FEATURES)
    scaled = staged.filter(F.col("y") == 1).select("flow_id", *FT.scaled_columns(FEATURES, mean, std))
    pairs = knn_join(scaled, scaled, k, FEATURES)
    return pairs.select(F.col("query_id").alias("flow_id"), "rank", F.col("neighbor_id").alias("neighbor_flow_id"),
                        "distance")


def evaluate_realistic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the realistic evaluation sample and report naive Bayes (fitted on all flows) on it."""
    flows = flow_records(spark, data_dir)
    sample = quota_samples(spark, flows, {"realistic": PRESETS["realistic"]})
    staged_all = stage_flows(flows)
    model = fit_naive_bayes(staged_all, FEATURES)
    scored = model.transform(stage_flows(sample.drop("preset", "quota", "position"))).select("y", "p")
    flagged = F.col("fp") + F.col("tp")
    return E.metrics(scored).select(
        F.col("n").alias("n_rows"), (F.col("fn") + F.col("tp")).alias("positives"),
        F.coalesce(half_even(flagged * 100.0 / F.col("n"), 2), F.lit(0.0)).alias("malicious_pct"),
        "accuracy", "precision", "recall", "f1", "auc", "tn", "fp", "fn", "tp")


def approx_knn_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Approximate k nearest malicious neighbours of every malicious flow (slab blocking)."""
    from flowsieve.operators.neighbors import approx_knn_join
    staged = stage_flows(flow_records(spark, data_dir))
    mean, std, _ = FT.scaler_stats(staged, FEATURES)
    scaled = staged.filter(F.col("y") == 1).select("flow_id", *FT.scaled_columns(FEATURES, mean, std))
    pairs = approx_knn_join(scaled, k, FEATURES)
    return pairs.select(F.col("query_id").alias("flow_id"), F.col("neighbor_id").alias("neighbor_flow_id"), "rank",
                        "distance")
