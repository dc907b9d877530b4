"""Training jobs: tune, test, save and compare the flow classifiers.

Each ``*_model`` job stages and splits the capture flows (written once,
partitioned by split), cuts the training rows where the model needs a cap,
tunes the model's grid by 5-fold cross-validated F1, refits the winner on
all training rows, tests it, and saves the model with its run record.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import predicted_label
from flowsieve.operators import evaluation as E
from flowsieve.operators import sampling as S
from flowsieve.operators.pipeline import (FlowPipeline, PreparedFolds, fit_pipeline, grid_search,
                                         prepare_folds, refit_best, test_metrics, text_params)
from flowsieve.plans.flows import SEED, staged_split
from flowsieve.schema import FEATURES
from flowsieve.session import ensure_checkpoint_dir, run_dir, temporary_dirs, written
from flowsieve.sources.files import add_text, added_texts
from flowsieve.sources.saves import load_record, model_dir, save_run
from flowsieve.sources.tables import flow_records, stage_flows

# Tuning grids per model, in candidate order.
GRIDS: dict[str, list[dict]] = {
    "naive_bayes": [{"var_smoothing": v} for v in (1e-9, 1e-8, 1e-7)],
    "decision_tree": [{"max_depth": d, "min_samples_leaf": m} for d in (None, 20, 40) for m in (1, 5)],
    "random_forest": [{"n_estimators": n, "max_depth": d, "min_samples_leaf": m}
                      for n in (100, 300) for d in (None, 30) for m in (1, 5)],
    "mlp": [{"hidden_layer_sizes": h, "alpha": a} for h in ([64], [128, 64]) for a in (1e-4, 1e-3)],
    "svm_rbf": [{"C": c, "gamma": g} for c in (1.0, 10.0) for g in ("scale", 0.01)],
    "knn": [{"n_neighbors": k, "weights": w} for k in (5, 11, 25) for w in ("uniform", "distance")],
}
# Training-row caps of the expensive models.
TRAIN_CAPS = {"svm_rbf": 100_000, "knn": 200_000}
MODEL_ORDER = ("naive_bayes", "decision_tree", "random_forest", "mlp", "svm_rbf", "knn")
ENSEMBLE = "ensemble_rf_mlp"

RECORD_SCHEMA = ("name string, best_params map<string,string>, best_cv_score double, fit_seconds double, "
                 "n_train_used bigint, n_test bigint, accuracy double, precision double, recall double, "
                 "f1 double, auc double, tpr double, fpr double, tn bigint, fp bigint, fn bigint, tp bigint")


def effective_params():
    """Key of the parameters the fitted model actually sees.

    MLlib trees stop at depth 30, so 'unlimited', 30 and 40 train the same
    model; such candidates are fitted once.
    """
    def key(p: dict) -> str:
        q = dict(p)
        if "max_depth" in q:
            q["max_depth"] = 30 if q["max_depth"] is None else min(int(q["max_depth"]), 30)
        return json.dumps(q, sort_keys=True)
    return key


def _split_parts(spark: SparkSession, data_dir: str, staged: DataFrame | None):
    staged = staged if staged is not None else staged_split(spark, data_dir)
    return staged.filter(F.col("split") == "train").drop("split"), staged.filter(F.col("split") == "test").drop(
        "split")


def _record(name: str, params: dict, cv: float | None, seconds: float, n_train: int, n_test: int,
            m: dict) -> dict:
    return {"name": name, "best_params": text_params(params), "best_cv_score": cv, "fit_seconds": seconds,
            "n_train_used": n_train, "n_test": n_test,
            **{k: (float(m[k]) if m[k] is not None else None)
               for k in ("accuracy", "precision", "recall", "f1", "auc", "tpr", "fpr")},
            **{k: int(m[k]) for k in ("tn", "fp", "fn", "tp")}}


def prepare_training(spark: SparkSession, train: DataFrame, kind: str | None = None,
                     seed: int = SEED, shared: bool = False) -> PreparedFolds:
    """Cut the training rows where ``kind`` needs a cap, then prepare 5 stratified folds, ``shared`` by several models."""
    ensure_checkpoint_dir(spark)
    if kind in TRAIN_CAPS:
        train = written(S.stratified_subsample(train, TRAIN_CAPS[kind], seed=seed), "training-rows")
    folds = S.stratified_kfold(train.select("flow_id", "y"), 5, seed=seed)
    return prepare_folds(train, folds, 5, seed=seed, shared=shared)


def tune_and_test(spark: SparkSession, kind: str, train: DataFrame, test: DataFrame, out_dir: str | None,
                  grid: list[dict] | None = None, seed: int = SEED,
                  prepared: PreparedFolds | None = None, run: int = 1) -> tuple[dict, FlowPipeline, list[dict]]:
    """Grid-search ``kind`` on ``train``, refit the winner, test it and save it.

    ``prepared`` (folds already preprocessed) is reused when given and the
    model needs no training cap below its size.
    """
    t0 = time.perf_counter()
    if prepared is None or (kind in TRAIN_CAPS and TRAIN_CAPS[kind] < prepared.n_train):
        prepared = prepare_training(spark, train, kind, seed)
    results = grid_search(prepared, kind, grid or GRIDS[kind], seed=seed, effective=effective_params())
    best = next(r for r in results if r["chosen"])
    model = refit_best(prepared, kind, best["params"], seed=seed)
    seconds = time.perf_counter() - t0
    metrics = test_metrics(model, test)
    record = _record(kind, best["params"], best["mean_f1"], seconds, prepared.n_train, metrics["n"], metrics)
    if out_dir:
        save_run(model, record | {"run": run}, out_dir)
    return record, model, results


def records_frame(spark: SparkSession, records: list[dict], schema: str = RECORD_SCHEMA) -> DataFrame:
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in records], schema)


def train_model(spark: SparkSession, data_dir: str, kind: str, out_dir: str | None = None) -> DataFrame:
    """Tune, test and save one model; its run record as one row."""
    train, test = _split_parts(spark, data_dir, None)
    record, _, _ = tune_and_test(spark, kind, train, test, out_dir or run_dir(spark, "models"))
    return records_frame(spark, [record])


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned and tested Gaussian naive Bayes: its run record."""
    return train_model(spark, data_dir, "naive_bayes")


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned and tested decision tree: its run record."""
    return train_model(spark, data_dir, "decision_tree")


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned and tested random forest: its run record."""
    return train_model(spark, data_dir, "random_forest")


def mlp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned and tested multilayer perceptron: its run record."""
    return train_model(spark, data_dir, "mlp")


def svm_rbf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned and tested RBF SVM (random Fourier features): its run record."""
    return train_model(spark, data_dir, "svm_rbf")


def knn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned and tested k-nearest-neighbour vote: its run record."""
    return train_model(spark, data_dir, "knn")


def grid_search_cv(spark: SparkSession, data_dir: str, kind: str = "naive_bayes") -> DataFrame:
    """Every grid candidate's mean and std F1 over 5 stratified folds, rank and choice."""
    ensure_checkpoint_dir(spark)
    train, _ = _split_parts(spark, data_dir, None)
    prepared = prepare_training(spark, train, kind)
    results = grid_search(prepared, kind, GRIDS[kind], seed=SEED, effective=effective_params())
    rows = [(r["candidate"], text_params(r["params"]), r["mean_f1"], r["std_f1"], r["rank"], r["chosen"])
            for r in results]
    return spark.createDataFrame(rows, "candidate int, params map<string,string>, mean_f1 double, std_f1 double, "
                                       "rank int, chosen boolean")


def _train_full(spark: SparkSession, data_dir: str, out_dir: str, models: tuple[str, ...]) -> list[dict]:
    """Run records of all models in ``out_dir``, after training those that are not saved there."""
    # The number of this run in the folder: each run leaves a note when it starts.
    notes = os.path.join(out_dir, "runs")
    run = 1 + len(added_texts(notes, spark))
    add_text(notes, "started", spark)
    # A restarted job reuses the first staged split that was finished.
    splits = os.path.join(out_dir, "split")
    if not added_texts(splits, spark):
        staged_dir = run_dir(spark, "staged")
        staged_split(spark, data_dir, staged_dir)
        add_text(splits, f"{staged_dir}/", spark)  # the slash ends a whole name
    staged = spark.read.parquet(min(text for text in added_texts(splits, spark) if text.endswith("/")))
    train, test = _split_parts(spark, data_dir, staged)
    records = {kind: load_record(out_dir, kind, spark) for kind in (*models, ENSEMBLE)}
    prepared = None
    for kind in models:
        if records[kind] is None:
            # One fold preparation serves every model without a smaller cap.
            prepared = prepared or prepare_training(spark, train, None, SEED, True)
            tune_and_test(spark, kind, train, test, out_dir, prepared=prepared, run=run)
            records[kind] = load_record(out_dir, kind, spark)
    if records[ENSEMBLE] is None and all(records.get(kind) for kind in ("random_forest", "mlp")):
        save_run(None, soft_vote_record(spark, out_dir, test) | {"run": run}, out_dir)
        records[ENSEMBLE] = load_record(out_dir, ENSEMBLE, spark)
    return [record for record in records.values() if record]


def train_full_models(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      models: tuple[str, ...] = MODEL_ORDER) -> DataFrame:
    """Train every model and the forest + perceptron soft-voting ensemble.

    Models that were saved whole in ``out_dir``, with their run records, are
    skipped, so a restarted job continues where it stopped.
    """
    return records_frame(spark, _train_full(spark, data_dir, out_dir or run_dir(spark, "models"), models))


def resume_full_training(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Finish the training run that was stopped in ``out_dir``: test metrics per model, and in which ``run``
    of this folder the model was fitted."""
    columns = ("name string, run int, n_train_used bigint, n_test bigint, accuracy double, precision double, recall double, "
               "f1 double, auc double, tpr double, fpr double, tn bigint, fp bigint, fn bigint, tp bigint")
    return records_frame(spark, _train_full(spark, data_dir, out_dir, MODEL_ORDER), columns)


def soft_vote(spark: SparkSession, out_dir: str, rows: DataFrame) -> DataFrame:
    """Mean of the saved forest's and perceptron's p, each behind its own preprocessing."""
    rf = FlowPipeline.load(spark, model_dir(out_dir, "random_forest", spark)).transform(rows)
    mlp = FlowPipeline.load(spark, model_dir(out_dir, "mlp", spark)).transform(rows)
    return (rf.select("flow_id", "y", F.col("p").alias("_rf"))
              .join(mlp.select("flow_id", F.col("p").alias("_mlp")), "flow_id")
              .withColumn("p", (F.col("_rf") + F.col("_mlp")) / 2))


def soft_vote_record(spark: SparkSession, out_dir: str, test: DataFrame) -> dict:
    t0 = time.perf_counter()
    scored = soft_vote(spark, out_dir, test).select("y", "p")
    m = E.metrics(scored).first().asDict()
    rec = _record(ENSEMBLE, {}, None, time.perf_counter() - t0, 0, m["n"], m)
    rec["best_params"] = {"voting": "soft", "components": '["random_forest", "mlp"]'}
    rf = load_record(out_dir, "random_forest")
    rec["n_train_used"] = rf["n_train_used"] if rf else 0
    return rec


def train_quick_forest(spark: SparkSession, data_dir: str, subsample: int | None = None,
                       trees: int = 200, out_dir: str | None = None) -> DataFrame:
    """Quick job: optional stratified cut, split, scaling + oversampling + forest; per-class test report."""
    ensure_checkpoint_dir(spark)
    flows = flow_records(spark, data_dir)
    if subsample:
        staged = stage_flows(flows)
        keep = S.stratified_fraction(staged.select("flow_id", "y"), subsample, seed=SEED).select("flow_id")
        flows = flows.join(keep, "flow_id", "left_semi")
    staged = staged_split(spark, data_dir, flows=flows)
    train = staged.filter(F.col("split") == "train").drop("split")
    test = staged.filter(F.col("split") == "test").drop("split")
    model = fit_pipeline(train, "random_forest", {"n_estimators": trees, "max_depth": None, "min_samples_leaf": 1},
                         correlation_filter=False, seed=SEED)
    measured = E.metrics(model.transform(test).select("y", "p")).checkpoint()
    report = E.classification_report(measured, ["auc"]).select("label", "precision", "recall", "f1", "support", "auc")
    out_dir = out_dir or run_dir(spark, "quick-forest")
    model.save(os.path.join(out_dir, "model"))
    report.write.json(os.path.join(out_dir, "report"))
    return report


def top_features(spark: SparkSession, data_dir: str, k: int = 15, out_dir: str | None = None) -> DataFrame:
    """The k largest impurity importances of the tuned forest, named through the filter's kept list."""
    train, test = _split_parts(spark, data_dir, None)
    _, model, _ = tune_and_test(spark, "random_forest", train, test, out_dir or run_dir(spark, "models"))
    imp = model.classifier.importances()
    kept = model.prep.kept
    order = sorted(range(len(kept)), key=lambda i: (-imp[i], FEATURES.index(kept[i])))[:k]
    rows = [(r + 1, kept[i], float(imp[i])) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def learning_curve(spark: SparkSession, data_dir: str, fractions=(0.10, 0.25, 0.50, 0.75, 1.00),
                   cap: int = 500_000, k: int = 3, trees: int = 100) -> DataFrame:
    """Training and validation macro F1 of a forest pipeline at growing training sizes."""
    ensure_checkpoint_dir(spark)
    train, _ = _split_parts(spark, data_dir, None)
    train = S.uniform_sample(train, cap, seed=SEED).checkpoint()
    folds = S.stratified_kfold(train.select("flow_id", "y"), k, seed=SEED)
    data = train.join(folds.select("flow_id", "fold"), "flow_id").checkpoint()
    jobs = []
    for f in range(k):
        fit_part = data.filter(F.col("fold") != f).drop("fold")
        val = data.filter(F.col("fold") == f).drop("fold")
        ordered = S.shuffle_rows(fit_part, seed=f"curve:{f}").checkpoint()
        n = ordered.count()
        for frac in fractions:
            jobs.append((f, float(frac), max(2, int(round(frac * n))), ordered, val))

    def fit_one(job):
        _, frac, size, ordered, val = job
        part = ordered.filter(F.col("position") < size).drop("position")
        with temporary_dirs(spark):
            model = fit_pipeline(part, "random_forest", {"n_estimators": trees, "max_depth": None,
                                                         "min_samples_leaf": 1}, seed=SEED)
            return (frac, size, _macro_f1(model.transform(part)), _macro_f1(model.transform(val)))

    # The fits are independent Spark jobs; run a few at a time.
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(fit_one, jobs))
    df = spark.createDataFrame(rows, "fraction double, train_size long, train_f1 double, val_f1 double")
    g = df.groupBy("fraction").agg(F.round(F.avg("train_size")).cast("long").alias("train_size"),
                                   F.avg("train_f1").alias("train_f1_mean"), F.stddev_pop("train_f1").alias(
                                       "train_f1_std"),
                                   F.avg("val_f1").alias("val_f1_mean"), F.stddev_pop("val_f1").alias("val_f1_std"))
    return g.withColumn("gap", F.col("train_f1_mean") - F.col("val_f1_mean")).orderBy("fraction")


def _macro_f1(scored: DataFrame) -> float:
    rep = E.classification_report(E.confusion_cells(scored.select("y", "p")))
    return float(rep.filter(F.col("label") == "macro avg").first()["f1"])


def save_and_reload_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save a model with its metadata, reload it in a new session and score with both."""
    out_dir = out_dir or run_dir(spark, "models")
    train, test = _split_parts(spark, data_dir, None)
    record, model, _ = tune_and_test(spark, "naive_bayes", train, test, out_dir)
    flows = stage_flows(flow_records(spark, data_dir))
    before = model.transform(flows).select("flow_id", F.col("p").alias("p_before"))
    fresh = spark.newSession()
    loaded = FlowPipeline.load(fresh, model_dir(out_dir, "naive_bayes", fresh))
    after = loaded.transform(stage_flows(flow_records(fresh, data_dir))).select("flow_id", F.col("p").alias("p_after"))
    return before.join(after, "flow_id")


def score_with_saved_model(spark: SparkSession, flows: DataFrame, model_dir: str) -> DataFrame:
    """Score any flow table with a saved pipeline: flow_id, p, predicted.

    Features are cleaned and passed in the model's own order; extra columns
    are ignored and a missing feature is an error.
    """
    model = FlowPipeline.load(spark, model_dir)
    staged = stage_flows(flows, tuple(model.prep.features))
    scored = model.transform(staged)
    p = F.when(F.isnan("p"), F.raise_error(F.lit("the model returned NaN"))).otherwise(F.col("p"))
    return scored.select("flow_id", p.alias("p")).select("flow_id", "p", predicted_label("p").alias("predicted"))


def score_flows_with_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and save naive Bayes, then score every capture flow with the saved model."""
    out_dir = out_dir or run_dir(spark, "models")
    train, test = _split_parts(spark, data_dir, None)
    tune_and_test(spark, "naive_bayes", train, test, out_dir)
    return score_with_saved_model(spark, flow_records(spark, data_dir), model_dir(out_dir, "naive_bayes", spark))
