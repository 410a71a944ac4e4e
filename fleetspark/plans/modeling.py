"""Model jobs: leakage screening, training tables, splits, training of the
three targets, cross-validation, importances, residuals and the leaderboard.

Trained models live under ``models/<target>/<input files>/<version>`` in the output
folder with their metadata and the split they were evaluated on; every candidate's
metrics are appended to the ``model_runs`` table.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.functions.numeric import nan_to_null, round_half_even
from fleetspark.operators import boosting
from fleetspark.operators import features as FE
from fleetspark.operators import modeling as M
from fleetspark.operators import stats as S
from fleetspark.operators.ranking import global_rank
from fleetspark.plans._io import cleaned, run_concurrently
from fleetspark.sources.catalog import find_table
from fleetspark.sources.storage import (append_path, ensure_checkpoint_dir, files_id, finish_run, latest_version, new_run_id, output_exists,
                                        output_path, path_exists, read_output, resumable_run, write_table)

log = logging.getLogger("fleetspark.models")
# Appends to the runs table from concurrent trainings are serialised: two
# jobs committing into one folder at once would share its staging area.
_RUNS_LOCK = threading.Lock()
FOLDS = 5
RUNS = ("model_runs",)
# Columns of the append-only runs table, one row per (target, version, algorithm, split).
RUNS_SCHEMA = ("target string, version string, source_id string, algorithm string, split string, n_rows bigint, "
               "mae double, rmse double, r2 double, winner boolean, trained_at timestamp, n_features bigint, "
               "fit_seconds double, numeric_features string, categorical_features string, model_path string, split_path string")
TASKS = (M.SOH_TASK, M.RUL_TASK, M.READINESS_TASK)


# ---------------------------------------------------------------- inputs

def featured_table(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    df = cleaned(spark, data_dir, dataset)
    return FE.ENGINEERS[dataset](df) if dataset in FE.ENGINEERS else df


def screen(spark: SparkSession, data_dir: str, task: M.ModelTask, table: DataFrame | None = None) -> DataFrame:
    table = table if table is not None else featured_table(spark, data_dir, task.dataset)
    return M.leakage_screen(table, task)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    battery = featured_table(spark, data_dir, "battery")
    fleet = featured_table(spark, data_dir, "fleet_readiness")
    return reduce(DataFrame.unionByName, [
        M.target_correlations(battery, M.SOH_TASK.target, M.SOH_TASK.numeric),
        M.target_correlations(battery, M.RUL_TASK.target, M.RUL_TASK.numeric),
        M.target_correlations(fleet, M.READINESS_TASK.target, M.READINESS_NUMERIC),
    ])


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    battery = featured_table(spark, data_dir, "battery")
    fleet = featured_table(spark, data_dir, "fleet_readiness")
    return reduce(DataFrame.unionByName, [
        M.leakage_screen(battery, M.SOH_TASK), M.leakage_screen(battery, M.RUL_TASK),
        M.leakage_screen(fleet, M.READINESS_TASK, M.READINESS_NUMERIC)])


def readiness_training_rows(spark: SparkSession, data_dir: str):
    """Readiness rows with a target, screened numeric features as double with
    median fill (all-null: 0.0) and text gaps as 'Unknown', plus Vehicle_ID."""
    fleet = featured_table(spark, data_dir, "fleet_readiness")
    task = M.READINESS_TASK
    kept = M.admitted_features(M.leakage_screen(fleet, task, [c for c in task.numeric if c in fleet.columns]))
    numeric = [c for c in M.READINESS_NUMERIC + ("EV_Priority_Score",) if c in kept]
    categorical = [c for c in task.categorical if c in fleet.columns]
    y = nan_to_null(F.col(task.target).cast("double"))
    rows = fleet.where(y.isNotNull()).select(
        "Vehicle_ID", *[nan_to_null(F.col(c).cast("double")).alias(c) for c in numeric],
        *categorical, y.alias(task.target))
    medians = S.as_scalar(S.quantiles(rows, numeric, [0.5])) if numeric else None
    filled = rows.withColumns({c: F.coalesce(F.col(c), medians.getField(c)[0], F.lit(0.0)) for c in numeric})
    filled = filled.fillna("Unknown", subset=categorical) if categorical else filled
    return filled.checkpoint(eager=True), numeric, categorical


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, numeric, categorical = readiness_training_rows(spark, data_dir)
    return rows.select(*numeric, *categorical, M.READINESS_TASK.target)


def battery_training_rows(spark: SparkSession, data_dir: str, task: M.ModelTask):
    battery = featured_table(spark, data_dir, "battery")
    numeric = M.admitted_features(M.leakage_screen(battery, task))
    frame = M.model_frame(battery, task, []).where(F.col("label").isNotNull())
    return frame, numeric


# ---------------------------------------------------------------- splits

def battery_split_rows(spark: SparkSession, data_dir: str, task: M.ModelTask):
    """Prepared battery rows with split (by battery) and, for training rows,
    the cross-validation fold of consecutive blocks in seeded order."""
    frame, numeric = battery_training_rows(spark, data_dir, task)
    splits = M.group_split(frame, task.id_column)
    labelled = frame.join(splits, task.id_column)
    return with_folds(labelled, [M.seeded_order([F.col(task.id_column)]), F.col(task.id_column),
                                 F.col(task.cycle_column).asc_nulls_last(),
                                 M.seeded_order([F.col(c) for c in frame.columns])]), numeric, []


def with_folds(labelled: DataFrame, order) -> DataFrame:
    train = labelled.where(F.col("split") == "train")
    ranked = global_rank(train, order, "__pos")
    n = train.agg(F.count(F.lit(1))).scalar()
    folded = ranked.withColumn("fold", F.floor(F.col("__pos") * F.lit(FOLDS) / n).cast("int")).drop("__pos")
    rest = labelled.where(F.col("split") != "train").withColumn("fold", F.lit(None).cast("int"))
    return folded.unionByName(rest).checkpoint(eager=True)


def readiness_split_rows(spark: SparkSession, data_dir: str):
    rows, numeric, categorical = readiness_training_rows(spark, data_dir)
    task = M.READINESS_TASK
    split = M.stratified_split(rows, "Vehicle_Type")
    frame = M.model_frame(split, task, categorical)
    return frame, numeric, categorical


def group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.group_split(cleaned(spark, data_dir, "battery"), "Battery_ID")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, _ = readiness_training_rows(spark, data_dir)
    return M.stratified_split(rows, "Vehicle_Type").select("Vehicle_ID", "Vehicle_Type", "split")


def capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, _ = readiness_training_rows(spark, data_dir)
    train = M.stratified_split(rows, "Vehicle_Type").where(F.col("split") == "train").drop("split")
    return M.capped_sample(train)


# ---------------------------------------------------------------- training

def split_rows(spark: SparkSession, data_dir: str, task: M.ModelTask):
    if task.dataset == "battery":
        return battery_split_rows(spark, data_dir, task)
    return readiness_split_rows(spark, data_dir)


def source_id(spark: SparkSession, data_dir: str, *tasks: M.ModelTask) -> str:
    """Names the files and settings that models of these tasks are trained with."""
    paths = sorted({find_table(spark, data_dir, task.dataset)[0] for task in tasks})
    return files_id(spark, paths, repr(tasks))


def _prepared_split(spark: SparkSession, data_dir: str, task: M.ModelTask, run: tuple[str, ...]):
    """The run's split rows and feature names, written by its first start."""
    if not output_exists(spark, *run, "features"):
        frame, numeric, categorical = split_rows(spark, data_dir, task)
        write_table(frame, spark, *run, "split")
        write_table(spark.createDataFrame([(numeric, categorical)], "numeric array<string>, categorical array<string>"),
                    spark, *run, "features")
    names = read_output(spark, *run, "features").first()
    return read_output(spark, *run, "split"), names["numeric"], names["categorical"]


def train_task(spark: SparkSession, data_dir: str, task: M.ModelTask) -> DataFrame:
    """Train the three candidates of a task, evaluate on validation and test,
    select on test MAE, write metadata and append every candidate to the runs
    table. Returns (algorithm, split, n_rows, mae, rmse, r2, selected).

    Each candidate is saved once fitted, and evaluated as reloaded. A stopped run
    over unchanged files goes on with the candidates that it lacks."""
    ensure_checkpoint_dir(spark)
    source = source_id(spark, data_dir, task)
    run = resumable_run(spark, "models", task.target, source)
    version = run[-1]
    frame, numeric, categorical = _prepared_split(spark, data_dir, task, run)

    def save(algorithm: str, model: PipelineModel, seconds: float) -> None:
        path = output_path(spark, *run, "candidates", algorithm, new_run_id())
        model.write().save(path)
        write_table(spark.createDataFrame([(path, seconds)], "path string, seconds double"), spark, *run, "fits", algorithm)

    missing = [a for a in M.ALGORITHMS if not output_exists(spark, *run, "fits", a)]
    failures = M.fit_candidates(frame.where(F.col("split") == "train"), task, numeric, categorical, missing, on_fitted=save)
    fits = {a: read_output(spark, *run, "fits", a).first() for a in M.ALGORITHMS if a not in failures}
    if not fits:
        raise RuntimeError(f"every candidate failed for {task.target}: {failures}")
    for algorithm, reason in failures.items():
        log.warning("%s for %s failed: %s", algorithm, task.target, reason)
    models = {a: PipelineModel.load(fit["path"]) for a, fit in fits.items()}
    seconds = {a: fit["seconds"] for a, fit in fits.items()}
    metrics = M.evaluate(models, frame).checkpoint(eager=True)
    rows = [r.asDict() for r in metrics.collect()]
    winner = M.select_winner(rows)
    sizes = {r["split"]: r["count"] for r in frame.groupBy("split").count().collect()}
    meta = M.metadata(M.TrainResult(task, numeric, categorical, models, metrics, seconds, winner, sizes, failures), version, rows)
    write_table(spark.createDataFrame([(meta,)], "value string"), spark, *run, "metadata")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    by_algorithm = lambda values: F.create_map(*[F.lit(x) for item in values.items() for x in item])[F.col("algorithm")]
    runs = metrics.select(
        F.lit(task.target).alias("target"), F.lit(version).alias("version"), F.lit(source).alias("source_id"),
        "algorithm", "split", "n_rows", "mae", "rmse", "r2",
        (F.col("algorithm") == winner).alias("winner"), F.lit(now).cast("timestamp").alias("trained_at"),
        F.lit(len(numeric) + len(categorical)).cast("bigint").alias("n_features"),
        by_algorithm(seconds).alias("fit_seconds"),
        F.lit(",".join(numeric)).alias("numeric_features"), F.lit(",".join(categorical)).alias("categorical_features"),
        by_algorithm({a: fit["path"] for a, fit in fits.items()}).alias("model_path"),
        F.lit(latest_version(spark, *run, "split")).alias("split_path"))
    with _RUNS_LOCK:
        earlier = runs_table(spark)
        if earlier is None or earlier.where(F.col("version") == version).isEmpty():
            runs.write.mode("append").parquet(append_path(spark, *RUNS))
    finish_run(spark, run)
    return metrics.select("algorithm", "split", "n_rows", "mae", "rmse", "r2",
                          (F.col("algorithm") == winner).alias("selected"))


def train_soh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_task(spark, data_dir, M.SOH_TASK)


def train_rul_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_task(spark, data_dir, M.RUL_TASK)


def train_readiness_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_task(spark, data_dir, M.READINESS_TASK)


def runs_table(spark: SparkSession) -> DataFrame | None:
    """The append-only runs table, or None before the first training."""
    path = append_path(spark, *RUNS)
    return spark.read.schema(RUNS_SCHEMA).parquet(path) if path_exists(spark, path) else None


def latest_winner(spark: SparkSession, target: str, source: str | None = None):
    """(model, run row) of the most recent saved winner of a target, or None;
    with ``source``, only of those trained on these files."""
    runs = runs_table(spark)
    if runs is None:
        return None
    wanted = (F.col("target") == target) & F.col("winner") & (F.col("split") == "test")
    if source is not None:
        wanted &= F.col("source_id") == source
    row = runs.where(wanted).orderBy(F.col("trained_at").desc(), F.col("version").desc()).limit(1).collect()
    if not row:
        return None
    return PipelineModel.load(row[0]["model_path"]), row[0].asDict()


def _train_together(spark: SparkSession, data_dir: str, tasks) -> dict:
    """Train several targets as concurrent Spark jobs; results or exceptions by target."""
    return run_concurrently({t.target: (lambda t=t: train_task(spark, data_dir, t)) for t in tasks}, max_workers=len(TASKS))


def winners(spark: SparkSession, data_dir: str, tasks=None) -> list:
    """(task, model, run row) of every target's latest winner over these files;
    targets without one are trained first."""
    ensure_checkpoint_dir(spark)
    tasks = tasks or TASKS
    sources = {t.target: source_id(spark, data_dir, t) for t in tasks}
    found = {t.target: latest_winner(spark, t.target, sources[t.target]) for t in tasks}
    for result in _train_together(spark, data_dir, [t for t in tasks if found[t.target] is None]).values():
        if isinstance(result, Exception):
            raise result
    return [(t, *(found[t.target] or latest_winner(spark, t.target, sources[t.target]))) for t in tasks]


def train_all_models(spark: SparkSession, data_dir: str, tasks=None) -> DataFrame:
    """Clean and derive the catalog (written), then train the three targets. A
    stopped run over unchanged files goes on with the targets that it lacks; after
    a finished one, all are trained anew."""
    from fleetspark.plans.features import engineer_catalog

    ensure_checkpoint_dir(spark)
    tasks = tasks or TASKS
    run = resumable_run(spark, "training", source_id(spark, data_dir, *tasks))
    if not output_exists(spark, *run, "catalog"):
        write_table(engineer_catalog(spark, data_dir), spark, *run, "catalog")
    pending = [t for t in tasks if not output_exists(spark, *run, t.target)]

    def train(task: M.ModelTask) -> None:
        train_task(spark, data_dir, task)
        _, row = latest_winner(spark, task.target, source_id(spark, data_dir, task))
        rows = runs_table(spark).where((F.col("target") == task.target) & (F.col("version") == row["version"]))
        write_table(rows, spark, *run, task.target)

    results = run_concurrently({t.target: (lambda t=t: train(t)) for t in pending}, max_workers=len(TASKS))
    failed = {target: result for target, result in results.items() if isinstance(result, Exception)}
    for target, reason in failed.items():
        log.warning("training %s failed: %s", target, reason)
    if len(failed) == len(tasks):
        raise RuntimeError("every target failed to train")
    if not failed:
        finish_run(spark, run)
    return reduce(DataFrame.unionByName, [
        read_output(spark, *run, t.target).select("target", "algorithm", "split", "mae", "rmse", "r2", "fit_seconds",
                                                  F.col("winner").alias("selected"))
        for t in tasks if t.target not in failed])


# ---------------------------------------------------------------- after training

def residuals(spark: SparkSession, data_dir: str, tasks=None) -> DataFrame:
    """Actual, predicted and residual of each target's saved winner on its
    saved test split."""
    frames = []
    for task, model, run in winners(spark, data_dir, tasks):
        split = spark.read.parquet(run["split_path"]).where(F.col("split") == "test")
        pred = model.transform(split)
        cycle = F.col(task.cycle_column).cast("double") if task.cycle_column else F.lit(None).cast("double")
        rows = pred.select(F.lit(task.target).alias("target"), F.col(task.id_column).cast("bigint").alias("row_id"),
                           cycle.alias("cycle"), F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
        rows = rows.withColumn("residual", F.col("actual") - F.col("predicted")).withColumn(
            "abs_error", F.abs("residual"))
        mean = rows.agg(F.avg("residual")).scalar()
        frames.append(rows.withColumn("mean_residual", mean))
    return reduce(DataFrame.unionByName, frames)


def feature_importances(spark: SparkSession, data_dir: str, tasks=None) -> DataFrame:
    """Impurity importances of each target's saved winner when it is a tree
    model; readiness keeps the 20 largest."""
    rows = []
    for task, model, run in winners(spark, data_dir, tasks):
        est = model.stages[-1]
        if not hasattr(est, "featureImportances"):
            continue
        numeric = [c for c in (run["numeric_features"] or "").split(",") if c]
        categorical = [c for c in (run["categorical_features"] or "").split(",") if c]
        names = M.expanded_feature_names(model, numeric, categorical)
        values = est.featureImportances.toArray().tolist()
        rows += [(task.target, n, float(v)) for n, v in zip(names, values)]
    # The rows are one per model feature: a few dozen values.
    imp = spark.createDataFrame(rows, "target string, feature string, importance double")
    w = Window.partitionBy("target").orderBy(F.col("importance").desc(), F.col("feature"))
    ranked = imp.withColumn("rank", F.row_number().over(w).cast("bigint"))
    ranked = ranked.where((F.col("target") != M.READINESS_TASK.target) | (F.col("rank") <= 20))
    return ranked.select("target", "feature", round_half_even(F.col("importance"), 6).alias("importance"), "rank")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trained candidate from the runs table with its test metrics and
    rank within its target and version; trains the targets if none exist."""
    ensure_checkpoint_dir(spark)
    if runs_table(spark) is None:
        winners(spark, data_dir)
    runs = runs_table(spark).where(F.col("split") == "test")
    w = Window.partitionBy("target", "version").orderBy(F.col("mae").asc_nulls_last(), F.col("algorithm"))
    return runs.select(
        "target", "version", "algorithm", "trained_at", "n_features", F.col("mae").alias("test_mae"),
        F.col("rmse").alias("test_rmse"), F.col("r2").alias("test_r2"), "winner",
        F.row_number().over(w).cast("bigint").alias("rank"))


def _fold_rows(spark: SparkSession, data_dir: str, task: M.ModelTask):
    """A task's training rows with their fold, and its feature names."""
    frame, numeric, categorical = split_rows(spark, data_dir, task)
    train = frame.where(F.col("split") == "train")
    if "fold" not in train.columns:
        order = [M.seeded_order([F.col(c) for c in train.columns])] + [F.col(c) for c in train.columns]
        sample = global_rank(M.capped_sample(train), order, "__pos")
        n = sample.agg(F.count(F.lit(1))).scalar()
        train = sample.withColumn("fold", F.floor(F.col("__pos") * F.lit(FOLDS) / n).cast("int")).drop("__pos")
    return train, numeric, categorical


def cross_validate(spark: SparkSession, data_dir: str, tasks=None) -> DataFrame:
    """Five-fold MAE per (target, algorithm) over consecutive blocks of the
    training rows. The folds and each fit's error are written as they are done, so
    a stopped run over unchanged files goes on with the fits that it lacks."""
    ensure_checkpoint_dir(spark)
    tasks = tasks or TASKS
    run = resumable_run(spark, "cross_validation", source_id(spark, data_dir, *tasks))
    step = lambda task, fold, algorithm: (*run, "errors", f"{task.target}-{fold}-{algorithm}")

    def prepare(task: M.ModelTask):
        if not output_exists(spark, *run, task.target, "features"):
            rows, numeric, categorical = _fold_rows(spark, data_dir, task)
            write_table(rows, spark, *run, task.target, "folds")
            write_table(spark.createDataFrame([(numeric, categorical)], "numeric array<string>, categorical array<string>"),
                        spark, *run, task.target, "features")
        return read_output(spark, *run, task.target, "folds"), *read_output(spark, *run, task.target, "features").first()

    def features(task: M.ModelTask, fold: int):
        rows, numeric, categorical = prepared[task.target]
        steps, fitted = M.fit_preprocessing(rows.where(F.col("fold") != fold), task, numeric, categorical)
        return fitted, steps.transform(rows.where(F.col("fold") == fold)).select("features", "label")

    def measure(model, task: M.ModelTask, fold: int, algorithm: str) -> None:
        error = model.transform(inputs[task.target, fold][1]).agg(F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"))
        write_table(error.select(F.lit(task.target).alias("target"), F.lit(algorithm).alias("algorithm"), "mae"),
                    spark, *step(task, fold, algorithm))

    def fit(task: M.ModelTask, fold: int, algorithm: str) -> None:
        measure(M.build_estimator(algorithm, task).fit(inputs[task.target, fold][0]), task, fold, algorithm)

    def boost(fits: list) -> None:
        """All boosted fits grow together: a job for each level of a tree serves every fold and target."""
        settings = [boosting.Settings(seed=M.SEED, **task.boosted) for task, _, _ in fits]
        for model, step_of in zip(boosting.fit_together([inputs[t.target, k][0] for t, k, _ in fits], settings), fits):
            measure(model, *step_of)

    # The slowest fits start first.
    fits = [(t, k, a) for a in reversed(M.ALGORITHMS) for t in tasks for k in range(FOLDS)]
    missing = [fit for fit in fits if not output_exists(spark, *step(*fit))]
    boosted = [fit for fit in missing if fit[2] == "boosted"]
    with ThreadPoolExecutor(max_workers=8) as pool:
        prepared = dict(zip([t.target for t in tasks], pool.map(prepare, tasks)))
        folds = [(t, k) for t in tasks for k in range(FOLDS) if any((t, k) == fit[:2] for fit in missing)]
        inputs = dict(zip([(t.target, k) for t, k in folds], pool.map(lambda fold: features(*fold), folds)))
        running = [pool.submit(boost, boosted)] if boosted else []
        running += [pool.submit(fit, *each) for each in missing if each[2] != "boosted"]
        for done in running:
            done.result()
    for train, _ in inputs.values():
        train.unpersist()
    errors = spark.read.parquet(*[latest_version(spark, *step(*fit)) for fit in fits])
    finish_run(spark, run)
    return errors.groupBy("target", "algorithm").agg(
        round_half_even(F.avg("mae"), 5).alias("cv_mae_mean"),
        round_half_even(F.stddev_pop("mae"), 5).alias("cv_mae_std"))


# ---------------------------------------------------------------- target audit

def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    from fleetspark.plans._io import raw

    return M.correlation_matrix(raw(spark, data_dir, "fleet_readiness"), M.INDEX_COLUMNS + (M.READINESS_TASK.target,))


def target_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """R^2 of least-squares fits of the readiness score on named subsets."""
    from fleetspark.plans._io import raw

    fleet = raw(spark, data_dir, "fleet_readiness")
    rows = []
    for name, subset in (("composite_index", M.COMPOSITE_INDEX_SUBSET), ("model_features", M.READINESS_NUMERIC)):
        n, r2 = M.least_squares_r2(fleet, M.READINESS_TASK.target, [c for c in subset if c in fleet.columns])
        rows.append((name, n, r2))
    # Two rows, one per subset.
    return spark.createDataFrame(rows, "subset string, n_rows bigint, r2 double")


def composite_formula_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well simple composites of the index columns track the readiness
    score: plain mean, mean of min-max normalised columns, and a weighted mean
    with least-squares weights; Pearson r and R^2 of each over complete rows."""
    from fleetspark.plans._io import raw

    fleet = raw(spark, data_dir, "fleet_readiness")
    target = M.READINESS_TASK.target
    cols = [c for c in M.INDEX_COLUMNS if c in fleet.columns]
    rows = M.complete_rows(fleet, [target, *cols])
    ext = rows.agg(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in cols])
    s = ext.select(F.struct(*cols).alias("s")).scalar()
    plain = sum((F.col(c) for c in cols), F.lit(0.0)) / F.lit(float(len(cols)))
    norm = sum(((F.col(c) - s.getField(c).getField("lo")) /
                F.when(s.getField(c).getField("hi") > s.getField(c).getField("lo"),
                       s.getField(c).getField("hi") - s.getField(c).getField("lo"))
                for c in cols), F.lit(0.0)) / F.lit(float(len(cols)))
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = VectorAssembler(inputCols=cols, outputCol="features").transform(
        rows.select(*cols, F.col(target).alias("label")))
    fit = LinearRegression(regParam=0.0, standardization=False, solver="normal").fit(data)
    weights = fit.coefficients.toArray().tolist()
    weighted = sum((F.lit(float(w)) * F.col(c) for w, c in zip(weights, cols)), F.lit(float(fit.intercept)))
    y = F.col(target)
    out = []
    for name, comp in (("plain_average", plain), ("normalised_average", norm), ("weighted_least_squares", weighted)):
        out.append(rows.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.try_divide(F.regr_sxy(y, comp), F.sqrt(F.regr_sxx(y, comp) * F.regr_syy(y, comp))).alias("pearson_r"),
            F.regr_r2(y, comp).alias("r2"),
        ).select(F.lit(name).alias("formula"), "n_rows", "pearson_r", "r2"))
    return reduce(DataFrame.unionByName, out)
