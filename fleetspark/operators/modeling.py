"""Model training, evaluation and persistence on Spark MLlib.

A ``ModelTask`` names the target, candidate features, leakage deny list and
the settings of the three candidate regressors. Training follows one path
for every target: leakage screen, split, fit preprocessing statistics on the
training rows only, fit the candidates (concurrently, as separate Spark
jobs), evaluate them with one grouped aggregate, select, save and reload.
"""

from __future__ import annotations

import json
import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.numeric import nan_to_null
from fleetspark.operators import boosting, forest
from fleetspark.operators import stats as S
from fleetspark.operators.evaluation import regression_metrics
from fleetspark.operators.ranking import global_rank

SEED = 42
ALGORITHMS = ("linear", "forest", "boosted")

BATTERY_CANDIDATES = (
    "Cycle_Number", "Voltage_V", "Temperature_C", "Capacity_Ah", "Capacity_Fade_Pct", "Voltage_Sag_V",
    "Degradation_Rate", "Cycle_Normalized", "State_of_Health", "Is_End_of_Life",
)
READINESS_NUMERIC = (
    "Vehicle_Age_Years", "Usage_Hours", "Load_Capacity", "Actual_Load", "Load_Utilization_Pct",
    "Fuel_Consumption", "Fuel_per_Hour", "Health_Score", "Maintenance_Cost", "Days_Since_Last_Maintenance",
    "Failure_History", "Anomalies_Detected", "Diagnostic_Trouble_Code_Count", "Predictive_Score", "PCR", "UIR",
    "TPI", "MBF", "ADS", "OHI", "CMES", "UER",
)
READINESS_CATEGORICAL = ("Vehicle_Type", "Route_Info", "Road_Conditions", "Weather_Conditions", "Brake_Condition")


@dataclass(frozen=True)
class ModelTask:
    target: str
    dataset: str
    id_column: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    deny: tuple[str, ...] = ()
    clip_target: tuple[float, float] | None = None
    forest: dict = field(default_factory=dict)
    boosted: dict = field(default_factory=dict)
    cycle_column: str | None = None


SOH_TASK = ModelTask(
    target="State_of_Health", dataset="battery", id_column="Battery_ID", cycle_column="Cycle_Number",
    numeric=BATTERY_CANDIDATES,
    deny=("State_of_Health", "SOH_Category", "SOH_Flag", "Health_Zone", "Is_End_of_Life", "Capacity_Fade_Pct"),
    clip_target=(0.0, 1.0),
    forest=dict(numTrees=200, maxDepth=12, minInstancesPerNode=2),
    boosted=dict(maxIter=300, stepSize=0.05, subsamplingRate=0.8, maxDepth=5),
)
RUL_TASK = ModelTask(
    target="Remaining_Useful_Life_Cycles", dataset="battery", id_column="Battery_ID", cycle_column="Cycle_Number",
    numeric=BATTERY_CANDIDATES,
    deny=("Remaining_Useful_Life_Cycles", "Is_End_of_Life", "Health_Zone", "SOH_Category"),
    forest=dict(numTrees=200, maxDepth=12, minInstancesPerNode=2),
    boosted=dict(maxIter=300, stepSize=0.05, subsamplingRate=0.8, maxDepth=5),
)
READINESS_TASK = ModelTask(
    target="EV_Readiness_Score", dataset="fleet_readiness", id_column="Vehicle_ID",
    numeric=READINESS_NUMERIC + ("EV_Priority_Score",), categorical=READINESS_CATEGORICAL,
    deny=("EV_Readiness_Score", "EV_Priority_Score", "Readiness_Label", "Readiness_Category"),
    forest=dict(numTrees=200, maxDepth=15, minInstancesPerNode=5),
    boosted=dict(maxIter=300, stepSize=0.05, subsamplingRate=0.8, maxDepth=6),
)
TASKS = {t.target: t for t in (SOH_TASK, RUL_TASK, READINESS_TASK)}


# ---------------------------------------------------------------- leakage

def target_correlations(df: DataFrame, target: str, candidates) -> DataFrame:
    """Pearson r of each present candidate with the target over rows where
    both are non-null and not NaN; the target itself 1.0; undefined 0.0; a
    non-numeric candidate null. One aggregate for all candidates."""
    types = dict(df.dtypes)
    numeric_types = ("double", "float", "bigint", "int", "smallint", "tinyint")
    present = [c for c in candidates if c in types]
    y = nan_to_null(F.col(target).cast("double"))
    aggs = []
    for c in present:
        if types[c] in numeric_types and c != target:
            x = nan_to_null(F.col(c).cast("double"))
            aggs.append(F.regr_sxy(y, x).alias(f"sxy::{c}"))
            aggs.append(F.regr_sxx(y, x).alias(f"sxx::{c}"))
            aggs.append(F.regr_syy(y, x).alias(f"syy::{c}"))
    wide = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    rows = []
    for c in present:
        if c == target:
            r = F.lit(1.0)
        elif types[c] in numeric_types:
            r = F.coalesce(F.try_divide(F.col(f"sxy::{c}"), F.sqrt(F.col(f"sxx::{c}") * F.col(f"syy::{c}"))),
                           F.lit(0.0))
            r = F.when(F.isnan(r), F.lit(0.0)).otherwise(r)
        else:
            r = F.lit(None).cast("double")
        rows.append(F.struct(F.lit(target).alias("target"), F.lit(c).alias("feature"), r.alias("r")))
    if not rows:
        return df.sparkSession.createDataFrame([], "target string, feature string, r double")
    return wide.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


EXCLUDE_AT = 0.98
FLAG_AT = 0.90


def leakage_screen(df: DataFrame, task: ModelTask, candidates=None) -> DataFrame:
    """Verdict per present candidate: 'excluded' (deny list, or |r| >= 0.98),
    'flagged' (|r| >= 0.90, kept) or 'safe'; position is the candidate's
    1-based place in the candidate list."""
    candidates = list(candidates or task.numeric)
    corr = target_correlations(df, task.target, candidates)
    pos = F.create_map(*[x for i, c in enumerate(candidates) for x in (F.lit(c), F.lit(i + 1))])
    denied = F.col("feature").isin(*task.deny)
    abs_r = F.abs(F.col("r"))
    return corr.select(
        "target", "feature", pos[F.col("feature")].cast("bigint").alias("position"),
        F.when(denied, F.lit(None).cast("double")).otherwise(abs_r).alias("abs_r"),
        F.when(denied, "excluded").when(abs_r >= EXCLUDE_AT, "excluded").when(abs_r >= FLAG_AT, "flagged")
        .otherwise("safe").alias("verdict"),
        F.when(denied, "deny_list").when(abs_r >= FLAG_AT, "correlation").otherwise("").alias("reason"),
    ).orderBy("position")


def admitted_features(screen: DataFrame) -> list[str]:
    """Features kept by the screen, in candidate order (a small collect)."""
    rows = screen.where(F.col("verdict") != "excluded").orderBy("position").select("feature").collect()
    return [r.feature for r in rows]


# ---------------------------------------------------------------- splits

def seeded_order(cols, seed: int = SEED):
    """A repeatable pseudo-random order, independent of partitioning."""
    return F.xxhash64(F.lit(seed), *cols)


def group_split(df: DataFrame, group: str, train_frac: float = 0.70, val_frac: float = 0.15,
                seed: int = SEED) -> DataFrame:
    """One row per distinct non-null group id with its split: the first
    int(train_frac n) ids in seeded order train, the next int(val_frac n)
    validation, the rest test."""
    ids = df.select(group).where(F.col(group).isNotNull()).distinct()
    ranked = global_rank(ids, [seeded_order([F.col(group)], seed), F.col(group)], "__r")
    n = ids.agg(F.count(F.lit(1))).scalar()
    n_train = F.floor(n * F.lit(train_frac))
    n_val = F.floor(n * F.lit(val_frac))
    return ranked.select(group, F.when(F.col("__r") < n_train, "train")
                         .when(F.col("__r") < n_train + n_val, "validation").otherwise("test").alias("split"))


def stratified_split(df: DataFrame, stratum: str, test_frac: float = 0.15, val_frac: float = 0.15 / 0.85,
                     seed: int = SEED) -> DataFrame:
    """Adds ``split``: per stratum, round(test_frac m) rows test, then
    round(val_frac (m - test)) validation, the rest train, in seeded order over
    the whole row. Rows are ranked globally by (stratum, hash), so a large
    stratum is spread over many tasks instead of one window partition."""
    key = F.coalesce(F.col(stratum), F.lit("\u0000null"))
    order = [key, seeded_order([F.col(c) for c in df.columns], seed), *[F.col(c) for c in df.columns]]
    ranked = global_rank(df.withColumn("__stratum", key), order, "__r")
    sizes = ranked.groupBy("__stratum").agg(F.count(F.lit(1)).alias("__m"), F.min("__r").alias("__first"))
    joined = ranked.join(sizes, "__stratum")
    pos = F.col("__r") - F.col("__first")
    n_test = F.round(F.col("__m") * F.lit(test_frac))
    n_val = F.round((F.col("__m") - n_test) * F.lit(val_frac))
    return joined.withColumn(
        "split", F.when(pos < n_test, "test").when(pos < n_test + n_val, "validation").otherwise("train")
    ).drop("__stratum", "__r", "__m", "__first")


def capped_sample(df: DataFrame, cap: int = 50_000, seed: int = SEED) -> DataFrame:
    """min(n, cap) rows without replacement: the cap rows first in seeded
    hash order. The hash is uniform over the 64-bit range, so a filter on the
    hash keeps the smallest hashes and, with a threshold sized for a little
    more than cap rows, leaves only about cap rows for the final ordered
    take; the threshold is raised until at least cap rows pass, which keeps
    the result identical to ordering the whole table."""
    h = seeded_order([F.col(c) for c in df.columns], seed)
    order = [h, *[F.col(c) for c in df.columns]]
    n = df.count()
    if n <= cap:
        return df.orderBy(*order)
    q = min(1.0, (cap + 6 * math.sqrt(cap) + 100) / n)
    while q < 1.0:
        threshold = int(-(2 ** 63) + q * 2 ** 64)
        kept = df.where(h < F.lit(threshold))
        if kept.count() >= cap:
            return kept.orderBy(*order).limit(cap)
        q = min(1.0, 2 * q)
    return df.orderBy(*order).limit(cap)


# ---------------------------------------------------------------- pipelines

def preprocessing_stage(train: DataFrame, numeric: list[str]) -> tuple[SQLTransformer, dict]:
    """Impute with training medians and standardise with the training mean
    and population std, as one SQL stage with the statistics as constants."""
    values = {c: nan_to_null(F.col(c).cast("double")) for c in numeric}
    medians = S.quantiles(train, numeric, [0.5]).first() if numeric else None
    medians = {c: 0.0 if medians[c] is None else medians[c][0] for c in numeric}
    filled = {c: F.coalesce(v, F.lit(medians[c])) for c, v in values.items()}
    stats = train.agg(*[F.struct(F.avg(v).alias("mean"), F.stddev_pop(v).alias("std")).alias(c)
                        for c, v in filled.items()]).first() if numeric else None
    fitted = {}
    exprs = []
    for i, c in enumerate(numeric):
        med, mean, std = medians[c], stats[c]["mean"] or 0.0, stats[c]["std"] or 1.0
        fitted[c] = {"median": med, "mean": mean, "std": std}
        v = f"CASE WHEN isnan(CAST(`{c}` AS DOUBLE)) THEN NULL ELSE CAST(`{c}` AS DOUBLE) END"
        exprs.append(f"(coalesce({v}, {med!r}D) - {mean!r}D) / {std!r}D AS `__x{i}`")
    stage = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__" if exprs
                           else "SELECT * FROM __THIS__")
    return stage, fitted


def build_estimator(algorithm: str, task: ModelTask):
    if algorithm == "linear":
        return LinearRegression(regParam=0.0, elasticNetParam=0.0, standardization=False, labelCol="label")
    if algorithm == "forest":
        return forest.ForestRegressor(seed=SEED, **task.forest)
    if algorithm == "boosted":
        return boosting.BoostedTreesRegressor(seed=SEED, **task.boosted)
    raise ValueError(algorithm)


def build_pipeline(train: DataFrame, task: ModelTask, numeric: list[str], categorical: list[str],
                   algorithm: str) -> tuple[Pipeline, dict]:
    prep, fitted = preprocessing_stage(train, numeric)
    stages = [prep]
    vec_inputs = [f"__x{i}" for i in range(len(numeric))]
    for c in categorical:
        stages.append(StringIndexer(inputCol=f"__cat_{c}", outputCol=f"__idx_{c}", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCol=f"__idx_{c}", outputCol=f"__oh_{c}", dropLast=True))
        vec_inputs.append(f"__oh_{c}")
    stages.append(VectorAssembler(inputCols=vec_inputs, outputCol="features", handleInvalid="keep"))
    stages.append(build_estimator(algorithm, task))
    return Pipeline(stages=stages), fitted


def model_frame(df: DataFrame, task: ModelTask, categorical: list[str]) -> DataFrame:
    """Label column and categorical inputs (null as 'Unknown') for the pipeline."""
    y = nan_to_null(F.col(task.target).cast("double"))
    if task.clip_target:
        lo, hi = task.clip_target
        y = F.when(y < lo, F.lit(lo)).when(y > hi, F.lit(hi)).otherwise(y)
    return df.withColumn("label", y).withColumns(
        {f"__cat_{c}": F.coalesce(F.col(c).cast("string"), F.lit("Unknown")) for c in categorical})


def expanded_feature_names(model: PipelineModel, numeric: list[str], categorical: list[str]) -> list[str]:
    names = list(numeric)
    idx = {s.getInputCol(): s for s in model.stages if hasattr(s, "labelsArray")}
    for c in categorical:
        labels = idx[f"__cat_{c}"].labelsArray[0]
        names += [f"{c}_{lab}" for lab in labels]  # dropLast drops only the unseen-category slot
    width = getattr(model.stages[-1], "numFeatures", len(names))
    if width != len(names):
        raise ValueError(f"{len(names)} feature names for {width} features")
    return names


@dataclass
class TrainResult:
    task: ModelTask
    numeric: list[str]
    categorical: list[str]
    models: dict
    metrics: DataFrame
    fit_seconds: dict
    winner: str | None
    split_sizes: dict
    failures: dict


#: Trees are grown with a job for every level, so the rows lie in no more partitions than they fill.
ROWS_PER_PARTITION = 50_000


def fit_preprocessing(train: DataFrame, task: ModelTask, numeric, categorical) -> tuple[PipelineModel, DataFrame]:
    """The preprocessing steps fitted to ``train``, and its rows after them
    (features, label; cached), which all algorithms share."""
    pipeline, _ = build_pipeline(train, task, numeric, categorical, "linear")
    steps = Pipeline(stages=pipeline.getStages()[:-1]).fit(train)
    partitions = max(1, math.ceil(train.count() / ROWS_PER_PARTITION))
    return steps, steps.transform(train).select("features", "label").coalesce(partitions).cache()


def fit_candidates(train: DataFrame, task: ModelTask, numeric, categorical, algorithms=ALGORITHMS,
                   parallelism: int = 3, on_fitted=lambda algorithm, model, seconds: None) -> dict:
    """Fit every algorithm; independent fits run as concurrent Spark jobs, and
    each is handed to ``on_fitted`` as soon as it is done. A failing candidate is
    skipped; returns the failures by algorithm."""
    if not algorithms:
        return {}
    steps, features = fit_preprocessing(train, task, numeric, categorical)

    def fit(algorithm):
        start = time.time()
        model = build_estimator(algorithm, task).fit(features)
        on_fitted(algorithm, PipelineModel([*steps.stages, model]), time.time() - start)

    failures = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {algorithm: pool.submit(fit, algorithm) for algorithm in algorithms}
        for algorithm, future in futures.items():
            try:
                future.result()
            except Exception as exc:  # a failing candidate is skipped
                failures[algorithm] = f"{type(exc).__name__}: {exc}"
    features.unpersist()
    return failures


def predictions(models: dict, data: DataFrame, keep=("split",)) -> DataFrame:
    """Long table of (algorithm, <keep>, actual, predicted) for all models."""
    out = None
    for alg, m in models.items():
        p = m.transform(data).select(F.lit(alg).alias("algorithm"), *keep, F.col("label").alias("actual"),
                                     F.col("prediction").alias("predicted"))
        out = p if out is None else out.unionByName(p)
    return out


def select_winner(metrics_rows: list, order=ALGORITHMS) -> str | None:
    """Lowest rounded test MAE; ties to the earlier of linear, forest, boosted."""
    test = [(r["mae"], order.index(r["algorithm"]), r["algorithm"]) for r in metrics_rows
            if r["split"] == "test" and r["mae"] is not None]
    return min(test)[2] if test else None


def evaluate(models: dict, data: DataFrame) -> DataFrame:
    """(algorithm, split, n_rows, mae, rmse, r2) on validation and test in one
    grouped aggregate over all candidates."""
    preds = predictions(models, data.where(F.col("split").isin("validation", "test")))
    return regression_metrics(preds, ("algorithm", "split")).withColumnRenamed("n", "n_rows")


def metadata(result: TrainResult, version: str, metric_rows: list) -> str:
    """JSON sidecar of a saved model: features, split sizes, settings, every
    candidate's metrics and fit times, and failed candidates."""
    return json.dumps({
        "target": result.task.target, "version": version, "seed": SEED, "winner": result.winner,
        "numeric_features": result.numeric, "categorical_features": result.categorical,
        "split_sizes": result.split_sizes, "fit_seconds": result.fit_seconds, "failures": result.failures,
        "metrics": metric_rows,
        "settings": {"forest": result.task.forest, "boosted": result.task.boosted},
    }, default=str, indent=2)



# ---------------------------------------------------------------- target audit

INDEX_COLUMNS = ("PCR", "UIR", "TPI", "MBF", "ADS", "OHI", "CMES", "UER")
COMPOSITE_INDEX_SUBSET = ("PCR", "UIR", "TPI", "MBF", "ADS", "OHI", "CMES", "UER", "Health_Score",
                          "Predictive_Score", "Severity_Score", "Maintenance_Level_Code", "Maintenance_Severity_ID")


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are non-null and
    not NaN; 1.0 on the diagonal; 0.0 when undefined. One aggregate computes
    each unordered pair once."""
    cols = [c for c in columns if c in df.columns]
    v = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    for i, (a, b) in enumerate(pairs):
        aggs += [F.regr_sxy(v[a], v[b]).alias(f"xy{i}"), F.regr_sxx(v[a], v[b]).alias(f"xx{i}"),
                 F.regr_syy(v[a], v[b]).alias(f"yy{i}")]
    wide = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    entries = []
    for a in cols:
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(a).alias("col_b"), F.lit(1.0).alias("r")))
    for i, (a, b) in enumerate(pairs):
        r = F.coalesce(F.try_divide(F.col(f"xy{i}"), F.sqrt(F.col(f"xx{i}") * F.col(f"yy{i}"))), F.lit(0.0))
        r = F.when(F.isnan(r), F.lit(0.0)).otherwise(r)
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def complete_rows(df: DataFrame, columns) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & nan_to_null(F.col(c).cast("double")).isNotNull()
    return df.where(cond)


def least_squares_r2(df: DataFrame, target: str, features) -> tuple[int, float | None]:
    """In-sample R^2 of an ordinary least-squares fit with intercept over the
    rows where the target and every feature are present (MLlib normal
    equations: one distributed pass)."""
    rows = complete_rows(df, [target, *features])
    data = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(target).cast("double").alias("label")))
    n = data.count()
    if n < 2:
        return n, None
    fit = LinearRegression(regParam=0.0, standardization=False, solver="normal").fit(data)
    return n, float(fit.summary.r2)
