"""Contract validation: one row per finding, (dataset, check, column_name,
severity, n). All count checks of a table run in one aggregate, so the
number of scans does not grow with the number of columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetspark.functions.numeric import nan_to_null, to_double
from fleetspark.sources.catalog import TableContract

FINDING_SCHEMA = "dataset string, check string, column_name string, severity string, n bigint"


def _finding(dataset, check, column, severity, n):
    return F.struct(F.lit(dataset).alias("dataset"), F.lit(check).alias("check"),
                    F.lit(column).alias("column_name"), F.lit(severity).alias("severity"),
                    n.cast("bigint").alias("n"))


def validate_dataset(key: str, df: DataFrame, contract: TableContract | None) -> DataFrame:
    """All findings of one table; a table with no contract is only checked
    for duplicate rows."""
    spark = df.sparkSession
    contract = contract or TableContract(key=key, required=(), numeric=())
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in contract.required if c not in dtypes]
    static = [_finding(key, "missing_column", c, "error", F.lit(1)) for c in missing]

    checks = []  # (check, column, count expression)
    for c in contract.numeric:
        if c in dtypes and isinstance(dtypes[c], StringType):
            bad = F.col(c).isNotNull() & to_double(F.col(c), dtypes[c]).isNull() & ~_is_nan_text(F.col(c))
            checks.append(("wrong_type", c, F.count_if(bad)))
    for c in dict.fromkeys(contract.required + contract.numeric):
        if c in dtypes:
            v = nan_to_null(F.col(c)) if dtypes[c].typeName() in ("double", "float") else F.col(c)
            checks.append(("nulls", c, F.count_if(v.isNull())))
    for c, lo, hi in contract.ranges:
        if c in dtypes:
            v = to_double(F.col(c), dtypes[c])
            checks.append(("out_of_range", c, F.count_if(v.isNotNull() & ((v < lo) | (v > hi)))))
    for c, allowed in contract.allowed:
        if c in dtypes:
            checks.append(("bad_category", c, F.count_distinct(F.when(~F.col(c).isin(*allowed), F.col(c)))))
    aggs = [e.alias(f"c{i}") for i, (_, _, e) in enumerate(checks)]
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    if contract.id_column and contract.id_column in dtypes:
        idc = F.col(contract.id_column)
        aggs.append((F.count_distinct(idc) + F.max(F.when(idc.isNull(), 1).otherwise(0))).alias("__ids"))
    wide = df.agg(*aggs).withColumn("__distinct_rows", df.dropDuplicates().agg(F.count(F.lit(1))).scalar())
    severity = "warning"
    found = [_finding(key, chk, col, severity, F.col(f"c{i}")) for i, (chk, col, _) in enumerate(checks)]
    found.append(_finding(key, "duplicate_rows", "", severity, F.col("__rows") - F.col("__distinct_rows")))
    if "__ids" in wide.columns:
        found.append(_finding(key, "duplicate_id", "", severity, F.col("__rows") - F.col("__ids")))
    counted = wide.select(F.explode(F.array(*found)).alias("f")).select("f.*").where(F.col("n") > 0)
    if static:
        counted = spark.range(1).select(F.explode(F.array(*static)).alias("f")).select("f.*").unionByName(counted)
    return counted


def _is_nan_text(col):
    # 'NaN' text is a missing value, not a wrong type.
    return F.coalesce(F.lower(F.trim(col)) == F.lit("nan"), F.lit(False))


def absent_table(spark: SparkSession, key: str) -> DataFrame:
    return spark.createDataFrame([(key, "missing_table", "", "error", 1)], FINDING_SCHEMA)


def summarize_findings(findings: DataFrame, keys) -> DataFrame:
    """Per dataset: passed, errors, warnings, null columns, duplicate rows,
    range violations. Keys without findings get zeros and pass."""
    spark = findings.sparkSession
    per = findings.groupBy("dataset").agg(
        F.count_if(F.col("severity") == "error").alias("errors"),
        F.count_if(F.col("severity") == "warning").alias("warnings"),
        F.count_if(F.col("check") == "nulls").alias("null_columns"),
        F.coalesce(F.sum(F.when(F.col("check") == "duplicate_rows", F.col("n"))), F.lit(0)).alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(F.col("check") == "out_of_range", F.col("n"))), F.lit(0)).alias("range_violations"),
        F.max(F.col("check") == "missing_table").alias("__absent"),
    )
    all_keys = spark.createDataFrame([(k,) for k in keys], "dataset string")
    out = all_keys.join(per, "dataset", "left")
    zero = F.lit(0).cast("bigint")
    absent = F.coalesce(F.col("__absent"), F.lit(False))
    return out.select(
        "dataset",
        ((F.coalesce(F.col("errors"), zero) == 0) & ~absent).alias("passed"),
        F.coalesce(F.col("errors"), zero).cast("bigint").alias("errors"),
        F.when(absent, zero).otherwise(F.coalesce(F.col("warnings"), zero)).cast("bigint").alias("warnings"),
        F.when(absent, zero).otherwise(F.coalesce(F.col("null_columns"), zero)).cast("bigint").alias("null_columns"),
        F.when(absent, zero).otherwise(F.coalesce(F.col("duplicate_rows"), zero)).cast("bigint").alias("duplicate_rows"),
        F.when(absent, zero).otherwise(F.coalesce(F.col("range_violations"), zero)).cast("bigint")
        .alias("range_violations"),
    )


def union_all(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
