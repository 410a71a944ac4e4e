"""Import of the catalog tables from CSV files into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetspark.functions.numeric import nan_to_null, to_double
from fleetspark.plans._io import log, run_concurrently
from fleetspark.sources.catalog import CATALOG_KEYS, CONTRACTS, find_table, read_csv
from fleetspark.sources.storage import ensure_checkpoint_dir, write_table


def _distinct_values(df: DataFrame) -> DataFrame:
    """``column_name, filled, distinct_count`` from a grouping of all columns' values for each
    type. Numbers are grouped as numbers: as text they take several times as long."""
    names = F.array(*map(F.lit, df.columns))
    value = {"double": lambda c: nan_to_null(F.col(c)) + 0.0, "bigint": F.col}
    as_text = lambda c: F.col(c).cast("string")
    by_kind: dict[str, list] = {}
    for at, (c, kind) in enumerate(df.dtypes):
        by_kind.setdefault(kind if kind in value else "text", []).append(F.struct(F.lit(at).alias("at"), value.get(kind, as_text)(c).alias("value")))
    counts = []
    for cells in by_kind.values():
        values = df.select(F.inline(F.array(*cells))).where(F.col("value").isNotNull()).groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
        counts.append(values.groupBy("at").agg(F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_count")))
    return reduce(DataFrame.unionByName, counts).select(names[F.col("at")].alias("column_name"), "filled", "distinct_count")


def import_table(spark: SparkSession, csv_dir: str, key: str) -> DataFrame:
    """Read ``<csv_dir>/<key>.csv`` (a file or a folder of part files), write it as the typed
    table ``imported/<key>`` and describe its columns: dataset, column_name, rows,
    null_count, unreadable, distinct_count.

    Columns that the table's contract declares numeric become numbers, whatever they
    hold. Text there that isn't a plain number becomes null and is counted as unreadable
    while the table is written."""
    contract = CONTRACTS[key]
    text = read_csv(spark, find_table(spark, csv_dir, key, "csv")[0], contract)
    declared = [c for c in dict.fromkeys(contract.numeric + contract.long_columns) if c in text.columns]
    typed = {c: to_double(F.col(c), StringType()).cast("bigint" if c in contract.long_columns else "double") for c in declared}
    seen = Observation()
    counted = text.observe(seen, F.count(F.lit(1)).alias("rows"), *(F.count_if(F.col(c).isNotNull() & value.isNull()).alias(c) for c, value in typed.items()))
    table = write_table(counted.withColumns(typed), spark, "imported", key)
    unreadable = spark.createDataFrame([(c, seen.get.get(c, 0)) for c in table.columns], "column_name string, unreadable bigint")
    rows = F.lit(seen.get["rows"]).cast("bigint")
    return unreadable.join(_distinct_values(table), "column_name", "left").select(
        F.lit(key).alias("dataset"), "column_name", rows.alias("rows"), (rows - F.coalesce("filled", F.lit(0))).alias("null_count"),
        "unreadable", F.coalesce("distinct_count", F.lit(0)).alias("distinct_count")).checkpoint()


def import_catalog(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Import all catalog tables, several at a time. A file that fails is left out, logged
    and listed in ``imported/failures``."""
    ensure_checkpoint_dir(spark)
    results = run_concurrently({key: (lambda key=key: import_table(spark, csv_dir, key)) for key in CATALOG_KEYS})
    failed = [(key, f"{type(error).__name__}: {error}") for key, error in results.items() if isinstance(error, Exception)]
    for key, error in failed:
        log.warning("table %s not imported: %s", key, error)
    if len(failed) == len(results):
        raise RuntimeError(f"no table could be imported: {failed}")
    write_table(spark.createDataFrame(failed, "dataset string, error string"), spark, "imported", "failures")
    return reduce(DataFrame.unionByName, [frame for frame in results.values() if isinstance(frame, DataFrame)])
