"""Raw extracts: read with declared schemas, report status, land unchanged."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.schemas import RAW_TABLES, raw_schema
from caretrail.sources import fs
from caretrail.sources.store import TableStore


class MissingExtracts(FileNotFoundError):
    """Raised once, naming every missing extract."""


class RawSchemaMismatch(ValueError):
    """Raised when an extract's stored columns differ from its declared schema."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _check_schema(spark: SparkSession, path: str, table: str) -> None:
    stored = spark.read.parquet(path).schema
    declared = raw_schema(table)
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise RawSchemaMismatch(f"{table}: stored columns {got} do not match declared {want}")


def read_raw_table(spark: SparkSession, data_dir: str, table: str,
                   validate: bool = False) -> DataFrame:
    """Read one extract with its declared schema (no inference, no changes)."""
    path = table_path(data_dir, table)
    if validate:
        _check_schema(spark, path, table)
    return spark.read.schema(raw_schema(table)).parquet(path)


def read_stored_columns(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one extract with the declared types of those declared columns that it has."""
    stored = set(spark.read.parquet(table_path(data_dir, table)).columns)
    df = read_raw_table(spark, data_dir, table)
    return df.select(*[c for c in df.columns if c in stored])


def load_raw_tables(spark: SparkSession, data_dir: str,
                    tables: Iterable[str] = RAW_TABLES,
                    validate: bool = False) -> dict[str, DataFrame]:
    """Read the named extracts; fail once, naming every missing one."""
    tables = list(tables)
    missing = [t for t in tables if not fs.exists(spark, table_path(data_dir, t))]
    if missing:
        raise MissingExtracts("missing extracts: " + ", ".join(
            f"{t} ({table_path(data_dir, t)})" for t in missing))
    return {t: read_raw_table(spark, data_dir, t, validate=validate) for t in tables}


def source_status(spark: SparkSession, data_dir: str,
                  tables: Iterable[str] = RAW_TABLES) -> DataFrame:
    """Per expected extract: loaded or missing, stored row count, path, all_loaded."""
    tables = list(tables)
    present = {t: fs.exists(spark, table_path(data_dir, t)) for t in tables}
    all_loaded = all(present.values())
    parts = []
    for t in tables:
        path = table_path(data_dir, t)
        if present[t]:
            counted = read_raw_table(spark, data_dir, t).groupBy().count()
            parts.append(counted.select(
                F.lit(t).alias("table_name"), F.lit("loaded").alias("status"),
                F.col("count").alias("row_count"), F.lit(path).alias("path")))
        else:
            parts.append(spark.range(1).select(
                F.lit(t).alias("table_name"), F.lit("missing").alias("status"),
                F.lit(0).cast("bigint").alias("row_count"), F.lit(path).alias("path")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("all_loaded", F.lit(all_loaded))


def land_raw(spark: SparkSession, data_dir: str, raw_zone: str,
             tables: Iterable[str] = RAW_TABLES) -> DataFrame:
    """Copy each extract, unchanged, into the raw zone as one published version.

    Every extract is checked against its declared schema first; a mismatch
    rejects the landing before anything is written. Returns
    (table_name, rows_written) counted from the landed copies.
    """
    tables = list(tables)
    raw = load_raw_tables(spark, data_dir, tables, validate=True)
    store = TableStore(spark, raw_zone)
    store.publish(raw)
    landed: Mapping[str, DataFrame] = {t: store.read(t) for t in tables}
    parts = [landed[t].groupBy().count().select(
        F.lit(t).alias("table_name"), F.col("count").alias("rows_written")) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
