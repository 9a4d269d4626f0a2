"""Loading the seven extracts from CSV files with headers.

Every file is read as text first and then converted, so that a value is either
kept to the last digit or its record is set aside. Quoted values may hold line
breaks; a file is therefore read by one task, and large extracts should come as
folders of many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretrail.schemas import RAW_TABLES, raw_schema
from caretrail.sources import fs
from caretrail.sources.raw import MissingExtracts, RawSchemaMismatch
from caretrail.sources.store import TableStore

BAD_RECORD = "_bad_record"
SET_ASIDE = "set_aside"


def _converted(text: Column, dtype: T.DataType) -> Column:
    """The text as a value of the type; null if the type cannot hold it unchanged."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.DecimalType, T.IntegerType)):
        exact = text.try_cast("decimal(38,10)")
        value = exact.try_cast(dtype)
        return F.when(value == exact, value)
    return text.try_cast(dtype)


def read_csv_extract(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, records set aside) of one CSV file or folder of files.

    Columns go by their header names, in any order; columns that the table
    lacks are ignored. An empty field is null. A record with a wrong number of
    fields, or a value that does not fit its column, is set aside as
    (table_name, record), the record being its fields as a JSON object.
    """
    reader = spark.read.options(header=True, multiLine=True, escape='"', enforceSchema=False, columnPruning=False)
    header = reader.csv(path).columns
    declared = raw_schema(table)
    if missing := [c for c in declared.names if c not in header]:
        raise RawSchemaMismatch(f"{table}: {path} lacks the columns {missing}")
    stored = T.StructType([T.StructField(c, T.StringType()) for c in [*header, BAD_RECORD]])
    rows = reader.option("columnNameOfCorruptRecord", BAD_RECORD).schema(stored).csv(path)
    rows = rows.select(BAD_RECORD, *(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in header))
    values = {f.name: _converted(F.col(f.name), f.dataType) for f in declared}
    fits = F.col(BAD_RECORD).isNull()
    for name, value in values.items():
        fits &= F.col(name).isNull() | value.isNotNull()
    return (rows.where(fits).select(*(value.alias(name) for name, value in values.items())),
            rows.where(~fits).select(F.lit(table).alias("table_name"), F.to_json(F.struct("*")).alias("record")))


def load_csv_extracts(spark: SparkSession, csv_dir: str, store: TableStore) -> TableStore:
    """Publish all extracts (``<table>.csv`` in ``csv_dir``) as typed tables, replacing those of an earlier load.

    Records set aside are kept in the table ``set_aside``. Missing extracts are
    named all at once before anything is written.
    """
    paths = {t: f"{csv_dir.rstrip('/')}/{t}.csv" for t in RAW_TABLES}
    if missing := [f"{t} ({path})" for t, path in paths.items() if not fs.exists(spark, path)]:
        raise MissingExtracts("missing extracts: " + ", ".join(missing))
    read = {t: read_csv_extract(spark, path, t) for t, path in paths.items()}
    aside = None
    for _, bad in read.values():
        aside = bad if aside is None else aside.unionByName(bad)
    store.publish({**{t: rows for t, (rows, _) in read.items()}, SET_ASIDE: aside})
    return store
