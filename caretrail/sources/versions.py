"""Row versions as plain Parquet partitions.

Every batch appends its rows beneath its own number, and nothing is rewritten.
The current row of a key is the greatest version of it, so a batch that is
written twice, or late, changes nothing. Rows are sorted by a bucket of their
key; a job that needs the rows of some keys filters on their buckets, and Parquet
skips the rest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from caretrail.sources import fs

BUCKETS = 64


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def append_versions(rows: DataFrame, path: str, key: str, batch: int) -> None:
    """Add a batch of rows, in files of an even size."""
    (rows.withColumns({"bucket": bucket_of(key), "batch": F.lit(batch).cast("long")})
     .hint("rebalance", "bucket").sortWithinPartitions("bucket")
     .write.mode("append").partitionBy("batch").parquet(path))


def read_versions(spark: SparkSession, path: str, schema: StructType, buckets: Iterable[int] | None = None) -> DataFrame:
    """All versions, or those of some buckets; none if nothing was written yet."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = StructType(schema.fields).add("bucket", IntegerType()).add("batch", LongType())
    rows = spark.read.schema(stored).parquet(path)
    if buckets is not None:
        rows = rows.where(F.col("bucket").isin(list(buckets)))
    return rows.select(*schema.names)
