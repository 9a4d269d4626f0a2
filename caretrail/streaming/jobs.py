"""Structured Streaming jobs over the raw extracts.

Each micro-batch appends its valid rows to the fact's versions, plain Parquet
partitions next to the stream's checkpoint (``caretrail.sources.versions``). The
current row of a key is its greatest version (extracted_at, then the other
columns), so versions may arrive in any order and in any batches, and a batch
that is replayed after a failure changes nothing.

Totals are kept per bucket of keys. A batch computes those of the buckets it
touches anew from their current rows; the total of a group is the sum over the
newest figures of all buckets. A claim whose latest version changes month,
funder or status thus moves between groups, and emptied groups disappear.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.dates import month_label
from caretrail.functions.shaping import conform
from caretrail.operators import cleaning, star
from caretrail.schemas import raw_schema
from caretrail.session import job_dir
from caretrail.sources import fs
from caretrail.sources.raw import table_path
from caretrail.sources.resume import job_state
from caretrail.sources.versions import append_versions, bucket_of, read_versions


def read_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The extract as a stream with its declared schema.

    A table stored as a folder of files streams that folder; a single file
    streams from the data folder filtered to that file name.
    """
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(data_dir.rstrip("/"))


def _run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    def handle_once_read(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(handle_once_read)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _current(spark: SparkSession, work_dir: str, name: str, buckets: list[int] | None = None) -> DataFrame:
    """The current rows of a fact that a stream keeps."""
    return star.BATCH_BUILDERS[name](
        read_versions(spark, f"{work_dir}/versions", raw_schema(star.STAR_SOURCES[name]), buckets))


def _keep_fact(spark: SparkSession, data_dir: str, work_dir: str, name: str, max_files_per_trigger: int | None,
               then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Append all rows that have arrived to a fact's versions; ``then`` follows each batch."""
    source, key = star.STAR_SOURCES[name], star.STAR_KEYS[name]

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = star.latest_by_key(cleaning.valid_rows(source, batch), key)
        append_versions(newest, f"{work_dir}/versions", key, batch_id)
        if then is not None:
            then(batch, batch_id)

    _run(read_stream(spark, data_dir, source, max_files_per_trigger), f"{work_dir}/checkpoint", handle)


def stream_claim_upsert_to(spark: SparkSession, data_dir: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep fact_claim current from the claim extract read as a stream."""
    _keep_fact(spark, data_dir, work_dir, "fact_claim", max_files_per_trigger)
    return conform(_current(spark, work_dir, "fact_claim"), star.FACT_CLAIM_SPEC)


def _keep_totals(spark: SparkSession, data_dir: str, work_dir: str, name: str, groups: dict[str, Column],
                 measures: dict[str, Column], max_files_per_trigger: int | None) -> DataFrame | None:
    """Sums of ``measures`` per group over a fact's current rows; None before the first row."""
    key = star.STAR_KEYS[name]

    def total_buckets(batch: DataFrame, batch_id: int) -> None:
        # At most as many numbers as there are buckets.
        touched = [row[0] for row in batch.select(bucket_of(key)).distinct().collect()]
        totals = _current(spark, work_dir, name, touched).groupBy(
            bucket_of(key).alias("bucket"), *(c.alias(group) for group, c in groups.items())).agg(
            *(F.sum(c).alias(measure) for measure, c in measures.items()))
        totals.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(f"{work_dir}/totals")

    _keep_fact(spark, data_dir, work_dir, name, max_files_per_trigger, total_buckets)
    if not fs.exists(spark, f"{work_dir}/totals"):
        return None
    totals = spark.read.parquet(f"{work_dir}/totals")
    newest = totals.groupBy("bucket").agg(F.max("batch").alias("batch"))
    # A replayed batch has written equal rows twice.
    return (totals.join(newest, ["bucket", "batch"]).distinct()
            .groupBy(*groups).agg(*(F.sum(measure).alias(measure) for measure in measures)))


MONTHLY_TOTALS_SPEC = ("funder_id string, month string, claim_count bigint, "
                       "claim_dollars decimal(20,2), approved_dollars decimal(20,2)")


def stream_monthly_claim_totals_to(spark: SparkSession, data_dir: str, work_dir: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Claim counts and dollars per funder and claim month over each claim's latest version."""
    approved = F.when(F.col("claim_status") == "Approved", F.col("claim_amount")).otherwise(F.lit(0))
    totals = _keep_totals(
        spark, data_dir, work_dir, "fact_claim", {"funder_id": F.col("funder_id"), "month": month_label("claim_date")},
        {"claim_count": F.lit(1), "claim_dollars": F.col("claim_amount"), "approved_dollars": approved}, max_files_per_trigger)
    return spark.createDataFrame([], MONTHLY_TOTALS_SPEC) if totals is None else conform(totals, MONTHLY_TOTALS_SPEC)


EXCEPTION_STATUS_SPEC = "priority string, open_count bigint, open_exposure decimal(20,2)"


def stream_exception_status_to(spark: SparkSession, data_dir: str, work_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Open exceptions per priority, following each exception's latest version."""
    is_open = F.col("exception_status").isNotNull() & (F.col("exception_status") != "Resolved")
    totals = _keep_totals(
        spark, data_dir, work_dir, "fact_reconciliation_exception", {"priority": F.col("priority")},
        {"open_count": F.when(is_open, 1).otherwise(0),
         "open_exposure": F.when(is_open, F.col("exception_amount")).otherwise(F.lit(0))}, max_files_per_trigger)
    if totals is None:
        return spark.createDataFrame([], EXCEPTION_STATUS_SPEC)
    return conform(totals.fillna(0, ["open_exposure"]), EXCEPTION_STATUS_SPEC)


QUARANTINE_SPEC = "visit_id string, reject_reasons array<string>, extracted_at timestamp"


def stream_visit_quarantine_to(spark: SparkSession, data_dir: str, work_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge each visit row alone: valid rows go unchanged to the clean sink,
    invalid ones with their reasons to the quarantine.

    Two file-sink queries, each exactly-once through its own checkpoint and
    sink log, so every input row lands once in exactly one sink.
    """
    tagged = cleaning.tag("service_visits", read_stream(spark, data_dir, "service_visits",
                                                         max_files_per_trigger))
    reasons = F.col(cleaning.REASONS_COLUMN)
    valid = tagged.filter(F.size(reasons) == 0).drop(cleaning.REASONS_COLUMN)
    rejected = tagged.filter(F.size(reasons) > 0).select("visit_id", cleaning.REASONS_COLUMN, "extracted_at")
    queries = [
        valid.writeStream.format("parquet").option("checkpointLocation", f"{work_dir}/checkpoint/valid")
        .trigger(availableNow=True).start(f"{work_dir}/valid"),
        rejected.writeStream.format("parquet").option("checkpointLocation", f"{work_dir}/checkpoint/quarantine")
        .trigger(availableNow=True).start(f"{work_dir}/quarantine"),
    ]
    for q in queries:
        q.awaitTermination()
    if not fs.exists(spark, f"{work_dir}/quarantine/_spark_metadata"):
        return spark.createDataFrame([], QUARANTINE_SPEC)
    return conform(spark.read.schema(QUARANTINE_SPEC).parquet(f"{work_dir}/quarantine"), QUARANTINE_SPEC)


def _state(spark: SparkSession, data_dir: str, job: str, table: str) -> str:
    """The folder of the job's last run, or a new one if a file that it read has changed since.

    The stream's own checkpoint notes which files it has read.
    """
    state = job_state(spark, job_dir(spark, job, data_dir), [table_path(data_dir, table)])
    if state.added:
        state.record()
    return state.path


def stream_claim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_claim_upsert_to(spark, data_dir, _state(spark, data_dir, "stream_claim_upsert", "claims"))


def stream_monthly_claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_monthly_claim_totals_to(spark, data_dir, _state(spark, data_dir, "stream_monthly_claim_totals", "claims"))


def stream_exception_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_exception_status_to(
        spark, data_dir, _state(spark, data_dir, "stream_exception_status", "reconciliation_exceptions"))


def stream_visit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_visit_quarantine_to(spark, data_dir, _state(spark, data_dir, "stream_visit_quarantine", "service_visits"))
