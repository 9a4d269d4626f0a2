import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from caretrail.functions.dates import month_label
from caretrail.operators import cleaning, star
from caretrail.session import job_dir
from caretrail.sources.raw import read_raw_table
from caretrail.streaming import jobs
from tests.conftest import data_dir
from tests.helpers import T0, claim, raw_frame


def _split_into_files(spark, table, folder, pieces=4, seed=1):
    """Write the extract as several files in shuffled order, so that versions of
    one key arrive in different micro-batches and out of order."""
    raw = read_raw_table(spark, data_dir("sf0.001"), table)
    rows = raw.collect()
    random.Random(seed).shuffle(rows)
    size = (len(rows) + pieces - 1) // pieces
    for i in range(pieces):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, raw.schema).coalesce(1).write.parquet(f"{folder}/{table}.parquet/part={i:02d}")
    return raw


def _as_set(df):
    return set(map(tuple, df.collect()))


def test_stream_claim_upsert_matches_batch_merge_and_restarts_cleanly(spark, scratch):
    raw = _split_into_files(spark, "claims", scratch + "/in")
    expected = _as_set(star.claim_batch(raw))
    work = scratch + "/job"
    got = jobs.stream_claim_upsert_to(spark, scratch + "/in", work)
    assert _as_set(got) == expected
    again = jobs.stream_claim_upsert_to(spark, scratch + "/in", work)
    assert _as_set(again) == expected and again.count() == len(expected)


def test_stream_monthly_totals_follow_latest_versions(spark, scratch):
    raw = _split_into_files(spark, "claims", scratch + "/in", pieces=5, seed=3)
    fact = star.claim_batch(raw)
    expected = fact.groupBy("funder_id", month_label("claim_date").alias("month")).agg(
        F.count("*").alias("claim_count"), F.sum("claim_amount").alias("claim_dollars"),
        F.sum(F.when(F.col("claim_status") == "Approved", F.col("claim_amount")).otherwise(0)).alias("approved_dollars"))
    got = jobs.stream_monthly_claim_totals_to(spark, scratch + "/in", scratch + "/job")
    norm = lambda df: {(r[0], r[1], r[2], float(r[3]), float(r[4])) for r in df.collect()}
    assert norm(got) == norm(expected)


def test_stream_exception_status_counts_open_by_latest_version(spark, scratch):
    raw = _split_into_files(spark, "reconciliation_exceptions", scratch + "/in", pieces=3, seed=5)
    fact = star.exception_batch(raw)
    is_open = F.col("exception_status").isNotNull() & (F.col("exception_status") != "Resolved")
    expected = fact.groupBy("priority").agg(
        F.count_if(is_open).alias("open_count"),
        F.coalesce(F.sum(F.when(is_open, F.col("exception_amount"))), F.lit(0)).alias("open_exposure"))
    got = jobs.stream_exception_status_to(spark, scratch + "/in", scratch + "/job")
    norm = lambda df: {(r[0], r[1], float(r[2])) for r in df.collect()}
    assert norm(got) == norm(expected)


def test_stream_visit_quarantine_routes_every_row_once(spark, scratch):
    raw = _split_into_files(spark, "service_visits", scratch + "/in", pieces=3)
    work = scratch + "/job"
    quarantine = jobs.stream_visit_quarantine_to(spark, scratch + "/in", work)
    valid = spark.read.parquet(work + "/valid")
    expected_bad = cleaning.rejected_rows("service_visits", raw)
    assert quarantine.count() == expected_bad.count()
    assert valid.count() + quarantine.count() == raw.count()
    again = jobs.stream_visit_quarantine_to(spark, scratch + "/in", work)
    assert again.count() == quarantine.count()


def test_a_replayed_batch_changes_no_total(spark, scratch):
    # Made-up claims: claim 1 is sent again later with another month and amount.
    later = T0 + dt.timedelta(days=1)
    batches = [[claim(1), claim(2)], [claim(1, claim_amount=250, claim_date="2024-03-05", extracted_at=later)]]
    for i, rows in enumerate(batches):
        raw_frame(spark, "claims", rows).coalesce(1).write.parquet(f"{scratch}/in/claims.parquet/part={i}")
    totals = lambda: {(r["month"], r["claim_count"], int(r["claim_dollars"])) for r in jobs.stream_monthly_claim_totals_to(
        spark, scratch + "/in", scratch + "/job", max_files_per_trigger=1).collect()}
    expected = {("2024-01", 1, 100), ("2024-03", 1, 250)}
    assert totals() == expected
    # A stop between a batch's output and its commit: Spark runs the batch again.
    commits = sorted(name for name in os.listdir(scratch + "/job/checkpoint/commits") if name.isdigit())
    kept = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in (commits[-1], f".{commits[-1]}.crc"):
        os.rename(f"{scratch}/job/checkpoint/commits/{name}", f"{kept}/{name}")
    assert totals() == expected


def test_streams_begin_anew_when_a_file_was_rewritten(spark, scratch):
    folder = f"{scratch}/claims.parquet"
    write = lambda name, *rows: raw_frame(spark, "claims", rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={name}")
    amounts = lambda: {r["claim_id"][-1]: int(r["claim_amount"]) for r in jobs.stream_claim_upsert(spark, scratch).collect()}
    states = lambda: set(os.listdir(job_dir(spark, "stream_claim_upsert", scratch).removeprefix("file:")))
    write("a", claim(1), claim(2))
    assert amounts() == {"1": 100, "2": 100}
    before = states()
    write("b", claim(3))
    assert amounts() == {"1": 100, "2": 100, "3": 100} and states() == before
    # The same extraction time, so only the file itself tells that it is new.
    write("a", claim(1, claim_amount=70))
    assert amounts() == {"1": 70, "3": 100} and len(states()) == len(before) + 1
    totals = {r["claim_count"] for r in jobs.stream_monthly_claim_totals(spark, scratch).collect()}
    assert totals == {2}


def test_tied_versions_in_separate_batches_match_the_batch_merge(spark, scratch):
    # Made-up claims: the same extraction time, once without and once with a duplicate flag.
    tied = [claim(1, duplicate_candidate_flag=None, submitted_late_flag=True),
            claim(1, duplicate_candidate_flag=False, submitted_late_flag=False)]
    for i, row in enumerate(tied):
        raw_frame(spark, "claims", [row]).coalesce(1).write.parquet(f"{scratch}/in/claims.parquet/part={i}")
    got = jobs.stream_claim_upsert_to(spark, scratch + "/in", scratch + "/job", max_files_per_trigger=1)
    assert _as_set(got) == _as_set(star.claim_batch(raw_frame(spark, "claims", tied)))
