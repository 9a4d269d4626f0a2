import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caretrail.operators import star
from caretrail.plans import catalog, loads
from caretrail.session import job_dir
from caretrail.sources.raw import RawSchemaMismatch, land_raw, read_raw_table
from caretrail.sources.store import TableStore
from tests.conftest import data_dir
from tests.helpers import T0, claim, raw_frame


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_warehouse_refresh_is_repeatable(spark, scratch):
    first = {r[0]: r[1] for r in loads.refresh_warehouse(spark, data_dir("sf0.001"), scratch).collect()}
    store = TableStore(spark, scratch + "/star")
    snapshot = {n: _rows(store.read(n)) for n in first}
    second = {r[0]: r[1] for r in loads.refresh_warehouse(spark, data_dir("sf0.001"), scratch).collect()}
    assert first == second and first["dim_date"] == 366
    assert all(_rows(store.read(n)) == snapshot[n] for n in first)
    claims = star.claim_batch(read_raw_table(spark, data_dir("sf0.001"), "claims"))
    assert _rows(store.read("fact_claim")) == _rows(claims)


def test_incremental_refresh_equals_one_run_and_resumes(spark, scratch):
    sources = {n: read_raw_table(spark, data_dir("sf0.001"), star.STAR_SOURCES[n]) for n in loads.INCREMENTAL_FACTS}
    cuts = loads.default_cuts(sources, pieces=5)
    out = loads.incremental_refresh(spark, sources, cuts[:2], scratch)
    out = loads.incremental_refresh(spark, sources, cuts, scratch)
    rerun = loads.incremental_refresh(spark, sources, cuts, scratch)
    assert _rows(out) == _rows(rerun)
    for name, raw in sources.items():
        assert _rows(loads.incremental_fact(spark, scratch, name)) == _rows(star.merge_star_table(name, raw)), name
    marks = {r["table_name"]: r["high_water_mark"] for r in out.collect()}
    for name, raw in sources.items():
        assert marks[name] == raw.agg({"extracted_at": "max"}).first()[0]


def test_raw_landing_counts_rows_and_rejects_wrong_schema(spark, scratch):
    out = {r[0]: r[1] for r in land_raw(spark, data_dir("sf0.001"), scratch + "/raw").collect()}
    assert out["claims"] == read_raw_table(spark, data_dir("sf0.001"), "claims").count()
    bad = scratch + "/bad"
    for t in ["care_clients"]:
        read_raw_table(spark, data_dir("sf0.001"), t).drop("city").write.parquet(f"{bad}/{t}.parquet")
    with pytest.raises(RawSchemaMismatch):
        land_raw(spark, bad, scratch + "/raw2", tables=["care_clients"])


def test_store_keeps_previous_version_until_commit(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish({"t": spark.range(3)})
    assert store.read("t").count() == 3
    store.publish({"u": spark.range(2)})
    assert store.read("t").count() == 3 and store.read("u").count() == 2


def test_failed_publish_leaves_previous_version_visible(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish({"a": spark.range(5), "b": spark.range(2)})
    broken = spark.range(3).select(F.raise_error(F.lit("stopped midway")).alias("id"))
    with pytest.raises(Exception):
        store.publish({"a": spark.range(100), "b": broken}, parallel_writes=1)
    assert store.read("a").count() == 5 and store.read("b").count() == 2
    assert store.last_commit()["sequence"] == 1


def _write_claims(spark, path, *rows):
    raw_frame(spark, "claims", rows).coalesce(1).write.mode("overwrite").option(
        "compression", "uncompressed").parquet(path)


def test_incremental_refresh_notices_rewritten_and_late_files(spark, scratch):
    for table in ("service_visits", "reconciliation_exceptions", "funding_allocations"):
        raw_frame(spark, table, []).write.parquet(f"{scratch}/{table}.parquet")
    rows = lambda: {r["table_name"]: r["row_count"] for r in catalog.incremental_fact_refresh(spark, scratch).collect()}["fact_claim"]
    states = lambda: len(os.listdir(job_dir(spark, "incremental_fact_refresh", scratch).removeprefix("file:")))
    _write_claims(spark, f"{scratch}/claims.parquet/part=a", claim(1), claim(2))
    assert rows() == 2
    before = states()
    # A file that arrives later with rows extracted before the high-water mark.
    _write_claims(spark, f"{scratch}/claims.parquet/part=b", claim(3, extracted_at=T0 - dt.timedelta(days=9)))
    assert rows() == 3 and rows() == 3 and states() == before
    _write_claims(spark, f"{scratch}/claims.parquet/part=a", claim(2))
    assert rows() == 2 and states() == before + 1


def test_a_fact_follows_added_rewritten_and_deleted_files(spark, scratch):
    folder, root = f"{scratch}/claims", f"{scratch}/job"
    later = T0 + dt.timedelta(days=40)
    run = lambda: {r["claim_id"][-1]: int(r["claim_amount"]) for r in loads.load_changed_files(spark, folder, root).collect()}
    found = lambda number: {(r["change"], r["path"].split("/claims/")[1][0]) for r in loads.file_changes(spark, root).where(
        F.col("run") == number).collect()}
    _write_claims(spark, f"{folder}/a", claim(1, claim_amount=110), claim(2), claim(3, claim_amount=-1))
    _write_claims(spark, f"{folder}/b", claim(1, claim_amount=250, extracted_at=later))
    _write_claims(spark, f"{folder}/c", claim(9))
    assert run() == {"1": 250, "2": 100, "9": 100} and found(1) == {("added", name) for name in "abc"}
    assert run() == {"1": 250, "2": 100, "9": 100} and found(2) == set()
    # The same name and length with other contents, a deleted newest version, and a new file.
    part = next(name for name in os.listdir(f"{folder}/a") if name.startswith("part"))
    _write_claims(spark, f"{scratch}/other", claim(1, claim_amount=190), claim(2), claim(3, claim_amount=-1))
    other = next(name for name in os.listdir(f"{scratch}/other") if name.startswith("part"))
    size = os.path.getsize(f"{folder}/a/{part}")
    for before, after in ((other, part), (f".{other}.crc", f".{part}.crc")):
        os.replace(f"{scratch}/other/{before}", f"{folder}/a/{after}")
    assert os.path.getsize(f"{folder}/a/{part}") == size
    os.rename(f"{folder}/b", f"{scratch}/gone")
    _write_claims(spark, f"{folder}/d", claim(4))
    assert run() == {"1": 190, "2": 100, "4": 100, "9": 100}
    assert found(2) == {("added", "d"), ("deleted", "b"), ("rewritten", "a")}


def test_rows_of_one_file_are_not_gathered_in_one_task(spark, scratch):
    _write_claims(spark, f"{scratch}/claims/a", claim(1), claim(2))
    fact = loads.load_changed_files(spark, f"{scratch}/claims", f"{scratch}/job")
    assert fact.count() == 2
    assert "hashpartitioning(file_version" not in fact._jdf.queryExecution().toString()


def test_facts_are_loaded_after_the_dimensions(spark, scratch):
    store = TableStore(spark, scratch)
    claims = raw_frame(spark, "claims", [claim(1)])
    with pytest.raises(ValueError, match="dim_client, dim_worker, dim_funder"):
        loads.merge_and_publish(store, "fact_claim", claims)
    loads.publish_dimensions(store, lambda table: read_raw_table(spark, data_dir("sf0.001"), table))
    assert loads.merge_and_publish(store, "fact_claim", claims).count() == 1
    assert store.read("dim_client").count() > 0


def test_decisions_of_later_extracts_leave_billed_amounts_alone(spark, scratch):
    later = dt.datetime(2024, 10, 1)
    _write_claims(spark, f"{scratch}/claims.parquet", claim(1, rejection_reason="late"), claim(2),
                  claim(1, claim_status="Rejected", claim_amount=70, extracted_at=later), claim(3, extracted_at=later))
    merged = lambda **options: {r["claim_id"][-1]: (r["claim_status"], r["rejection_reason"], int(r["claim_amount"]))
                                for r in catalog.claim_decision_merge(spark, scratch, **options).collect()}
    old, new = ("Approved", None, 100), ("Rejected", None, 70)
    assert merged() == {"1": ("Rejected", None, 100), "2": old, "3": old}
    assert merged(update_columns=[]) == {"1": ("Approved", "late", 100), "2": old, "3": old}
    columns = [name for name in star.claim_batch(read_raw_table(spark, scratch, "claims")).columns if name != "claim_id"]
    assert merged(update_columns=columns) == {"1": new, "2": old, "3": old}
    for wrong in ("claim_id", "no_such_column"):
        with pytest.raises(ValueError, match=wrong):
            merged(update_columns=[wrong])
