"""Loading jobs: quality report, clean split, star merges, full and incremental refresh.

Full loads publish their outputs through a TableStore, so a run is visible only
once every table of it is written and a stopped run leaves the previous version
in place. Merged tables are read back from their published files, which cuts
the lineage between steps. Incremental loads append only the rows that are new
(``caretrail.sources.versions``). Running a step again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.shaping import conform
from caretrail.operators import cleaning, quality, star
from caretrail.schemas import RAW_TABLES, raw_schema
from caretrail.sources import fs
from caretrail.sources.raw import load_raw_tables
from caretrail.sources.store import TableStore
from caretrail.sources.versions import append_versions, read_versions

log = logging.getLogger(__name__)

DIMENSIONS = ["dim_client", "dim_worker", "dim_funder"]
FACTS = ["fact_service_visit", "fact_claim", "fact_reconciliation_exception",
         "fact_funding_allocation"]
INCREMENTAL_FACTS = FACTS


def write_quality_report(tables: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Publish the quality report (replacing the previous one) and log its tally.

    The report has one row per check and column, a size fixed by the suite
    rather than by the data, so it is written as a single file.
    """
    store.publish({"quality_report": quality.quality_report(tables).coalesce(1)})
    report = store.read("quality_report")
    quality.log_tally(report)
    return report


def write_clean_split(tables: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Publish valid rows (unchanged) and rejected rows with reasons for every table.

    Both halves are written on every run, also when a table has no rejects.
    Returns the rejected listing read back from the published tables.
    """
    outputs: dict[str, DataFrame] = {}
    for name, df in tables.items():
        if name not in cleaning.CLEANING_RULES:
            continue
        valid, rejected = cleaning.split(name, df)
        outputs[name] = valid
        outputs[f"{name}_rejected"] = rejected
    store.publish(outputs)
    listing = []
    for name, df in tables.items():
        if name not in cleaning.CLEANING_RULES:
            continue
        rejected = store.read(f"{name}_rejected")
        first = df.columns[0]
        listing.append(rejected.select(
            F.lit(name).alias("table_name"), F.col(first).cast("string").alias("row_key"),
            F.col(cleaning.REASONS_COLUMN).alias("reject_reasons")))
    out = listing[0]
    for p in listing[1:]:
        out = out.unionByName(p)
    return conform(out, "table_name string, row_key string, reject_reasons array<string>")


def publish_dimensions(store: TableStore, raw: Callable[[str], DataFrame]) -> None:
    """Build the member dimensions that the store lacks; ``raw`` reads an extract by name."""
    absent = [name for name in DIMENSIONS if not store.has(name)]
    if absent:
        store.publish({name: star.merge_star_table(name, raw(star.STAR_SOURCES[name])) for name in absent})


def merge_and_publish(store: TableStore, name: str, raw: DataFrame) -> DataFrame:
    """Merge one raw extract into a star table of the store and publish the result.

    A fact is refused while the store lacks a dimension.
    """
    if name in FACTS and (absent := [dimension for dimension in DIMENSIONS if not store.has(dimension)]):
        raise ValueError(f"{name} is loaded after the dimensions; missing: {', '.join(absent)}")
    merged = star.merge_star_table(name, raw, store.read(name))
    store.publish({name: merged})
    return store.read(name)


def refresh_warehouse(spark: SparkSession, data_dir: str, root: str,
                      calendar_start: str = "2024-01-01", calendar_end: str = "2024-12-31") -> DataFrame:
    """Raw extracts -> quality report -> clean split -> dimensions -> facts.

    The star tables are merged into the last published star under
    root/star and published together; quality findings gate nothing. Load
    errors propagate. Returns (table_name, row_count) of the published star.
    """
    raw = load_raw_tables(spark, data_dir, RAW_TABLES, validate=True)
    write_quality_report(raw, TableStore(spark, f"{root}/quality"))
    clean_store = TableStore(spark, f"{root}/clean")
    write_clean_split(raw, clean_store)
    valid = {t: clean_store.read(t) for t in RAW_TABLES}

    star_store = TableStore(spark, f"{root}/star")
    merged: dict[str, DataFrame] = {}
    for name in DIMENSIONS:
        merged[name] = star.merge_star_table(name, valid[star.STAR_SOURCES[name]], star_store.read(name))
    merged["dim_service"] = star.dim_service(valid["service_visits"], star_store.read("dim_service"))
    merged["dim_date"] = star.dim_date(spark, calendar_start, calendar_end, star_store.read("dim_date"))
    for name in FACTS:
        merged[name] = star.merge_star_table(name, valid[star.STAR_SOURCES[name]], star_store.read(name))
    star_store.publish(merged, first=[n for n in merged if n.startswith("dim_")])
    return star_row_counts(star_store, list(merged))


def star_row_counts(store: TableStore, names: Sequence[str]) -> DataFrame:
    parts = [store.read(n).groupBy().count().select(F.lit(n).alias("table_name"),
                                                    F.col("count").alias("row_count")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "table_name string, row_count bigint")


def default_cuts(sources: Mapping[str, DataFrame], pieces: int = 4) -> list[int]:
    """Cut times (epoch microseconds, UTC) splitting the extraction timeline
    into roughly equal batches, the last at the newest extracted_at. Only a
    handful of quantiles reach the driver."""
    stamps = None
    for df in sources.values():
        s = df.select(F.unix_micros("extracted_at").alias("t"))
        stamps = s if stamps is None else stamps.unionByName(s)
    probs = [i / pieces for i in range(1, pieces)]
    row = stamps.agg(F.percentile_approx("t", probs, 1000).alias("q"), F.max("t").alias("hi")).first()
    if row["hi"] is None:
        return []
    hi = int(row["hi"])
    return sorted({int(q) for q in row["q"] if int(q) < hi}) + [hi]


def to_micros(cut: dt.datetime | int) -> int:
    """Epoch microseconds of a cut time; naive datetimes are taken as UTC."""
    if isinstance(cut, int):
        return cut
    if cut.tzinfo is None:
        cut = cut.replace(tzinfo=dt.timezone.utc)
    delta = cut - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def incremental_refresh(spark: SparkSession, sources: Mapping[str, DataFrame], cuts: Sequence[dt.datetime | int],
                        root: str, late: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Merge newly extracted rows into the facts batch by batch.

    Run i takes the rows with extracted_at after the committed high-water mark
    and at or before cut i, appends them to each fact's versions, and then
    commits the new mark. A cut at or before the committed mark is skipped, so a
    restart goes on where the last commit left off; a batch that was written but
    not committed is written again, which changes no fact. ``late`` holds rows of
    files that arrived after earlier runs; those at or before the mark join, too.
    """
    marks = _read_marks(spark, root)
    if late and marks:
        # Numbered below every cut, which is a time.
        _append_rows(late, root, F.col("extracted_at") <= _timestamp(marks["cut"]), -1, marks)
        _write_marks(spark, root, marks)
    for cut in (to_micros(c) for c in cuts):
        if marks and marks["cut"] >= cut:
            continue
        # Compare the column itself with constant timestamps so the bounds
        # reach the Parquet reader and skip row groups outside the window.
        window = F.col("extracted_at") <= _timestamp(cut)
        if marks:
            window = window & (F.col("extracted_at") > _timestamp(marks["cut"]))
        marks = {"cut": cut, "newest": dict(marks.get("newest", {}))}
        _append_rows(sources, root, window, cut, marks)
        _write_marks(spark, root, marks)
        log.info("incremental refresh committed through %d", cut)
    parts = []
    for name in sources:
        newest = marks.get("newest", {}).get(name)
        stamp = F.lit(None).cast("timestamp") if newest is None else _timestamp(newest)
        parts.append(incremental_fact(spark, root, name).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("row_count"), stamp.alias("high_water_mark")))
    return conform(reduce(DataFrame.unionByName, parts), "table_name string, row_count bigint, high_water_mark timestamp")


def incremental_fact(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A fact as the incremental refreshes beneath root have left it."""
    return star.BATCH_BUILDERS[name](read_versions(spark, f"{root}/{name}", raw_schema(star.STAR_SOURCES[name])))


def _timestamp(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _append_rows(sources: Mapping[str, DataFrame], root: str, window: Column, batch: int, marks: dict) -> None:
    """Append the valid rows of a window, all facts at once; notes the newest extracted_at of all its rows, valid or not."""
    def append(name: str) -> None:
        rows = sources[name].where(window)
        newest = rows.agg(F.max(F.unix_micros("extracted_at"))).first()[0]
        if newest is not None:
            marks["newest"][name] = max(newest, marks["newest"].get(name, newest))
            source, key = star.STAR_SOURCES[name], star.STAR_KEYS[name]
            append_versions(star.latest_by_key(cleaning.valid_rows(source, rows), key), f"{root}/{name}", key, batch)

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(append, sources))


def _read_marks(spark: SparkSession, root: str) -> dict:
    names = [name for name in fs.list_names(spark, f"{root}/marks") if name.endswith(".json")]
    return json.loads(fs.read_text(spark, f"{root}/marks/{names[-1]}")) if names else {}


def _write_marks(spark: SparkSession, root: str, marks: dict) -> None:
    number = len(fs.list_names(spark, f"{root}/marks"))
    fs.write_text(spark, f"{root}/marks/{number:010d}.json", json.dumps(marks))


FILE_CHANGES_SPEC = "run int, change string, path string"


def load_changed_files(spark: SparkSession, extract: str, root: str, name: str = "fact_claim") -> DataFrame:
    """Keep a fact equal to an extract folder whose files are added, rewritten and deleted.

    Only new and rewritten files are read. Their valid rows are stored with the
    file's version; the fact is built from the rows of the versions that are
    there now, so nothing remains of deleted files or old contents, and a key
    whose newest row went falls back to the newest one left. A run that was
    stopped leaves no record and is simply repeated.
    """
    records = [n for n in fs.list_names(spark, f"{root}/runs") if n.endswith(".json")]
    known = json.loads(fs.read_text(spark, f"{root}/runs/{records[-1]}"))["files"] if records else {}
    files = fs.data_files(spark, extract)
    changes = {"added": sorted(files.keys() - known.keys()), "deleted": sorted(known.keys() - files.keys()),
               "rewritten": sorted(path for path in files.keys() & known.keys() if files[path] != known[path])}
    source = star.STAR_SOURCES[name]
    if unread := changes["added"] + changes["rewritten"]:
        rows = spark.read.schema(raw_schema(source)).parquet(*unread).withColumn("file_version", fs.file_version())
        cleaning.valid_rows(source, rows).write.mode("append").parquet(f"{root}/rows")
    if not records or any(changes.values()):
        fs.write_text(spark, f"{root}/runs/{len(records):010d}.json", json.dumps({"files": files, "changes": changes}))
    log.info("files read for %s: %s", name, {change: len(paths) for change, paths in changes.items()})
    if not fs.exists(spark, f"{root}/rows"):
        return star.BATCH_BUILDERS[name](spark.createDataFrame([], raw_schema(source)))
    present = spark.createDataFrame([(version,) for version in files.values()], "file_version string")
    # The list of files is small; a shuffle by file would put all rows of a file into one task.
    rows = spark.read.parquet(f"{root}/rows").join(F.broadcast(present), "file_version", "left_semi")
    return star.BATCH_BUILDERS[name](rows.select(*raw_schema(source).names))


def file_changes(spark: SparkSession, root: str) -> DataFrame:
    """The files that each run of ``load_changed_files`` found added, rewritten or deleted."""
    rows = [(run, change, path) for run, record in enumerate(fs.list_names(spark, f"{root}/runs"), 1)
            for change, paths in json.loads(fs.read_text(spark, f"{root}/runs/{record}"))["changes"].items() for path in paths]
    return spark.createDataFrame(rows, FILE_CHANGES_SPEC)
