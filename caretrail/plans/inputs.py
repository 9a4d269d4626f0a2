"""Inputs shared by the jobs: raw extracts and current star rows.

Reports read the current star rows (each star table as its merge builds it
from an empty target). Rather than deduplicating the raw extracts again in
every report, a table's current rows are written once beneath the checkpoint
root, keyed by the path, size and modification time of the extract that feeds
it, and later reports and applications scan that Parquet table. A report
prepares only the tables it uses. Any change to an extract gives a new key, so
a report never reads rows of another snapshot.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import enrich, star
from caretrail.operators.metrics import exception_aging
from caretrail.schemas import RAW_TABLES
from caretrail.session import checkpoint_root
from caretrail.sources import fs
from caretrail.sources.raw import read_raw_table, read_stored_columns, table_path
from caretrail.sources.store import TableStore

log = logging.getLogger(__name__)

CURRENT_TABLES = {
    "dim_client": "care_clients",
    "dim_worker": "workers",
    "dim_funder": "funders",
    "fact_service_visit": "service_visits",
    "fact_claim": "claims",
    "fact_reconciliation_exception": "reconciliation_exceptions",
    "fact_funding_allocation": "funding_allocations",
}


def snapshot_key(spark: SparkSession, data_dir: str, tables: Iterable[str] = RAW_TABLES) -> str | None:
    """A key naming the current content of the given extracts; None if one is missing."""
    parts = [data_dir.rstrip("/")]
    for table in tables:
        content = fs.fingerprint(spark, table_path(data_dir, table))
        if content is None:
            return None
        parts.append(f"{table}|{content}")
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()[:24]


def current_table(spark: SparkSession, data_dir: str, name: str, refresh: bool = False,
                  write: bool = True) -> DataFrame | None:
    """The current rows of one star table, written on first use (or again when refresh is set).

    Only the extract that feeds the table is read. None if it is missing, or if
    the rows are not there yet and are not to be written.
    """
    source = CURRENT_TABLES[name]
    key = snapshot_key(spark, data_dir, [source])
    if key is None:
        return None
    store = TableStore(spark, f"{checkpoint_root(spark)}/caretrail/current/{name}/{key}")
    if refresh or not store.has(name):
        if not write:
            return None
        try:
            store.publish({name: star.BATCH_BUILDERS[name](read_raw_table(spark, data_dir, source))},
                          {"source": data_dir})
        except FileExistsError:
            log.info("current rows of %s were published by another job", name)
    return store.read(name)


def fresh_job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, beneath the session's checkpoint root."""
    return f"{checkpoint_root(spark)}/caretrail/{job}/{uuid.uuid4().hex}"


class Inputs:
    """Raw extracts of one folder and the current star rows built from them
    (each star table as its merge builds it from an empty target).

    A job that reads each table once sets ``write`` to False: it scans the
    current rows that are there already and builds others within its plan.
    """

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = True, write: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.materialize = materialize
        self.write = write

    def _current(self, name: str) -> DataFrame:
        """Written current rows, or rows built within each plan (when
        materializing is off or no shared folder is set)."""
        stored = None
        if self.materialize:
            try:
                checkpoint_root(self.spark)
            except RuntimeError:
                log.warning("no checkpoint folder set; current rows are rebuilt in each report")
            else:
                stored = current_table(self.spark, self.data_dir, name, write=self.write)
        return stored if stored is not None else star.BATCH_BUILDERS[name](self.raw(CURRENT_TABLES[name]))

    def raw(self, table: str) -> DataFrame:
        return read_raw_table(self.spark, self.data_dir, table)

    def raw_tables(self) -> dict[str, DataFrame]:
        return {t: self.raw(t) for t in RAW_TABLES}

    def stored_tables(self) -> dict[str, DataFrame]:
        """The extracts with only the columns they really have, for checks on missing ones."""
        return {t: read_stored_columns(self.spark, self.data_dir, t) for t in RAW_TABLES}

    @cached_property
    def clients(self) -> DataFrame:
        return self._current("dim_client")

    @cached_property
    def workers(self) -> DataFrame:
        return self._current("dim_worker")

    @cached_property
    def funders(self) -> DataFrame:
        return self._current("dim_funder")

    @cached_property
    def visits(self) -> DataFrame:
        return self._current("fact_service_visit")

    @cached_property
    def claims(self) -> DataFrame:
        return self._current("fact_claim")

    @cached_property
    def exceptions(self) -> DataFrame:
        return self._current("fact_reconciliation_exception")

    @cached_property
    def allocations(self) -> DataFrame:
        return self._current("fact_funding_allocation")

    @cached_property
    def funding(self) -> DataFrame:
        return enrich.funding_with_claims(self.allocations, self.claims)

    @cached_property
    def details(self) -> DataFrame:
        return enrich.claims_with_details(self.claims, self.visits, self.clients, self.funders)

    def aging(self, as_of: str = "2025-01-31") -> DataFrame:
        return exception_aging(self.exceptions, as_of)
