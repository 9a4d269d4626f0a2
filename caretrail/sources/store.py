"""Versioned table publishing.

A store is a folder holding immutable table versions and a commit log:

    <root>/versions/<version>/<table>/   Parquet files of one table version
    <root>/_commits/<sequence>.json      one record per published set

A job writes every table of a set into a fresh version folder and only then
creates the commit record, so readers see either the previous set or the
new one, never a mix, and a job stopped midway leaves the previous set
intact. A commit record can also carry a job's notes, such as the path of a model.
Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from caretrail.sources import fs

log = logging.getLogger(__name__)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def last_commit(self) -> dict | None:
        """The newest complete commit record; one that a stopped writer left unfinished is passed over."""
        for name in reversed(fs.list_names(self.spark, self._commit_dir())):
            if name.endswith(".json"):
                try:
                    return json.loads(fs.read_text(self.spark, f"{self._commit_dir()}/{name}"))
                except json.JSONDecodeError:
                    log.warning("commit record %s of %s is incomplete", name, self.root)
        return None

    def tables(self) -> dict[str, str]:
        commit = self.last_commit()
        return dict(commit["tables"]) if commit else {}

    def meta(self) -> dict:
        commit = self.last_commit()
        return dict(commit.get("meta", {})) if commit else {}

    def has(self, name: str) -> bool:
        return name in self.tables()

    def read(self, name: str) -> DataFrame | None:
        path = self.tables().get(name)
        return self.spark.read.parquet(path) if path else None

    def publish(self, tables: Mapping[str, DataFrame], meta: Mapping | None = None,
                parallel_writes: int = 4, first: Sequence[str] = ()) -> int:
        """Write the tables as a new version and commit them together.

        The tables of one set are independent Spark jobs, so up to
        `parallel_writes` of them are submitted at once from driver threads
        and share the cluster's slots; those named in `first` are complete
        before any other is begun. Tables not named keep their previously
        committed version. Returns the commit's sequence number.
        """
        previous = self.last_commit()
        # Beyond every record, an unfinished one included.
        taken = [int(n[:10]) for n in fs.list_names(self.spark, self._commit_dir()) if n.endswith(".json")]
        sequence = max(taken, default=0) + 1
        version = f"{sequence:010d}-{uuid.uuid4().hex[:12]}"
        mapping = dict(previous["tables"]) if previous else {}
        paths = {name: f"{self.root}/versions/{version}/{name}" for name in tables}

        def write(name: str) -> None:
            tables[name].write.mode("errorifexists").parquet(paths[name])

        for wave in ([n for n in tables if n in first], [n for n in tables if n not in first]):
            with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
                for future in [pool.submit(write, name) for name in wave]:
                    future.result()
        mapping.update(paths)
        merged_meta = dict(previous.get("meta", {})) if previous else {}
        merged_meta.update(meta or {})
        record = {"sequence": sequence, "version": version, "tables": mapping, "meta": merged_meta}
        fs.write_text(self.spark, f"{self._commit_dir()}/{sequence:010d}.json", json.dumps(record))
        return sequence
