"""State that a job keeps between runs on the same input files.

Incremental jobs and streams remember what they have read. That holds only as
long as the files they read stay as they were, so the files are listed with the
state: new files are read on top of it, but once a known file has been
rewritten or deleted the job begins anew in a fresh folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from caretrail.sources import fs


@dataclass
class JobState:
    """``path``: the state's folder. ``added``: input files that came since the last run, if it goes on."""

    spark: SparkSession
    folder: str
    path: str
    files: dict[str, str]
    number: int
    added: list[str] = field(default_factory=list)

    def record(self) -> None:
        """List the input files as read."""
        text = json.dumps({"path": self.path, "files": self.files})
        fs.write_text(self.spark, f"{self.folder}/inputs/{self.number:010d}.json", text)


def job_state(spark: SparkSession, folder: str, inputs: Iterable[str]) -> JobState:
    """The state to go on with, or a new one when an input file has changed or gone.

    The files of a new state are recorded at once. Those added to an earlier
    one are recorded by the caller, when their rows are safe.
    """
    files = {name: version for path in inputs if fs.exists(spark, path)
             for name, version in fs.data_files(spark, path).items()}
    records = [name for name in fs.list_names(spark, f"{folder}/inputs") if name.endswith(".json")]
    if records:
        last = json.loads(fs.read_text(spark, f"{folder}/inputs/{records[-1]}"))
        if all(files.get(name) == version for name, version in last["files"].items()):
            return JobState(spark, folder, last["path"], files, len(records), sorted(files.keys() - last["files"].keys()))
    state = JobState(spark, folder, f"{folder}/{uuid.uuid4().hex}", files, len(records))
    state.record()
    return state
