"""Versioned, write-once output directories.

Each run of a job writes to a new numbered directory and commits by writing its JSON record last. Readers use
the latest committed run, so a rerun replaces all of a job's outputs atomically, an interrupted run is never
read, and nothing is overwritten or deleted. Concurrent writers to one directory are not supported.
"""

import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from shelfcast.sources.files import FileSystemClient, json_round_trip

RECORD_FILE = "record.json"
RUN_NAME_PATTERN = re.compile(r"run-([0-9]+)")


@dataclass(frozen=True)
class Run:
    """A committed run's output directory and metadata record."""

    path: str
    record: dict[str, Any]

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class RunStore:
    """Manages the runs of one job under a root directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystemClient(spark)
        self.folder = self._files.absolute(folder).rstrip("/")

    def _numbers(self) -> list[int]:
        matches = map(RUN_NAME_PATTERN.fullmatch, self._files.names_in(self.folder))
        return sorted(int(match[1]) for match in matches if match)

    def _path(self, run_number: int) -> str:
        return f"{self.folder}/run-{run_number:06d}"

    def earlier_paths(self) -> list[str]:
        """Return the paths of all runs, committed or not, that precede the latest committed run."""
        latest = self.latest()
        paths = list(map(self._path, self._numbers()))
        return paths[: paths.index(latest.path)] if latest else []

    def begin(self) -> str:
        """Create the directory for a new run and return its path."""
        path = self._path(max(self._numbers(), default=0) + 1)
        self._files.make_folder(path)
        return path

    def finish(self, path: str, record: dict[str, Any]) -> Run:
        """Commit a run by writing its record, which makes its outputs the current version."""
        self._files.write_json(f"{path}/{RECORD_FILE}", record)
        return Run(path, json_round_trip(record))

    def latest(self) -> Run | None:
        """Return the latest committed run, or None if there is none."""
        for path in map(self._path, reversed(self._numbers())):
            if self._files.exists(f"{path}/{RECORD_FILE}"):
                return Run(path, self._files.read_json(f"{path}/{RECORD_FILE}"))
        return None

    def require(self, output_name: str) -> Run:
        """Return the latest committed run, or raise a FileNotFoundError that mentions `output_name`."""
        run = self.latest()
        if run is None:
            raise FileNotFoundError(f"no {output_name} in {self.folder}")
        return run
