"""Run log recording each run's completed steps, timings and row counts."""

import json
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators.versions import get_latest_records
from carestrata.quality.checks import SuiteResult
from carestrata.session import run_concurrently
from carestrata.sources.files import Folder

WRITTEN = "written"
PASSED = "passed"
FAILED = "failed"
BLOCKED = "blocked"

_SCHEMA = (
    "run_id string, layer string, table_name string, attempt int, status string, "
    "start_time timestamp, end_time timestamp, row_count bigint, failing_rows bigint, "
    "options string"
)


class Outcome(NamedTuple):
    """A step's status, number of rows written or checked, and number of rows failing a check."""

    status: str
    row_count: int | None = None
    failing_rows: int | None = None

    @classmethod
    def of(cls, result: SuiteResult) -> "Outcome":
        return cls(
            PASSED if result.passed else FAILED, result.total_rows, result.failing_rows
        )


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the log entries under a folder, for one run or all of a lake's runs."""
    return spark.read.json(folder, _SCHEMA, recursiveFileLookup=True, mode="FAILFAST")


class RunLog:
    """Log for one attempt of a run. Reopening an existing run's log starts its next attempt.

    Each entry is a separate file written after its table is committed, so an incomplete table is
    never logged as complete.
    """

    def __init__(self, spark: SparkSession, folder: str, run_id: str):
        self.run_id = run_id
        self._spark = spark
        self._path = f"{folder}/{run_id}"
        self._folder = Folder(spark, self._path)
        entries = [
            json.loads(self._folder.read_text(name)) for name in self._folder.names()
        ]
        self.attempt = 1 + max((entry["attempt"] for entry in entries), default=0)
        self._earlier = {
            (entry["layer"], entry["table_name"]): entry for entry in entries
        }
        self.failed_tables: list[str] = []

    def layer(
        self,
        layer: str,
        tables: Iterable[str],
        step_fn: Callable[[str], Outcome],
        **options,
    ) -> None:
        """Run and log each table's step, unless it already succeeded with the same options."""
        options_json = json.dumps(options, default=str, sort_keys=True)
        run_concurrently(
            self._spark,
            lambda table: self._step(layer, table, step_fn, options_json),
            tables,
        )

    def _step(
        self, layer: str, table: str, step_fn: Callable[[str], Outcome], options: str
    ) -> None:
        previous_entry = self._earlier.get((layer, table), {})
        if (
            previous_entry.get("status") in (WRITTEN, PASSED)
            and previous_entry.get("options") == options
        ):
            return
        start_time = datetime.now(UTC)
        outcome = step_fn(table)
        entry = {
            "run_id": self.run_id,
            "layer": layer,
            "table_name": table,
            "attempt": self.attempt,
            "start_time": start_time.isoformat(),
            "end_time": datetime.now(UTC).isoformat(),
            "options": options,
            **outcome._asdict(),
        }
        self._folder.publish_text(
            f"{self.attempt:05d}-{layer}-{table}.json", json.dumps(entry)
        )
        if outcome.status == FAILED:
            self.failed_tables.append(table)

    def read(self) -> DataFrame:
        """Return the latest entry for each step."""
        return get_latest_records(
            read_log(self._spark, self._path), ["layer", "table_name"], ["attempt"]
        )
