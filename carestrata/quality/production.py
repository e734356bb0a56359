"""Run the full production quality suite on a stored lake; the caller chooses which checks block gold."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc

from carestrata.gold.layer import MARTS
from carestrata.lake import Lake
from carestrata.quality import drift, integrity
from carestrata.quality.checks import SuiteResult
from carestrata.quality.gate import GATED_RESOURCES
from carestrata.quality.suites import build_suite
from carestrata.session import run_concurrently, create_small_dataframe
from carestrata.sources.schemas import (
    RESOURCES_BY_TABLE,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
)

_RESULT_SCHEMA = (
    "suite string, check_name string, failing_rows bigint, total_rows bigint, passed boolean, "
    "blocking boolean, gate_passed boolean"
)


@dataclass(frozen=True)
class Gate:
    """A lake's checks as of a date. Patient and observation suites always block; others if opted in.

    ``ranges`` holds the physiological limits required by ``vital_range_violations``.
    """

    lake: Lake
    as_of: date
    opted_in: Collection[str] = ()
    ranges: DataFrame | None = None

    def __post_init__(self):
        if unavailable := set(self.opted_in) - set(self.available):
            raise ValueError(
                f"unknown checks, or checks that need ranges: {sorted(unavailable)}"
            )

    @property
    def available(self) -> list[str]:
        unavailable = {"vital_range_violations"} if self.ranges is None else set()
        return [
            name
            for name in (*RESOURCES_BY_TABLE, *_CROSS_TABLE_CHECKS)
            if name not in unavailable
        ]

    @property
    def blocking(self) -> list[str]:
        return [
            n
            for n in self.available
            if n in self.opted_in or RESOURCES_BY_TABLE.get(n) in GATED_RESOURCES
        ]

    def verdict(self, name: str) -> SuiteResult:
        """Run one table suite or cross-table check, then log and return its result."""
        if name in RESOURCES_BY_TABLE:
            result = build_suite(RESOURCES_BY_TABLE[name], self.as_of).check(
                self.lake.silver(RESOURCES_BY_TABLE[name])
            )
        else:
            total_rows, failing_rows = _CROSS_TABLE_CHECKS[name](self)
            result = SuiteResult(
                "production", total_rows, failing_rows, {name: failing_rows}
            )
        result.report()
        return result


def _check_orphan_records(gate: Gate) -> Sequence[int]:
    facts = {
        resource: gate.lake.silver(resource) for resource in (OBSERVATION, ENCOUNTER)
    }
    unknown_ids = integrity.find_unknown_patient_ids(
        facts.values(), gate.lake.silver(PATIENT)
    )
    return (
        sum(df.count() for df in facts.values()),
        integrity.orphans(facts, unknown_ids).count(),
    )


def _check_vital_ranges(gate: Gate) -> Sequence[int]:
    observations = gate.lake.silver(OBSERVATION)
    return (
        observations.count(),
        integrity.find_range_violations(observations, gate.ranges).count(),
    )


def _check_patient_freshness(gate: Gate) -> Sequence[int]:
    patients, observations = map(gate.lake.silver, (PATIENT, OBSERVATION))
    return (
        patients.count(),
        integrity.find_stale_patients(patients, observations, gate.as_of).count(),
    )


def _check_load_size_drift(gate: Gate) -> Sequence[int]:
    drift_df = drift.detect_load_size_drift(
        {resource: gate.lake.landed(resource) for resource in RESOURCES}
    )
    per_batch = drift_df.groupBy("batch_id").agg(count("*"), count_if("drifted"))
    return per_batch.orderBy(desc("batch_id")).drop("batch_id").first() or (0, 0)


def _check_distribution_drift(gate: Gate) -> Sequence[int]:
    """Check the month before ``gate.as_of`` against a baseline of all years before that month's year."""
    prev_month_end = gate.as_of.replace(day=1) - timedelta(1)
    drift_df = drift.detect_distribution_drift(
        gate.lake.silver(OBSERVATION), date(prev_month_end.year, 1, 1)
    )
    prev_month_df = drift_df.where(col("year_month") == f"{prev_month_end:%Y-%m}")
    return prev_month_df.agg(count("*"), count_if("drifted")).first()


# Each check returns (total_rows, failing_rows).
_CROSS_TABLE_CHECKS = {
    "orphan_records": _check_orphan_records,
    "vital_range_violations": _check_vital_ranges,
    "patient_freshness": _check_patient_freshness,
    "row_count_drift": _check_load_size_drift,
    "value_distribution_drift": _check_distribution_drift,
}
OPTIONAL_CHECKS = (ENCOUNTER.table, *_CROSS_TABLE_CHECKS)


def check_and_publish(gate: Gate) -> tuple[DataFrame, list[str]]:
    """Run all checks and store the results; build gold only if every blocking check passes.

    Returns the stored results and the names of the blocking suites and checks that failed.
    """
    lake = gate.lake
    results = dict(
        zip(gate.available, run_concurrently(lake.spark, gate.verdict, gate.available))
    )
    blocking_failures = [name for name in gate.blocking if not results[name].passed]
    result_rows = [
        (
            r.suite,
            check,
            failing_rows,
            r.total_rows,
            not failing_rows,
            name in gate.blocking,
            not blocking_failures,
        )
        for name, r in results.items()
        for check, failing_rows in r.failures.items()
    ]
    results_table = lake.table("quality", "results")
    results_table.replace(
        create_small_dataframe(lake.spark, result_rows, _RESULT_SCHEMA).coalesce(1)
    )
    if not blocking_failures:
        run_concurrently(
            lake.spark, lambda mart: lake.build_mart(mart, gate.as_of), MARTS
        )
    return results_table.read(), blocking_failures
