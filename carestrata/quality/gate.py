"""The silver-to-gold quality gate, and quarantining of invalid rows so that a run can pass it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from carestrata.privacy.encryption import decrypt_silver_patients
from carestrata.quality.checks import Suite, SuiteResult
from carestrata.quality.suites import build_suite
from carestrata.session import run_concurrently, create_small_dataframe
from carestrata.sources.keyed import read_table
from carestrata.sources.schemas import OBSERVATION, PATIENT, Resource

GATED_RESOURCES = (PATIENT, OBSERVATION)


class QualityGateError(RuntimeError):
    """Raised when silver fails a quality suite, blocking downstream builds."""

    def __init__(self, suites: Sequence[str]):
        super().__init__(f"quality gate failed for {', '.join(suites)}")


def run(
    spark: SparkSession, silver_path: str, as_of: date, key: bytes | None = None
) -> list[SuiteResult]:
    """Run every gated suite to completion and log its result, even if other suites find failures."""

    def run_suite(resource: Resource) -> SuiteResult:
        df = decrypt_silver_patients(
            read_table(spark, f"{silver_path}/{resource.table}"), key
        )
        result = build_suite(resource, as_of).check(df)
        result.report()
        return result

    return run_concurrently(spark, run_suite, GATED_RESOURCES)


def enforce_gate(results: Sequence[SuiteResult]) -> None:
    """Raise ``QualityGateError`` if any suite failed."""
    if failed_suites := [result.suite for result in results if not result.passed]:
        raise QualityGateError(failed_suites)


def summarise_results(spark: SparkSession, results: Sequence[SuiteResult]) -> DataFrame:
    """Return one summary row per suite, plus an ``all`` row with the totals."""
    metrics = {
        r.suite: (r.total_rows, r.failing_rows, len(r.failures), len(r.failed_checks))
        for r in results
    }
    metrics["all"] = tuple(map(sum, zip(*metrics.values())))
    summary_df = create_small_dataframe(
        spark,
        [(suite, *counts) for suite, counts in metrics.items()],
        "suite string, total_rows bigint, failing_rows bigint, checks_run int, checks_failed int",
    )
    return summary_df.withColumn("passed", col("checks_failed") == 0)


def split_failing(df: DataFrame, suite: Suite) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass all rules, and the invalid rows with their ``failed_checks``."""
    failed_checks = suite.broken_rules()
    invalid_df = df.where(size(failed_checks) > 0).withColumn(
        "failed_checks", failed_checks
    )
    return df.where(size(failed_checks) == 0), invalid_df
