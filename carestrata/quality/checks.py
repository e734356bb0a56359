"""Data quality checks as Spark aggregates, so a suite needs only one scan and one shuffle by key."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    getbit,
    lit,
    struct,
    when,
)

from carestrata.operators.versions import latest_value

log = logging.getLogger(__name__)


def is_null(column: str) -> Column:
    return col(column).isNull()


def is_not_in(column: str, allowed: Sequence[str]) -> Column:
    """Return whether a value has no exact match in ``allowed``. Null input returns null."""
    return ~col(column).isin(*allowed)


@dataclass(frozen=True)
class SuiteResult:
    """The result of a suite: total rows, rows that fail any check, and failure counts per check."""

    suite: str
    total_rows: int
    failing_rows: int
    failures: Mapping[str, int]

    @property
    def failed_checks(self) -> list[str]:
        return [name for name, count in self.failures.items() if count]

    @property
    def passed(self) -> bool:
        return not self.failed_checks

    def report(self, stage: str = "silver") -> None:
        for name in self.failed_checks:
            log.warning(
                "%s %s: %d rows fail %s", stage, self.suite, self.failures[name], name
            )
        outcome = "passed" if self.passed else "failed"
        log.info(
            "%s %s: suite %s on %d rows", stage, self.suite, outcome, self.total_rows
        )


@dataclass(frozen=True)
class Suite:
    """The checks for one table: uniqueness of ``key``, plus row-level rules.

    Each rule is a condition that is true for a failing row; false and null both pass.
    """

    name: str
    key: str
    rules: Mapping[str, Column]

    def requiring_key(self) -> "Suite":
        """Return a copy with a not-null rule on the key, for rows that haven't been deduplicated."""
        return replace(
            self, rules={f"{self.key}_not_null": is_null(self.key), **self.rules}
        )

    def broken_rules(self) -> Column:
        """Return an array column with the names of the rules that each row violates."""
        names = (when(condition, name) for name, condition in self.rules.items())
        return array_compact(array(*names))

    def check(self, df: DataFrame) -> SuiteResult:
        """Run all checks. For each key, including null, all rows but one fail the uniqueness check."""
        per_key = self._flagged(df).groupBy(self.key).agg(*self._counts())
        return self._verdict(per_key.agg(self._totals()).first()[0])

    def check_versions(
        self, df: DataFrame, order_by: Sequence[str]
    ) -> tuple[SuiteResult, SuiteResult]:
        """Check all versions, and the latest version of each non-null key, in a single pass.

        Deduplication makes key checks pass by construction, so only the first result reflects
        errors in the source data, and only the second reflects what downstream consumers see.
        """
        latest_flags = latest_value("_flags", order_by, among=col(self.key).isNotNull())
        per_key = self._flagged(df).groupBy(self.key)
        per_key = per_key.agg(*self._counts(), latest_flags.alias("_flags"))
        latest_totals = struct(
            F.count("_flags").alias("total_rows"),
            count_if(col("_flags") != 0).alias("failing_rows"),
            lit(0).alias(self._unique_check),
            *self._rule_counts(),
        )
        all_counts, latest_counts = per_key.agg(self._totals(), latest_totals).first()
        return self._verdict(all_counts), self._verdict(latest_counts)

    @property
    def _unique_check(self) -> str:
        return f"{self.key}_unique"

    def _flagged(self, df: DataFrame) -> DataFrame:
        """Add ``_flags``, a bitmask with one bit set for each rule that a row violates."""
        indexed_rules = enumerate(self.rules.values())
        bits = (
            when(condition, 1 << bit).otherwise(0) for bit, condition in indexed_rules
        )
        return df.withColumn("_flags", sum(bits, lit(0).cast("bigint")))

    def _rule_counts(self) -> list[Column]:
        return [
            count_if(getbit("_flags", lit(bit)) == 1).alias(name)
            for bit, name in enumerate(self.rules)
        ]

    def _counts(self) -> list[Column]:
        has_valid_row = (F.min("_flags") == 0).cast("int").alias("_good")
        return [F.count("*").alias("_rows"), has_valid_row, *self._rule_counts()]

    def _totals(self) -> Column:
        return struct(
            F.sum("_rows").alias("total_rows"),
            F.sum(col("_rows") - col("_good")).alias("failing_rows"),
            F.sum(col("_rows") - 1).alias(self._unique_check),
            *(F.sum(name).alias(name) for name in self.rules),
        )

    def _verdict(self, totals: Row) -> SuiteResult:
        counts = {name: count or 0 for name, count in totals.asDict().items()}
        return SuiteResult(
            self.name, counts.pop("total_rows"), counts.pop("failing_rows"), counts
        )
