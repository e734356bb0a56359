"""Replay static tables as streams, to backfill a streaming job or to test a change.

The rows are staged once, split into batches called waves. The waves are then published one at a
time to an inbox, the directory that the stream reads from.
"""

from collections.abc import Iterator, Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from carestrata.operators.joins import union_all
from carestrata.session import run_concurrently
from carestrata.sources.files import Folder
from carestrata.sources.ndjson import unpack_archive
from carestrata.sources.workspace import new_work_path

NUM_WAVES = 3


def _build_time_range_filters(
    df: DataFrame, column: str, num_waves: int
) -> list[Column]:
    """Split a timestamp column into equal time ranges and return a filter for each range."""
    micros = unix_micros(column)
    min_ts, max_ts = (ts or 0 for ts in df.agg(F.min(micros), F.max(micros)).first())
    ends = [
        min_ts + (max_ts - min_ts) * (wave + 1) // num_waves
        for wave in range(num_waves)
    ]
    starts = [min_ts, *(end + 1 for end in ends[:-1])]
    return [
        col(column).between(timestamp_micros(lit(start)), timestamp_micros(lit(end)))
        for start, end in zip(starts, ends, strict=True)
    ]


def _assign_wave_by_time(df: DataFrame, column: str, num_waves: int) -> Column:
    """Return each row's wave number by bucketing a timestamp column into equal time ranges."""
    range_filters = _build_time_range_filters(df, column, num_waves)
    return coalesce(
        *(when(in_range, wave) for wave, in_range in enumerate(range_filters))
    )


class Replay:
    """Publishes staged data to one inbox directory per table, one wave per iteration."""

    def __init__(self, spark: SparkSession, num_waves: int):
        self._path = new_work_path(spark, "replay")
        self._folder = Folder(spark, self._path)
        self._waves = num_waves

    @classmethod
    def of_landed(
        cls, tables: Mapping[str, DataFrame], num_waves: int = NUM_WAVES
    ) -> "Replay":
        """Stage landed tables in ingestion order, with each wave covering an equal time range.

        Each wave is written separately so that rows need no buffering. A single write partitioned
        by wave would make every task sort all of its rows in memory.
        """
        timestamps = union_all(df.select("_ingest_timestamp") for df in tables.values())
        range_filters = _build_time_range_filters(
            timestamps, "_ingest_timestamp", num_waves
        )
        replay = cls(timestamps.sparkSession, num_waves)

        def write_wave(table_and_wave: tuple[str, int]) -> None:
            name, wave = table_and_wave
            wave_df = tables[name].where(range_filters[wave])
            if not wave_df.isEmpty():
                wave_df.write.parquet(f"{replay._path}/pending/{name}/wave={wave}")

        run_concurrently(
            timestamps.sparkSession, write_wave, product(tables, range(num_waves))
        )
        return replay

    @classmethod
    def of_archive(
        cls,
        name: str,
        archive: DataFrame,
        num_waves: int = NUM_WAVES,
        in_order: bool = False,
    ) -> "Replay":
        """Stage archived deliveries as whole NDJSON files, in delivery order if ``in_order``."""
        replay = cls(archive.sparkSession, num_waves)
        wave = pmod(xxhash64("source_file"), num_waves)
        if in_order:
            wave = _assign_wave_by_time(archive, "delivered_at", num_waves)
        unpack_archive(
            archive.withColumn("wave", wave), f"{replay._path}/pending/{name}", "wave"
        )
        return replay

    def inbox(self, name: str) -> str:
        self._folder.create(f"inbox/{name}")
        return f"{self._path}/inbox/{name}"

    def __iter__(self) -> Iterator[int]:
        for wave in range(self._waves):
            for name in self._folder.names("pending"):
                staging_path = f"pending/{name}/wave={wave}"
                if self._folder.exists(staging_path):
                    self._folder.publish(staging_path, f"inbox/{name}/wave-{wave}")
            yield wave
