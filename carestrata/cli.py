"""The command line: ``python -m carestrata <command>``, or the same through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from carestrata.bronze import append, compaction, evolution, ingest
from carestrata.catalog import get_queries
from carestrata.gold import layer as gold_layer
from carestrata.gold.refresh import IncrementalSummary
from carestrata.lake import Lake
from carestrata.operators.joins import union_all
from carestrata.plans.end_to_end import LAYERS, LakeRun
from carestrata.plans.incremental import DailyRun
from carestrata.plans.patient_tables import build as build_patient_tables
from carestrata.plans.rollback import roll_back
from carestrata.plans.run_log import RunLog
from carestrata.privacy import encryption, erasure, raw_lines, secrets
from carestrata.quality import gate, production
from carestrata.session import build_session, configure
from carestrata.settings import PREVIOUS_ENCRYPTION_KEY, STORED_SILVER
from carestrata.silver import layer as silver_layer
from carestrata.silver import upserts
from carestrata.silver.flatten import to_silver, versions
from carestrata.sources.keyed import KeyedTable, read_table
from carestrata.sources.ndjson import (
    to_archive,
    read_lines,
    stream_lines,
    unpack_archive,
)
from carestrata.sources.schemas import (
    RESOURCES_BY_TABLE,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    Resource,
)
from carestrata.sources.tables import Table
from carestrata.streaming import alerts, marts, monitors
from carestrata.streaming import ingest as stream_ingest
from carestrata.streaming.runner import stream_landed

log = logging.getLogger(__name__)


class StreamJob(NamedTuple):
    """A streaming job and the landed tables that it reads; none means NDJSON files."""

    job: Callable[..., Table | KeyedTable]
    inputs: Sequence[Resource] = ()
    needs_ranges: bool = False
    needs_key: bool = False


STREAMS = {
    "bronze": StreamJob(stream_ingest.land_lines),
    "protected-bronze": StreamJob(stream_ingest.land_lines, needs_key=True),
    "patients": StreamJob(stream_ingest.upsert_patients, [PATIENT]),
    "observations": StreamJob(stream_ingest.upsert_valid_observations, [OBSERVATION]),
    "encounter-summary": StreamJob(marts.summarise_encounters, [ENCOUNTER]),
    "daily-vitals": StreamJob(marts.summarise_daily_vitals, [OBSERVATION]),
    "vital-alerts": StreamJob(alerts.alert_on_vitals, [OBSERVATION], needs_ranges=True),
    "readmission-alerts": StreamJob(alerts.alert_on_readmissions, [ENCOUNTER]),
    "load-quality": StreamJob(monitors.monitor_loads, [OBSERVATION], needs_ranges=True),
    "unregistered-patients": StreamJob(
        monitors.track_unregistered, [OBSERVATION, PATIENT]
    ),
}


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=40)


def _read_all_lines(spark: SparkSession, source: str) -> DataFrame:
    return union_all(read_lines(spark, source, resource) for resource in RESOURCES)


def _key(spark: SparkSession) -> bytes:
    return secrets.key_for_job(spark, trial=False)


def _get_optional_key(spark: SparkSession, args: argparse.Namespace) -> bytes | None:
    return _key(spark) if args.protect else None


def _lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, _get_optional_key(spark, args))


def _build_quality_gate(
    spark: SparkSession, args: argparse.Namespace
) -> production.Gate:
    ranges = read_table(spark, args.ranges) if args.ranges else None
    return production.Gate(_lake(spark, args), args.as_of, args.checks, ranges)


def _raise_on_failed_tables(run_log: RunLog) -> None:
    if run_log.failed_tables:
        raise gate.QualityGateError(sorted(run_log.failed_tables))


def _exit_on_stale_folders(folders: Sequence[str]) -> None:
    if folders:
        raise SystemExit(
            "\n".join(["To finish, remove these folders of earlier runs:", *folders])
        )


def _rate_limit_options(args: argparse.Namespace) -> dict[str, str]:
    return {"maxBytesPerTrigger": args.increment_bytes} if args.increment_bytes else {}


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take NDJSON files through bronze, silver, the quality gate and gold."""
    job = LakeRun(args.source, _build_quality_gate(spark, args), args.quarantine)
    run_log = job.run(args.run_id, args.stop_after)
    _show(run_log.read().orderBy("start_time"))
    _raise_on_failed_tables(run_log)


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take only the NDJSON files that are new through bronze, silver, the gate and gold."""
    _raise_on_failed_tables(
        DailyRun(args.source, _build_quality_gate(spark, args)).update(
            **_rate_limit_options(args)
        )
    )


def bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land NDJSON files in the three bronze tables."""
    _show(ingest.run(spark, args.source, args.bronze, _get_optional_key(spark, args)))


def silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the three silver tables from bronze."""
    _show(
        silver_layer.run(
            spark, args.bronze, args.silver, _get_optional_key(spark, args)
        )
    )


def quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check stored silver, and fail unless every suite passes."""
    verdicts = gate.run(spark, args.silver, args.as_of, _get_optional_key(spark, args))
    _show(gate.summarise_results(spark, verdicts))
    gate.enforce_gate(verdicts)


def gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the encounter and demographics marts from silver."""
    _show(
        gold_layer.run(
            spark, args.silver, args.gold, args.as_of, _get_optional_key(spark, args)
        )
    )


def production_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run every production check on a lake, and build gold unless a blocking one fails."""
    results, failed = production.check_and_publish(_build_quality_gate(spark, args))
    _show(results)
    if failed:
        raise gate.QualityGateError(failed)


def patient_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build history, a snapshot, child tables, identity clusters and orphans from a lake."""
    build_patient_tables(_lake(spark, args), args.snapshot_at, args.output)


def rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Back the load of one day out of a lake's silver and gold."""
    _show(roll_back(_lake(spark, args), args.day, args.as_of))


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the patients in a table of requests from every layer of a lake."""
    requests = read_table(spark, args.requests)
    account, left = erasure.erase(_lake(spark, args), requests, args.as_of, args.run_id)
    _show(account)
    _exit_on_stale_folders(left)


def rotate_key(spark: SparkSession, args: argparse.Namespace) -> None:
    """Re-encrypt a table of encrypted landed patients from the previous key to the current one."""
    keys = secrets.key_for_job(spark, False, PREVIOUS_ENCRYPTION_KEY), _key(spark)
    _exit_on_stale_folders(
        encryption.rotate_key(Table(spark, args.table), *keys, args.key_version)
    )


def append_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a delivery's unseen lines to an append-only table."""
    append.insert_new_lines(
        Table(spark, args.table), _read_all_lines(spark, args.source)
    )


def append_typed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a delivery to a typed bronze table, which gains a column for every new field."""
    resource = RESOURCES_BY_TABLE[args.kind]
    table = Table(spark, args.table)
    table.create(resource.landed_schema)
    evolution.append_delivery(
        table, args.batch_id, read_lines(spark, args.source, resource)
    )


def protect_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store all lines of a source with the identifiers inside them encrypted."""
    protected = raw_lines.protect_lines(
        _read_all_lines(spark, args.source), _key(spark)
    )
    Table(spark, args.table).replace(protected)


def restore_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write protected lines out as they were delivered, to a new source folder for replay."""
    lines = raw_lines.restore_lines(read_table(spark, args.table), _key(spark))
    unpack_archive(to_archive(lines), args.output)


def merge_patients(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery's patients into a stored patient table."""
    delivered = ingest.parse_lines(read_lines(spark, args.source, PATIENT), PATIENT)
    merged = upserts.merge_patients(
        KeyedTable(spark, args.table), to_silver(delivered, PATIENT)
    )
    _show(merged.groupBy("action").count())


def merge_observations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery's observations into a month-partitioned table."""
    delivered = ingest.parse_lines(
        read_lines(spark, args.source, OBSERVATION), OBSERVATION
    )
    table = Table(spark, args.table, "year_month")
    upserts.merge_observations(table, to_silver(delivered, OBSERVATION))


def refresh_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply newly landed encounters to the encounter mart, replacing only affected months."""
    increment = versions(read_table(spark, args.increment), ENCOUNTER)
    IncrementalSummary(spark, args.store).apply(increment)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold a table's changes in, and rewrite its partitions that have too many small files."""
    KeyedTable(spark, args.table).fold()
    rewritten = compaction.compact(Table(spark, args.table), args.target_bytes)
    log.info("compacted %d partitions", len(rewritten))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Let a streaming job take in what has arrived since it last ran."""
    job, resources, needs_ranges, needs_key = STREAMS[args.job]
    limit = _rate_limit_options(args)
    inputs = [
        stream_landed(spark, f"{args.inbox}/{r.table}", r, **limit) for r in resources
    ]
    inputs = inputs or [stream_lines(spark, args.inbox, **limit)]
    if needs_ranges:
        if not args.ranges:
            raise SystemExit(f"{args.job} needs --ranges")
        inputs.append(read_table(spark, args.ranges))
    options = {"key": _key(spark)} if needs_key else {}
    log.info("%s is up to date", job(*inputs, args.store, **options).path)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named job on a data folder, and show or store its result."""
    job = get_queries()[args.name]
    options = dict(args.dates)
    if args.output and "trial" in inspect.signature(job).parameters:
        options["trial"] = False
    if args.silver:
        spark = configure(spark.newSession())
        spark.conf.set(STORED_SILVER, args.silver)
    rows = job(spark, args.data, **options)
    if args.output:
        Table(spark, args.output).replace(rows)
    else:
        _show(rows)


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a table."""
    _show(read_table(spark, args.table))


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a table's current rows to a new folder of plain Parquet, for tools other than Spark."""
    table = KeyedTable(spark, args.table)
    table.read().write.parquet(args.output, partitionBy=table.base.partition_by)


def _named_date(text: str) -> tuple[str, date]:
    name, _, value = text.partition("=")
    return name, date.fromisoformat(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carestrata")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *folders: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(action=action)
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, metavar="PATH")
        return added

    whole = command(run, "source", "lake")
    whole.add_argument(
        "--quarantine", action="store_true", help="set failing rows aside"
    )
    whole.add_argument(
        "--run-id", help="name the run; the name of a stopped run resumes it"
    )
    whole.add_argument("--stop-after", choices=LAYERS, default=LAYERS[-1])
    daily = command(update, "source", "lake")
    gated = whole, daily, command(production_gate, "lake")
    for added in gated:
        blocking = {
            "action": "append",
            "default": [],
            "choices": production.OPTIONAL_CHECKS,
        }
        added.add_argument(
            "--check", dest="checks", help="let this check block gold", **blocking
        )
        added.add_argument(
            "--ranges", metavar="PATH", help="the table of physiological limits"
        )

    histories = command(patient_tables, "lake")
    histories.add_argument("--snapshot-at", type=datetime.fromisoformat, required=True)
    histories.add_argument("--output", metavar="PATH", help="a folder outside the lake")
    undoing = command(rollback, "lake")
    undoing.add_argument("--day", type=date.fromisoformat, required=True)
    erasing = command(erase, "lake", "requests")
    erasing.add_argument(
        "--run-id", help="name the erasure; that of a stopped one finishes it"
    )
    command(rotate_key, "table").add_argument("--key-version", type=int, required=True)

    dated = (
        *gated,
        undoing,
        erasing,
        command(quality, "silver"),
        command(gold, "silver", "gold"),
    )
    for added in dated:
        added.add_argument(
            "--as-of", type=date.fromisoformat, default=datetime.now(UTC).date()
        )
    early_layers = command(bronze, "source", "bronze"), command(
        silver, "bronze", "silver"
    )
    for added in (*early_layers, *dated, histories):
        added.add_argument(
            "--protect", action="store_true", help="identifiers are encrypted"
        )

    for action in (append_lines, protect_lines, merge_patients, merge_observations):
        command(action, "source", "table")
    typed = command(append_typed, "source", "table")
    typed.add_argument("kind", choices=RESOURCES_BY_TABLE)
    typed.add_argument(
        "--batch-id", type=int, required=True, help="the number of the delivery"
    )
    command(refresh_summary, "increment", "store")
    command(compact, "table").add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )
    for action in (restore_lines, export):
        command(action, "table", "output")
    command(show, "table")

    streaming = command(stream, "inbox", "store")
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--ranges", metavar="PATH", help="the table of physiological limits"
    )
    for incremental in (daily, streaming):
        incremental.add_argument(
            "--increment-bytes", help="the most input to take in at a time"
        )

    named = command(query, "data")
    jobs = get_queries()
    named.add_argument("name", choices=jobs, metavar="name")
    named.add_argument("--output", metavar="PATH", help="store the result as a table")
    named.add_argument(
        "--silver", metavar="PATH", help="read this silver instead of deriving it"
    )
    named.add_argument(
        "--set",
        dest="dates",
        metavar="NAME=DATE",
        type=_named_date,
        action="append",
        default=[],
    )
    named.epilog = "\n".join(f"{name}\n    {job.__doc__}" for name, job in jobs.items())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status, which is 1 after a failed quality gate."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except gate.QualityGateError as error:
        log.error("%s", error)
        return 1
    except secrets.MissingSecret as error:
        raise SystemExit(str(error)) from None
    return 0
