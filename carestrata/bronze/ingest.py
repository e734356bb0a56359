"""Bronze ingestion: load NDJSON lines, preserving their nested structure and lineage.

No lines are cleaned or rejected. The raw line is stored alongside the typed fields, so fields
that are not yet in the schema can be recovered later.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp

from carestrata.functions.documents import with_document
from carestrata.operators.joins import union_all
from carestrata.privacy.raw_lines import protect_lines, restore_lines
from carestrata.privacy.secrets import MissingSecret
from carestrata.session import run_concurrently
from carestrata.settings import ENCRYPTION_KEY
from carestrata.sources.ndjson import read_lines
from carestrata.sources.schemas import RESOURCES, Resource
from carestrata.sources.tables import Table, quoted

DELIVERY_COLUMNS = ("_batch_id", "_delivered_at")


def _with_ingest_timestamp(lines: DataFrame) -> DataFrame:
    if "_ingest_timestamp" in lines.columns:
        return lines
    return lines.withColumn("_ingest_timestamp", current_timestamp())


def parse_lines(lines: DataFrame, resource: Resource) -> DataFrame:
    """Parse raw lines into bronze rows. Anything but a single JSON object is ``_malformed``."""
    document = col("_document")
    audit_columns = [
        "_ingest_timestamp",
        "_source_file",
        "_resource_type",
        *DELIVERY_COLUMNS,
    ]
    return with_document(
        _with_ingest_timestamp(lines), col("_raw"), resource.schema
    ).select(
        *(document[name].alias(name) for name in resource.schema.names),
        "_raw",
        document.isNull().alias("_malformed"),
        *audit_columns,
        *(
            quoted(name)
            for name in lines.columns
            if name not in ("_raw", *audit_columns)
        ),
    )


def to_bronze(
    lines: DataFrame, resource: Resource, key: bytes | None = None
) -> DataFrame:
    """Build bronze rows. With a ``key``, keep only the protected line and its lineage columns."""
    return (
        protect_lines(_with_ingest_timestamp(lines), key)
        if key
        else parse_lines(lines, resource)
    )


def decrypt_bronze(
    bronze_df: DataFrame, resource: Resource, key: bytes | None
) -> DataFrame:
    """Decrypt and parse protected bronze rows. Unencrypted input is returned unchanged."""
    if "_protected_values" not in bronze_df.columns:
        return bronze_df
    if key is None:
        raise MissingSecret(ENCRYPTION_KEY)
    return parse_lines(restore_lines(bronze_df, key), resource)


def ingest(
    source: str, resource: Resource, target: Table, key: bytes | None = None
) -> int:
    """Overwrite a bronze table from the source files of one resource type, reading them once."""
    return target.replace(
        to_bronze(read_lines(target.spark, source, resource), resource, key)
    )


def summarise_lineage(bronze_df: DataFrame) -> DataFrame:
    """Count total and malformed rows per source file."""
    per_file = bronze_df.groupBy(
        col("_resource_type").alias("resource_type"),
        col("_source_file").alias("source_file"),
    )
    return per_file.agg(
        count("*").alias("rows_written"), count_if("_malformed").alias("malformed_rows")
    )


def run(
    spark: SparkSession, source: str, bronze_dir: str, key: bytes | None = None
) -> DataFrame:
    """Ingest all resource types and return a lineage summary of the rows written.

    Fails before writing anything if the files of any resource type are missing.
    """
    lines = {resource: read_lines(spark, source, resource) for resource in RESOURCES}

    def ingest_resource(resource: Resource) -> DataFrame:
        table = Table(spark, f"{bronze_dir}/{resource.table}")
        table.replace(to_bronze(lines[resource], resource, key))
        return table.read().select("_resource_type", "_source_file", "_malformed")

    return summarise_lineage(
        union_all(run_concurrently(spark, ingest_resource, RESOURCES))
    )
