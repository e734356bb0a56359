"""Read NDJSON deliveries as raw lines with provenance columns.

A file's resource type is the first one that appears in its path below the source folder, as in
``b105-Patient-000.ndjson``, ``2025-01-06/patients.ndjson.gz`` or ``Patient/part-7``. Hive-style
``key=value`` partition folders in that path supply additional metadata:

``resource_type=Patient``    the resource type, overriding the one inferred from the path
``batch_id=105``             the delivery's batch number
``delivered_at=<micros>``    the delivery time; defaults to the file's modification time
``source_file=<name>``       the files below are the parts of one large file of that name
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    initcap,
    lit,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    timestamp_micros,
    try_url_decode,
    unix_micros,
    when,
)

from carestrata.functions.documents import has_content
from carestrata.session import create_small_dataframe
from carestrata.sources.files import ALL_FILES_OPTIONS, Folder
from carestrata.sources.schemas import RESOURCES, Resource
from carestrata.sources.tables import NULL_PARTITION

_RESOURCE_TYPE_PATTERN = (
    f"(?i:(?<![a-z])({'|'.join(resource.label for resource in RESOURCES)}))"
)
_BYTE_ORDER_MARK = "\ufeff"

_ARCHIVE_COLUMNS = {
    "line": "_raw",
    "source_file": "_source_file",
    "resource_type": "_resource_type",
    "batch_id": "_batch_id",
    "delivered_at": "_delivered_at",
}


def _url_decode(text: Column) -> Column:
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(decoded, text)


def _partition_value(key: str) -> Column:
    """Extract the value of the innermost ``key=value`` folder in a row's file path, if any."""
    path = col("_metadata.file_path")
    prefix = f"/{key}="
    value = substring_index(substring_index(path, prefix, -1), "/", 1)
    return when(path.contains(prefix), value)


def _decoded_partition_value(key: str) -> Column:
    """Like ``_partition_value``, but decode both the URI and the partition name escaping."""
    value = replace(_partition_value(key), lit(NULL_PARTITION), lit(""))
    return when(value.contains("%"), _url_decode(_url_decode(value))).otherwise(value)


def _label_from_path(source: Folder) -> Column:
    """Infer the resource type from a row's file path; null if the path contains none."""
    root_pattern = f"^[^/]*+(?://[^/]*+)?(?:/[^/]++){{{source.depth}}}"
    label = regexp_extract(
        "_metadata.file_path", f"{root_pattern}.*?{_RESOURCE_TYPE_PATTERN}", 1
    )
    return coalesce(
        _decoded_partition_value("resource_type"), nullif(initcap(label), lit(""))
    )


def _with_provenance(raw_df: DataFrame, label: Column) -> DataFrame:
    file_name = _url_decode(col("_metadata.file_name"))
    delivered_at = timestamp_micros(_partition_value("delivered_at").try_cast("bigint"))
    return raw_df.where(has_content(col("value"))).select(
        col("value").alias("_raw"),
        coalesce(_decoded_partition_value("source_file"), file_name).alias(
            "_source_file"
        ),
        label.alias("_resource_type"),
        _partition_value("batch_id").try_cast("bigint").alias("_batch_id"),
        coalesce(delivered_at, "_metadata.file_modification_time").alias(
            "_delivered_at"
        ),
    )


def read_lines(spark: SparkSession, source: str, resource: Resource) -> DataFrame:
    """Read the non-blank lines of one resource type. Raise if no source path matches that type.

    Spark lists the source and prunes the files of other types by path.
    """
    folder = Folder(spark, source)
    raw_df = spark.read.text(source, recursiveFileLookup=True)
    type_filter = _label_from_path(folder) == resource.label
    if (
        not folder.exists(f"resource_type={resource.label}")
        and raw_df.where(type_filter).isEmpty()
    ):
        # An empty file is a valid delivery but yields no rows, so check the file listing.
        file_metadata = [({"file_path": path},) for path in raw_df.inputFiles()]
        files_df = create_small_dataframe(
            spark, file_metadata, "_metadata struct<file_path:string>"
        )
        if files_df.where(type_filter).isEmpty():
            raise FileNotFoundError(f"no {resource.label} files in {source}")
    return _with_provenance(raw_df.where(type_filter), lit(resource.label))


def stream_lines(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Stream the non-blank lines of all source files, reading each file once as it arrives."""
    raw_df = spark.readStream.options(**ALL_FILES_OPTIONS | options).text(source)
    return _with_provenance(raw_df, _label_from_path(Folder(spark, source)))


def read_archived_lines(
    archive: DataFrame, resource: Resource | None = None
) -> DataFrame:
    """Return non-blank archived lines in the ``read_lines`` schema, optionally for one resource."""
    if resource:
        archive = archive.where(col("resource_type") == resource.label)
    columns = (col(name).alias(alias) for name, alias in _ARCHIVE_COLUMNS.items())
    return archive.where(has_content(col("line"))).select(*columns)


def to_archive(lines: DataFrame) -> DataFrame:
    """Select and rename the line columns to match the archive table schema."""
    return lines.select(*_ARCHIVE_COLUMNS.values()).toDF(*_ARCHIVE_COLUMNS)


def unpack_archive(archive: DataFrame, target: str, *outer_columns: str) -> str:
    """Write archived lines to a new folder as partitioned NDJSON files and return its path.

    Each task writes its own part file, so there is no shuffle and a file of any size is written
    in parallel. ``outer_columns`` are leading partition columns that split the output into sources.
    """
    line = col("line")
    # Readers strip a byte order mark at the start of a file; prepend a blank line to preserve it.
    escaped = when(
        line.startswith(_BYTE_ORDER_MARK), concat(lit("\n"), line)
    ).otherwise(line)
    partition_by = [
        *outer_columns,
        "resource_type",
        "batch_id",
        "delivered_at",
        "source_file",
    ]
    df = archive.withColumn("delivered_at", unix_micros("delivered_at"))
    df.select(*partition_by, escaped.alias("line")).write.partitionBy(
        *partition_by
    ).text(target)
    for resource in RESOURCES:
        Folder(archive.sparkSession, target).create(f"resource_type={resource.label}")
    return target
