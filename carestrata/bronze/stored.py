"""Bronze table readers: decrypt rows, exclude withdrawn loads and convert to the landed schema."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, unix_date

from carestrata.bronze.ingest import decrypt_bronze
from carestrata.functions.times import utc_date
from carestrata.silver.flatten import INGESTION_ORDER, content_key, get_version_order
from carestrata.sources.files import Folder
from carestrata.sources.keyed import read_table
from carestrata.sources.schemas import Resource

_WITHDRAWN_LOADS_TABLE = "withdrawn_loads"


def load_date(df: DataFrame) -> Column:
    """Return the UTC ingestion or delivery date. All rows with the same date form one load."""
    return utc_date(get_version_order(df)[0])


def withdrawn_loads(spark: SparkSession, bronze_dir: str) -> set[date]:
    return set(
        map(date.fromisoformat, Folder(spark, bronze_dir).names(_WITHDRAWN_LOADS_TABLE))
    )


def withdraw_load(spark: SparkSession, bronze_dir: str, day: date) -> None:
    """Soft-delete a load by writing a marker file next to the bronze tables. Its rows are kept."""
    if day not in withdrawn_loads(spark, bronze_dir):
        Folder(spark, bronze_dir).publish_text(
            f"{_WITHDRAWN_LOADS_TABLE}/{day}", datetime.now(UTC).isoformat()
        )


def exclude_loads(df: DataFrame, load_dates: Collection[date]) -> DataFrame:
    return df.where(~load_date(df).isin(*load_dates)) if load_dates else df


def read_bronze(
    spark: SparkSession, bronze_dir: str, resource: Resource, key: bytes | None = None
) -> DataFrame:
    """Read a bronze table without its withdrawn loads, or a landed table from a data directory."""
    landed_name = f"landed_{resource.table}.parquet"
    if Folder(spark, bronze_dir).exists(landed_name):
        return spark.read.parquet(f"{bronze_dir}/{landed_name}")
    df = decrypt_bronze(
        read_table(spark, f"{bronze_dir}/{resource.table}"), resource, key
    )
    return exclude_loads(df, withdrawn_loads(spark, bronze_dir))


def to_landed_schema(bronze_df: DataFrame, resource: Resource) -> DataFrame:
    """Convert well-formed bronze rows to the landed schema so that every job can read them.

    For delivered lines, the delivery time becomes the ingest timestamp. The source file and
    content hash replace the loader's row number and give the same version ordering.
    """
    if get_version_order(bronze_df) != INGESTION_ORDER:
        audit_columns = {
            "_row_id": concat_ws("\0", "_source_file", content_key("_raw")),
            "_ingest_timestamp": col("_delivered_at"),
            "_batch_id": coalesce("_batch_id", unix_date(load_date(bronze_df))),
        }
        bronze_df = bronze_df.where("NOT _malformed").withColumns(audit_columns)
    return bronze_df.select(resource.landed_schema.names)
