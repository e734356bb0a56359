"""Quarantine for invalid source lines, with a rejection reason to report to the sender."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from carestrata.functions.documents import has_content, with_document
from carestrata.functions.text import present
from carestrata.operators.columns import repartition_small_input
from carestrata.sources.schemas import TEXT
from carestrata.sources.tables import Table

log = logging.getLogger(__name__)

_HEADER_SCHEMA = StructType().add("resourceType", TEXT).add("id", TEXT)


def get_rejected_lines(archive: DataFrame) -> DataFrame:
    """Return archived lines that are malformed, have the wrong resource type or lack an ID."""
    document, line = col("_document"), col("line")
    reason = (
        when(document.isNull(), "malformed")
        .when(~document["resourceType"].eqNullSafe(col("resource_type")), "wrong_type")
        .when(present(document["id"]).isNull(), "missing_id")
    )
    classified = with_document(
        repartition_small_input(archive.where(has_content(line))), line, _HEADER_SCHEMA
    ).select(
        "line_id",
        "batch_id",
        "source_file",
        "resource_type",
        reason.alias("reason"),
        line.alias("raw"),
    )
    return classified.where(col("reason").isNotNull())


def quarantine(archive: DataFrame, target: Table) -> dict[str, int]:
    """Overwrite ``target`` with the rejected lines and return their counts by reason."""
    target.replace(get_rejected_lines(archive))
    counts = dict(target.read().groupBy("reason").count().collect())
    log.info("quarantined lines by reason: %s", counts)
    return counts
