"""Schema evolution for typed bronze tables: new source fields become new columns."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    current_timestamp,
    desc,
    explode,
    from_json,
    inline,
    is_variant_null,
    json_object_keys,
    length,
    lit,
    map_entries,
    map_from_entries,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from carestrata.functions.documents import (
    is_object,
    numbers_as_text,
    parse_object,
    cast_numeric_fields,
    with_document,
)
from carestrata.operators.columns import prevent_filter_pushdown
from carestrata.sources.schemas import TEXT
from carestrata.sources.tables import Table, quoted

log = logging.getLogger(__name__)

# Source systems control the field names, so their number must be capped. The least frequent fields
# over the cap, and those with very long names, go into one overflow column as a JSON object.
MAX_FIELDS = 1_000
OTHER_FIELDS = "_other_fields"
_MAX_FIELD_NAME_LENGTH = 250


def _members(lines: DataFrame) -> DataFrame:
    members = parse_object(col("_raw")).try_cast("map<string,variant>")
    return lines.select(explode(members)).where(~is_variant_null("value"))


def _collect_field_name_variants(lines: DataFrame) -> tuple[dict[str, list[str]], bool]:
    """Return the case variants of non-null fields by lower-case name, and whether any overflow."""
    name = when(length("key").between(1, _MAX_FIELD_NAME_LENGTH), col("key")).alias(
        "name"
    )
    name_counts = _members(lines).groupBy(name).count().orderBy(desc("count"), "name")
    top_names = [name for name, _ in name_counts.take(MAX_FIELDS + 1)]
    name_variants = defaultdict(list)
    for name in sorted(filter(None, top_names[:MAX_FIELDS])):
        name_variants[name.lower()].append(name)
    name_variants.pop(OTHER_FIELDS, None)
    return name_variants, len(top_names) > sum(map(len, name_variants.values()))


def _texts() -> Column:
    return when(is_object(col("_raw")), from_json("_raw", "map<string,string>"))


def _other_fields(name_variants: Mapping[str, list[str]]) -> Column:
    mapped_names = [
        variant for variants in name_variants.values() for variant in variants
    ]
    overflow = F.filter(
        map_entries(_texts()), lambda entry: ~entry["key"].isin(mapped_names)
    )
    objects = transform(overflow, lambda entry: to_json(map_from_entries(array(entry))))
    members = array_join(
        transform(objects, lambda o: substring(o, 2, length(o) - 2)), ","
    )
    return when(size(overflow) > 0, concat(lit("{"), members, lit("}")))


def with_new_fields(lines: DataFrame, known_fields: Sequence[str]) -> DataFrame:
    """Add a string column for each top-level field that is not in ``known_fields``.

    Names with a leading underscore are reserved for the loader. Such fields, and those beyond
    ``MAX_FIELDS``, are only available in the raw line.
    """
    has_new_fields = (
        size(array_except(json_object_keys("_raw"), lit(list(known_fields)))) > 0
    )
    known_fields = {name.lower() for name in known_fields}
    name_variants, _ = _collect_field_name_variants(lines.where(has_new_fields))
    new_columns = [
        coalesce(*(col("_texts")[variant] for variant in name_variants[name])).alias(
            name
        )
        for name in sorted(name_variants)
        if name not in known_fields and not name.startswith("_")
    ]
    parsed = lines.withColumn(
        "_texts", prevent_filter_pushdown(when(has_new_fields, _texts()))
    )
    return parsed.select(*lines.columns, *new_columns) if new_columns else lines


def _audit_columns() -> dict[str, Column]:
    return {
        "_row_id": xxhash64("_batch_id", "_source_file", "_raw"),
        "_ingest_timestamp": current_timestamp(),
        "_source_file": col("_source_file"),
        "_resource_type": col("_resource_type"),
        "_batch_id": col("_batch_id"),
    }


def _parse_typed_rows(
    lines: DataFrame,
    fields: Sequence[StructField],
    name_variants: Mapping[str, list[str]],
) -> DataFrame:
    """Parse the lines that are JSON objects, coalescing the case variants of each field."""
    columns = _audit_columns()
    source_schema = StructType()
    indexed_schema = StructType()
    if OTHER_FIELDS in (field.name for field in fields):
        columns[OTHER_FIELDS] = _other_fields(name_variants)
    for field in [field for field in fields if field.name not in columns]:
        values = []
        for variant in name_variants.get(field.name.lower(), [field.name]):
            # Spark can't resolve names that differ only in case, so alias fields by position.
            alias = f"member_{len(indexed_schema)}"
            source_schema.add(variant, numbers_as_text(field.dataType))
            indexed_schema.add(alias, field.dataType)
            values.append(col("_members")[alias])
        columns[field.name] = coalesce(*values)
    parsed = with_document(lines, col("_raw"), source_schema).where(
        col("_document").isNotNull()
    )
    members = cast_numeric_fields(
        col("_document").cast(numbers_as_text(indexed_schema)), indexed_schema
    )
    parsed = parsed.withColumn("_members", members)
    return parsed.select(*(columns[field.name].alias(field.name) for field in fields))


def append_delivery(table: Table, batch_id: int, lines: DataFrame) -> list[str]:
    """Append a batch's JSON objects to a landed table and return the names of any new columns.

    Field names are matched case-insensitively. A new field becomes a string column with nested
    values stored as JSON, so a later type change can't fail a load. Existing files are not
    rewritten. Batches may arrive in any order, and those already appended are skipped.
    """
    commit_markers = {f"delivery {batch_id}": 1}
    existing_schema = table.schema
    if table.has_reached(commit_markers):
        log.info("delivery %d is already in %s", batch_id, table.path)
        return []
    name_variants, has_overflow = _collect_field_name_variants(lines)
    names = [*name_variants, OTHER_FIELDS] if has_overflow else name_variants
    new_columns = sorted(set(names) - {name.lower() for name in existing_schema.names})
    if new_columns:
        log.info(
            "delivery %d adds the columns %s to %s", batch_id, new_columns, table.path
        )
    fields = [*existing_schema, *(StructField(name, TEXT) for name in new_columns)]
    lines = lines.withColumn("_batch_id", lit(batch_id).cast("bigint"))
    table.append(_parse_typed_rows(lines, fields, name_variants), marks=commit_markers)
    return new_columns


def get_column_fill_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each given column's first populated batch and its non-null and null row counts."""

    def build_fill_stats(name: str) -> Column:
        is_filled = col(quoted(name)).isNotNull()
        first_batch_id = F.min(when(is_filled, col("_batch_id")))
        return struct(
            lit(name), first_batch_id, count_if(is_filled), count_if(~is_filled)
        )

    stats_type = "struct<column_name:string,first_batch_id:bigint,filled_rows:bigint,null_rows:bigint>"
    fill_stats = array(
        *(build_fill_stats(name).cast(stats_type) for name in columns)
    ).cast(f"array<{stats_type}>")
    return df.agg(fill_stats.alias("fills")).select(inline("fills"))
