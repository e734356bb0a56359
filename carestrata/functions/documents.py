"""Strict JSON parsing for NDJSON lines.

Spark's parsers stop after the first value and would accept ``{...} garbage``. To detect trailing
content, each line is parsed as the first element of an array, followed by a random sentinel that
senders cannot predict. The sentinel is the second element only if nothing follows the object.
"""

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from carestrata.functions.text import parse_number
from carestrata.operators.columns import prevent_filter_pushdown

_SENTINEL = f"seal_{token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def has_content(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and tabs."""
    return line.rlike(r"[^ \t]")


def _wrap_with_sentinel(line: Column, prefix: str = "", suffix: str = "") -> Column:
    """Wrap the line and the sentinel in a JSON array; null unless the line starts an object."""
    text = concat(lit(f"{prefix}["), line, lit(f',{{"{_SENTINEL}":true}}]{suffix}'))
    return when(line.rlike(r"\A[ \t]*\{"), text)


def is_object(line: Column) -> Column:
    """Check whether a line is exactly one valid JSON object, without extracting its fields."""
    pair = from_json(
        _wrap_with_sentinel(line),
        f"array<struct<{_SENTINEL}:boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    return get(pair, 1)[_SENTINEL].eqNullSafe(True)


def parse_object(line: Column) -> Column:
    """Parse a line as a variant, returning null unless it is exactly one JSON object."""

    def unwrap_object(pair: Column) -> Column:
        has_sentinel = try_variant_get(pair, f"$[1].{_SENTINEL}", "variant").isNotNull()
        return when(has_sentinel, try_variant_get(pair, "$[0]", "variant"))

    # Transform a single-element array so that both lookups share one parse.
    return get(
        transform(array(try_parse_json(_wrap_with_sentinel(line))), unwrap_object), 0
    )


def numbers_as_text(data_type: DataType) -> DataType:
    """Replace doubles with strings in a type, since Spark would cast ``true`` to a number."""
    if isinstance(data_type, StructType):
        fields = [StructField(f.name, numbers_as_text(f.dataType)) for f in data_type]
        return StructType(fields)
    return StringType() if data_type == DoubleType() else data_type


def cast_numeric_fields(value: Column, data_type: DataType) -> Column:
    """Convert a value of type ``numbers_as_text(data_type)`` to ``data_type``."""
    if data_type == DoubleType():
        return parse_number(value)
    for field in data_type if isinstance(data_type, StructType) else ():
        if numbers_as_text(field.dataType) != field.dataType:
            converted = cast_numeric_fields(value[field.name], field.dataType)
            value = value.withField(field.name, converted)
    return value


def _preserve_raw_text_sql(
    typed_sql: str, raw_sql: str, data_type: DataType, depth: int = 0
) -> str:
    """Build SQL that replaces the strings in ``typed_sql`` with the original text in ``raw_sql``.

    Variants sort keys and normalise numbers, so the typed value is used only to determine which
    arrays and structs are null.
    """
    typed_var = f"_shape_{depth}"
    raw_var = f"_part_{depth}"
    if isinstance(data_type, ArrayType):
        element_sql = _preserve_raw_text_sql(
            typed_var, raw_var, data_type.elementType, depth + 1
        )
        raw_elements = f"from_json({raw_sql}, 'array<string>')"
        return f"zip_with({typed_sql}, {raw_elements}, ({typed_var}, {raw_var}) -> {element_sql})"
    if not isinstance(data_type, StructType):
        return raw_sql if data_type == StringType() else typed_sql
    # Access fields by position because Spark can't resolve names that differ only in case.
    string_schema = StructType(
        [StructField(name, StringType()) for name in data_type.names]
    )
    raw_fields = (
        f"from_json({raw_sql}, string(x'{string_schema.json().encode().hex()}'))"
    )
    positional_ddl = ", ".join(f"_{index}: string" for index in range(len(data_type)))
    values = ", ".join(
        _preserve_raw_text_sql(
            f"{typed_sql}._{index}", f"{raw_var}._{index}", field.dataType, depth + 1
        )
        for index, field in enumerate(data_type)
    )
    raw_fields = f"array(cast({raw_fields} AS struct<{positional_ddl}>))"
    return f"if({typed_sql} IS NULL, NULL, transform({raw_fields}, {raw_var} -> struct({values}))[0])"


def _with_positional_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_positional_field_names(data_type.elementType))
    if isinstance(data_type, StructType):
        indexed_types = enumerate(
            _with_positional_field_names(field.dataType) for field in data_type
        )
        return StructType(
            [
                StructField(f"_{index}", field_type)
                for index, field_type in indexed_types
            ]
        )
    return data_type


def with_document(df: DataFrame, line: Column, schema: StructType) -> DataFrame:
    """Add ``_document``: the line parsed with ``schema``, or null if it isn't one JSON object.

    An array or struct with a type mismatch becomes null without affecting sibling fields. String
    fields keep the raw JSON of any value, and numbers may be quoted. Lines that match the schema
    use ``from_json``. It drops the fields after a mismatch, so other lines fall back to variant and
    level-by-level parsing, which is several times slower but yields the same strings.
    """
    element_type = numbers_as_text(schema).add(_SENTINEL, BooleanType())
    wrapper_schema = (
        StructType().add(_SENTINEL, ArrayType(element_type)).add("misfit", StringType())
    )
    parsed = from_json(
        _wrap_with_sentinel(line, f'{{"{_SENTINEL}":', "}"),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )
    document = col("_document")
    matches_schema = (
        document["misfit"].isNull() & get(document[_SENTINEL], 1)[_SENTINEL]
    )
    typed_value = when(
        ~matches_schema.eqNullSafe(True), parse_object(line).try_cast(element_type)
    )
    fallback = expr(_preserve_raw_text_sql("_shaped", "_line", element_type)).cast(
        element_type
    )
    result = when(matches_schema, get(document[_SENTINEL], 0)).otherwise(fallback)
    return (
        df.withColumn("_document", prevent_filter_pushdown(parsed))
        .withColumn("_line", line)
        .withColumn(
            "_shaped",
            prevent_filter_pushdown(
                typed_value.cast(_with_positional_field_names(element_type))
            ),
        )
        .withColumn("_document", prevent_filter_pushdown(result))
        .withColumn(
            "_document", cast_numeric_fields(document, schema).dropFields(_SENTINEL)
        )
        .drop("_line", "_shaped")
    )
