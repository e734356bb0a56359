"""Clean raw string and numeric values from source systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    nullif,
    octet_length,
    transform,
    trim,
    when,
)

# Matches an empty string or "null" (case-insensitive), with optional surrounding spaces.
PLACEHOLDER_PATTERN = r"(?i)\A *+(?:null *+)?\z"
NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def present(text: Column | str) -> Column:
    """Replace missing-value placeholders with null, leaving other strings unchanged."""
    text = col(text) if isinstance(text, str) else text
    # The length check rules out most values and is much cheaper than the regex.
    has_placeholder_length = octet_length(trim(text)).isin(0, len("null"))
    return when(~(has_placeholder_length & text.rlike(PLACEHOLDER_PATTERN)), text)


def concat_non_empty(values: Column | str, separator: str) -> Column:
    """Concatenate array elements in order, skipping nulls and placeholders; null if none remain."""
    joined = array_join(transform(values, present), separator)
    return nullif(joined, lit(""))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double. Words, comparators and decimal commas return null."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def finite(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(number) < float("inf"), number)
