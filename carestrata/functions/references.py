"""Extract join keys from references such as ``Patient/p-17``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)

from carestrata.functions.text import present


def _reference_pattern(resource_type: str) -> str:
    return rf"(?s)(?<![^/]){resource_type}/([\p{{Alnum}}.-]{{1,64}}+)(/_history/.*)?\z"


def extract_reference_id(reference: Column | str, resource_type: str) -> Column:
    """Extract the ID from ``resource_type/id``, allowing a base URL and a ``/_history/...`` suffix.

    Any other reference returns null, so a group or device reference is never mistaken for a
    patient key.
    """
    return get(
        regexp_extract_all(reference, lit(_reference_pattern(resource_type)), 1), 0
    )


def classify_reference(reference: Column, resource_type: str) -> Column:
    """Classify a reference as missing, unresolved, relative, versioned or absolute."""
    reference_id = extract_reference_id(reference, resource_type)
    return (
        when(present(reference).isNull(), "missing")
        .when(reference_id.isNull(), "unresolved")
        .when(reference == concat(lit(f"{resource_type}/"), reference_id), "relative")
        .when(
            regexp_extract(reference, _reference_pattern(resource_type), 2) != "",
            "versioned",
        )
        .otherwise("absolute")
    )
