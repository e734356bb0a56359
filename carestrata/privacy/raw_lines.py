"""Encrypt identifiers inside raw NDJSON lines so that bronze can retain the lines for replay.

Only values allowlisted in ``SAFE_MEMBERS`` stay in plaintext, and only if they have the expected
structure. Every other value is replaced by ``"aes-gcm:<Base64>"`` regardless of the file's label,
so unknown fields are encrypted by default. All other bytes are preserved, so the line is still
valid JSON and decrypts to exactly the original input. A malformed line is encrypted in full.
"""

import json
import re
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    array,
    array_join,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    pandas_udf,
    regexp_extract_all,
    size,
    split,
    transform,
    translate,
    unbase64,
    when,
    zip_with,
)

from carestrata.functions.documents import is_object
from carestrata.operators.columns import prevent_filter_pushdown
from carestrata.privacy.secrets import secret_column
from carestrata.session import shipped

# Allowlist of record ids, codes, measurements and clinical timestamps. None denotes a scalar, and
# a list denotes an array whose elements share one schema.
_CODING = dict.fromkeys(["system", "code", "display"])
_CONCEPT = {"coding": [_CODING]}
_SAFE_IN_RESOURCE = {
    **dict.fromkeys(["resourceType", "id", "status", "active", "gender"]),
    **dict.fromkeys(["effectiveDateTime", "issued"]),
    **dict.fromkeys(["subject", "encounter"], {"reference": None}),
    **dict.fromkeys(["type", "category", "interpretation"], [_CONCEPT]),
    "code": _CONCEPT,
    "class": _CODING,
    "valueQuantity": dict.fromkeys(["value", "unit", "system", "code"]),
    "period": dict.fromkeys(["start", "end"]),
    "serviceProvider": dict.fromkeys(["reference", "display"]),
    "link": [{"other": {"reference": None}, "type": None}],
    "meta": dict.fromkeys(["versionId", "lastUpdated"]),
}
SAFE_MEMBERS = _SAFE_IN_RESOURCE | {"contained": [_SAFE_IN_RESOURCE]}

_CIPHERTEXT_PREFIX = "aes-gcm:"
_CIPHERTEXT_PATTERN = rf'"{_CIPHERTEXT_PREFIX}([A-Za-z0-9+/=]++)"'
_SEPARATORS = re.compile(r"[\s,:]*")
_UNLISTED = "unlisted"


def _build_safe_pattern(schema: dict | list | None) -> str:
    """Build a regular expression that matches valid JSON values requiring no encryption."""
    if schema is None:
        return r"""(?:"(?:[^"\\]++|\\.)*+"|[\w.+-]++)"""
    if isinstance(schema, list):
        return rf"(?:null|\[\s*+(?:{_build_safe_pattern(schema[0])}[\s,]*+)*+\])"
    members = "|".join(
        rf'"{name}"[\s:]*+{_build_safe_pattern(child)}'
        for name, child in schema.items()
    )
    return rf"(?:null|\{{\s*+(?:(?:{members})[\s,]*+)*+\}})"


def _split_sensitive_segments(line: str) -> list[str]:
    """Split a line containing one JSON object into alternating safe and sensitive segments."""
    decoder = json.JSONDecoder(parse_int=float)
    boundaries = [0]

    def skip_separators(end: int) -> int:
        return _SEPARATORS.match(line, end).end()

    def visit(start: int, schema) -> int:
        """Record the sensitive spans of the value at ``start`` and return the next token's offset."""
        if line[start] != {dict: "{", list: "["}.get(type(schema)):
            value, end = decoder.raw_decode(line, start)
            is_safe_scalar = schema is None and line[start] not in "{["
            # Also encrypt text that resembles a ciphertext token, or decryption would treat it as one.
            if (
                not (is_safe_scalar or value is None and schema != _UNLISTED)
                or _CIPHERTEXT_PREFIX in line[start:end]
            ):
                boundaries.extend((start, end))
            return skip_separators(end)
        pos = skip_separators(start + 1)
        while line[pos] not in "}]":
            if isinstance(schema, list):
                pos = visit(pos, schema[0])
            else:
                pos = visit(
                    visit(pos, None),
                    schema.get(decoder.raw_decode(line, pos)[0], _UNLISTED),
                )
        return skip_separators(pos + 1)

    visit(skip_separators(0), SAFE_MEMBERS)
    return [line[start:end] for start, end in pairwise([*boundaries, len(line)])]


@shipped
def _split_lines(lines: pd.Series) -> pd.Series:
    return lines.map(_split_sensitive_segments, na_action="ignore")


def protect_lines(lines: DataFrame, key: bytes) -> DataFrame:
    """Encrypt the identifiers in ``_raw``; add ``_malformed`` and a count of encrypted values."""

    def encrypt_if_sensitive(segment: Column, index: Column) -> Column:
        ciphertext = translate(base64(aes_encrypt(segment, "_key")), "\r\n", "")
        token = concat(lit(f'"{_CIPHERTEXT_PREFIX}'), ciphertext, lit('"'))
        return when(index % 2 == 1, token).otherwise(segment)

    line = col("_raw")
    is_malformed = col("_malformed")
    is_safe = line.rlike(
        rf"\A\s*+{_build_safe_pattern(SAFE_MEMBERS)}\s*+\z"
    ) & ~line.contains(_CIPHERTEXT_PREFIX)
    # Most lines contain nothing sensitive, so pass null to the Python UDF in their place.
    segments = pandas_udf(_split_lines, "array<string>")(
        when(~is_malformed & ~is_safe, line)
    )
    fallback_segments = when(is_malformed, array(lit(""), line)).otherwise(array(line))
    return (
        lines.withColumn("_malformed", prevent_filter_pushdown(~is_object(line)))
        .withColumn("_pieces", coalesce(segments, fallback_segments))
        .withColumn("_key", secret_column(lines.sparkSession, key))
        .withColumn("_raw", array_join(transform("_pieces", encrypt_if_sensitive), ""))
        .withColumn("_protected_values", (size("_pieces") / 2).cast("int"))
        .drop("_pieces", "_key")
    )


def restore_lines(encrypted_df: DataFrame, key: bytes) -> DataFrame:
    """Decrypt the output of ``protect_lines``, restoring the original lines byte for byte."""

    def append_decrypted(plaintext: Column, ciphertext: Column) -> Column:
        return concat_ws(
            "", plaintext, aes_decrypt(unbase64(ciphertext), "_key").cast("string")
        )

    ciphertexts = regexp_extract_all("_raw", lit(_CIPHERTEXT_PATTERN))
    segments = zip_with(
        split("_raw", _CIPHERTEXT_PATTERN), ciphertexts, append_decrypted
    )
    with_key_df = encrypted_df.withColumn(
        "_key", secret_column(encrypted_df.sparkSession, key)
    )
    decrypted_df = with_key_df.withColumn(
        "_raw", prevent_filter_pushdown(array_join(segments, ""))
    )
    return decrypted_df.drop("_key", "_malformed", "_protected_values")
