"""Deterministic tokenisation of direct identifiers, so that tables can still be joined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, sha2

from carestrata.privacy.secrets import secret_column

_TOKEN_COLUMNS = {
    "patient_id": "patient_token",
    "first_name": "first_name_token",
    "last_name": "last_name_token",
    "mrn": "mrn_token",
    "birth_date": "birth_date_token",
}


def salted_hash(value: Column, salt: Column) -> Column:
    """Return the SHA-256 of the salt followed by the value as a string, preserving nulls."""
    return sha2(concat(salt, value.cast("string").cast("binary")), 256)


def pseudonymise(patients_df: DataFrame, salt: str) -> DataFrame:
    """Tokenise the identifiers of silver patients, keeping only gender and state in plaintext."""
    salt_col = secret_column(patients_df.sparkSession, salt.encode())
    token_cols = (
        salted_hash(col(column), salt_col).alias(name)
        for column, name in _TOKEN_COLUMNS.items()
    )
    return patients_df.select(*token_cols, "gender", "state")
