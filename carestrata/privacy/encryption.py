"""Reversible column-level encryption of patient identifiers in bronze and silver.

Each value is encrypted with AES-GCM using a fresh nonce. The row key and column name are used as
additional authenticated data (AAD), so decryption fails if the encryption key is wrong or the value
was moved to another row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    col,
    concat_ws,
    from_json,
    lit,
    struct,
    to_json,
    try_aes_decrypt,
    when,
)
from pyspark.sql.types import StructType

from carestrata.privacy.secrets import MissingSecret, secret_column
from carestrata.settings import ENCRYPTION_KEY
from carestrata.sources.schemas import PATIENT
from carestrata.sources.tables import Table

CIPHER_COLUMNS = {
    "name": "name_cipher",
    "identifier": "identifier_cipher",
    "birthDate": "birth_date_cipher",
}

# Direct identifier columns of the silver patient table, and their data types.
_SILVER_IDENTIFIER_TYPES = {
    "display_name_fallback": "string",
    "first_name": "string",
    "last_name": "string",
    "birth_date": "date",
    "mrn": "string",
}


def _associated_data(column: str, row_key: str = "_row_id") -> Column:
    return concat_ws("/", lit(column), col(row_key).cast("string")).cast("binary")


def encrypt_identifiers(patients_df: DataFrame, key: bytes) -> DataFrame:
    """Replace names, identifiers and birth date with ciphertext columns, preserving nulls."""
    key_col = secret_column(patients_df.sparkSession, key)

    def encrypt_column(column: str) -> Column:
        plaintext = when(col(column).isNotNull(), to_json(struct(column)))
        return aes_encrypt(plaintext, key_col, aad=_associated_data(column))

    encrypted_cols = {
        cipher_col: encrypt_column(column)
        for column, cipher_col in CIPHER_COLUMNS.items()
    }
    return patients_df.withColumns(encrypted_cols).drop(*CIPHER_COLUMNS)


def decrypt_identifiers(encrypted_df: DataFrame, key: bytes) -> DataFrame:
    """Add back the plaintext columns with their original values and types."""
    key_col = secret_column(encrypted_df.sparkSession, key)

    def decrypt_column(column: str) -> Column:
        plaintext = aes_decrypt(
            CIPHER_COLUMNS[column], key_col, aad=_associated_data(column)
        ).cast("string")
        return from_json(plaintext, StructType([PATIENT.schema[column]]))[column]

    return encrypted_df.withColumns(
        {column: decrypt_column(column) for column in CIPHER_COLUMNS}
    )


def count_decryptable_values(encrypted_df: DataFrame, key: bytes) -> Column:
    """Count the encrypted identifiers in each row that ``key`` can decrypt."""
    key_col = secret_column(encrypted_df.sparkSession, key)
    decrypted_cols = (
        try_aes_decrypt(c, key_col, aad=_associated_data(name))
        for name, c in CIPHER_COLUMNS.items()
    )
    return sum(value.isNotNull().cast("int") for value in decrypted_cols)


def rotate_key(
    table: Table, old_key: bytes, new_key: bytes, key_version: int
) -> list[str]:
    """Re-encrypt a table of ``encrypt_identifiers`` output with a key of higher ``key_version``.

    Plaintext exists only within a single expression. The table is replaced atomically after
    verifying that the new key decrypts every stored value, so a wrong old key or an interruption
    leaves it unchanged. Repeated calls rewrite nothing. Superseded files written by this run are
    deleted. Superseded folders from other runs are returned, and the old key is retired only once
    those are deleted too.
    """
    if old_key == new_key:
        raise ValueError("the new key must differ from the old one")
    old_key_col, new_key_col = (
        secret_column(table.spark, key) for key in (old_key, new_key)
    )
    df = table.read()
    if "key_version" not in df.columns:
        df = df.withColumn("key_version", lit(1))
    needs_rotation = col("key_version") < key_version

    def reencrypt_column(column: str) -> Column:
        plaintext = aes_decrypt(
            CIPHER_COLUMNS[column], old_key_col, aad=_associated_data(column)
        )
        ciphertext = when(
            needs_rotation,
            aes_encrypt(plaintext, new_key_col, aad=_associated_data(column)),
        )
        return ciphertext.otherwise(col(CIPHER_COLUMNS[column]))

    def verify_new_key(written_df: DataFrame) -> None:
        non_null_count = sum(
            col(cipher_col).isNotNull().cast("int")
            for cipher_col in CIPHER_COLUMNS.values()
        )
        if not written_df.where(
            count_decryptable_values(written_df, new_key) != non_null_count
        ).isEmpty():
            raise ValueError(f"the new key doesn't open every value of {table.path}")

    if not df.where(needs_rotation).isEmpty():
        reencrypted_cols = {
            cipher_col: reencrypt_column(column)
            for column, cipher_col in CIPHER_COLUMNS.items()
        }
        df = df.withColumns(reencrypted_cols | {"key_version": lit(key_version)})
        table.replace(df, verify=verify_new_key)
    return table.discard_superseded()


def encrypt_silver_patients(patients_df: DataFrame, key: bytes) -> DataFrame:
    """Replace each direct identifier of silver patients with an encrypted ``<column>_cipher``."""
    key_col = secret_column(patients_df.sparkSession, key)
    encrypted_cols = {
        name: aes_encrypt(
            col(name).cast("string"), key_col, aad=_associated_data(name, PATIENT.key)
        )
        for name in _SILVER_IDENTIFIER_TYPES
    }
    return patients_df.withColumns(encrypted_cols).withColumnsRenamed(
        {n: f"{n}_cipher" for n in encrypted_cols}
    )


def decrypt_silver_patients(df: DataFrame, key: bytes | None) -> DataFrame:
    """Reverse ``encrypt_silver_patients``. Unencrypted input is returned unchanged."""
    rename_map = {f"{name}_cipher": name for name in _SILVER_IDENTIFIER_TYPES}
    if not set(rename_map) <= set(df.columns):
        return df
    if key is None:
        raise MissingSecret(ENCRYPTION_KEY)
    key_col = secret_column(df.sparkSession, key)
    decrypted_cols = {
        name: aes_decrypt(name, key_col, aad=_associated_data(name, PATIENT.key))
        .cast("string")
        .cast(data_type)
        for name, data_type in _SILVER_IDENTIFIER_TYPES.items()
    }
    return df.withColumnsRenamed(rename_map).withColumns(decrypted_cols)
