"""Privacy jobs that read the tables in a data folder and write to the work folder.

In ``trial`` mode, a job without its secret falls back to an ephemeral key or a public salt.
That output is for inspection only and should not be retained.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carestrata.feed import Feed
from carestrata.operators.columns import repartition_small_input
from carestrata.privacy import encryption, erasure, pseudonyms, raw_lines, releases
from carestrata.privacy.secrets import key_for_job, get_salt
from carestrata.settings import AS_OF, PREVIOUS_ENCRYPTION_KEY
from carestrata.sources.ndjson import read_archived_lines
from carestrata.sources.schemas import PATIENT
from carestrata.sources.tables import Table, stored


def _get_encrypted_patients(feed: Feed, key: bytes) -> DataFrame:
    return encryption.encrypt_identifiers(
        feed.landed(PATIENT).dropDuplicates(["_row_id"]), key
    )


def patient_pseudonyms(
    spark: SparkSession, data_dir: str, *, trial: bool = True
) -> DataFrame:
    """Return the patient table with direct identifiers replaced by deterministic tokens."""
    pseudonymised_df = pseudonyms.pseudonymise(
        Feed(spark, data_dir).patients, get_salt(spark, trial)
    )
    return stored(pseudonymised_df, "patient-pseudonyms")


def identifier_encryption(
    spark: SparkSession, data_dir: str, *, trial: bool = True
) -> DataFrame:
    """Write bronze patients with encrypted identifiers, then read them back and decrypt them."""
    key = key_for_job(spark, trial)
    columns = encryption.CIPHER_COLUMNS
    encrypted_df = stored(
        _get_encrypted_patients(Feed(spark, data_dir), key), "protected-patients"
    )
    decrypted_df = encryption.decrypt_identifiers(encrypted_df, key)
    return decrypted_df.select("_row_id", "id", *columns.values(), *columns)


def encryption_key_rotation(
    spark: SparkSession, data_dir: str, *, trial: bool = True
) -> DataFrame:
    """Write patients encrypted with the previous key, rotate to the new key, and read them back."""
    old_key = key_for_job(spark, trial, PREVIOUS_ENCRYPTION_KEY)
    new_key = key_for_job(spark, trial)
    table = Table.scratch(spark, "protected-patients")
    columns = encryption.CIPHER_COLUMNS
    encrypted_df = _get_encrypted_patients(Feed(spark, data_dir), old_key)
    table.replace(encrypted_df.withColumn("key_version", lit(1)))
    encryption.rotate_key(table, old_key, new_key, key_version=2)
    decrypted_df = encryption.decrypt_identifiers(table.read(), new_key)
    old_key_count = encryption.count_decryptable_values(decrypted_df, old_key).alias(
        "old_key_opens"
    )
    return decrypted_df.select(
        "_row_id", "id", "key_version", *columns.values(), *columns, old_key_count
    )


def raw_line_identifier_protection(
    spark: SparkSession, data_dir: str, *, trial: bool = True
) -> DataFrame:
    """Return the raw lines as stored for replay, with their embedded identifiers encrypted."""
    lines_df = repartition_small_input(
        read_archived_lines(Feed(spark, data_dir).archive)
    )
    return stored(
        raw_lines.protect_lines(lines_df, key_for_job(spark, trial)), "protected-lines"
    )


def research_encounter_extract(
    spark: SparkSession, data_dir: str, *, trial: bool = True
) -> DataFrame:
    """Return pseudonymised encounters for research, with times shifted and intervals preserved."""
    feed = Feed(spark, data_dir)
    salt = get_salt(spark, trial)
    extract_df = releases.research_encounters(feed.encounters, feed.patients, salt)
    return stored(extract_df, "research-encounters")


def patient_erasure(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Create a lake, apply the erasure requests, and report each table's row count changes."""
    feed = Feed(spark, data_dir)
    return erasure.erase(
        feed.copied_lake(as_of), feed.table("erasure_requests"), as_of
    ).account


def publishable_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by birth year, gender and location, generalised to avoid re-identification."""
    return releases.compute_publishable_counts(Feed(spark, data_dir).patients)
