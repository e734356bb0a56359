"""Read keys and salts from the Spark session config and keep them out of query plans."""

import logging
import os
from base64 import b64decode

from pyspark.sql import Column, SparkSession

from carestrata.session import create_small_dataframe
from carestrata.settings import ENCRYPTION_KEY, PSEUDONYM_SALT

log = logging.getLogger(__name__)

_AES_KEY_SIZES = (16, 24, 32)

# Allows trial runs without configuration. This salt is public, so its tokens offer no protection.
TRIAL_SALT = "demo-salt"


class MissingSecret(RuntimeError):
    """Raised when a required key or salt isn't configured."""

    def __init__(self, config_key: str):
        super().__init__(f"set {config_key}")


def get_encryption_key(spark: SparkSession, name: str = ENCRYPTION_KEY) -> bytes | None:
    """Return the configured AES key, decoded from Base64, or None if it is unset."""
    encoded_key = spark.conf.get(name, None)
    if encoded_key is None:
        return None
    key = b64decode(encoded_key, validate=True)
    if len(key) not in _AES_KEY_SIZES:
        raise ValueError(f"{name} must be 16, 24 or 32 bytes in Base64")
    return key


def _get_trial_fallback(name: str, trial: bool, value):
    if not trial:
        raise MissingSecret(name)
    log.warning("%s is unset, so this is a trial whose result must not be kept", name)
    return value


def key_for_job(spark: SparkSession, trial: bool, name: str = ENCRYPTION_KEY) -> bytes:
    """Return the configured key. Only trial runs may fall back to an ephemeral key."""
    return get_encryption_key(spark, name) or _get_trial_fallback(
        name, trial, os.urandom(32)
    )


def get_salt(spark: SparkSession, trial: bool) -> str:
    """Return the configured salt. Only trial runs may fall back to the public ``TRIAL_SALT``."""
    return spark.conf.get(PSEUDONYM_SALT, None) or _get_trial_fallback(
        PSEUDONYM_SALT, trial, TRIAL_SALT
    )


def secret_column(spark: SparkSession, secret: bytes) -> Column:
    """Wrap a secret in a scalar subquery. A literal would leak into query plans and event logs."""
    return create_small_dataframe(spark, [(secret,)], "secret binary").scalar()
