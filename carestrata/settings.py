"""Default values and Spark configuration keys used by the library."""

from datetime import date

# Default reference date for reports.
AS_OF = date(2025, 1, 1)

# Shared directory for intermediate tables, streaming checkpoints and fitted models.
WORK_FOLDER = "spark.checkpoint.dir"

# File format of newly created tables.
TABLE_FORMAT = "spark.carestrata.tableFormat"
DEFAULT_TABLE_FORMAT = "parquet"

# Keys with more rows than this have their timelines split into slices of roughly this size.
SLICE_ROWS = "spark.carestrata.sliceRows"
DEFAULT_SLICE_ROWS = 16_384

# Directory of precomputed silver tables that named jobs read instead of rebuilding them. The
# caller is responsible for keeping these tables up to date.
STORED_SILVER = "spark.carestrata.storedSilver"

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_SALT = "spark.carestrata.secret.pseudonymSalt"
ENCRYPTION_KEY = "spark.carestrata.secret.encryptionKey"
PREVIOUS_ENCRYPTION_KEY = "spark.carestrata.secret.previousEncryptionKey"
