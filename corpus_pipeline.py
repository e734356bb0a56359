"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data folder containing ``labels``
and ``benchmark``. The four filter stages return the retained rows with all columns unchanged,
regardless of column names. In every stage, null text is treated as empty, a null id is a valid id,
texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from carestrata.llm.decontamination import drop_contaminated
from carestrata.llm.exact_dedup import drop_exact_duplicates
from carestrata.llm.packing import pack_documents
from carestrata.llm.quality import drop_low_quality, fit_quality_model
from carestrata.llm.queries import (
    QUALITY_HOLDOUT_FOLD,
    TOKENIZER,
    read_input,
    read_training_labels,
)
from carestrata.llm.similarity import drop_near_duplicates
from carestrata.llm.tokens import get_vocabulary_path
from carestrata.operators.columns import repartition_small_input
from carestrata.session import configure
from carestrata.sources.workspace import materialise


def _repartition_across_cores(docs: DataFrame) -> DataFrame:
    configure(docs.sparkSession)
    return repartition_small_input(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the folder's labelled documents and keep rows scoring at least 0.5.

    If the folder has no labels, every row scores exactly 0.5 and is kept.
    """
    training_docs = _repartition_across_cores(read_input(spark, sf_dir, "documents"))
    labels = read_training_labels(spark, sf_dir, "quality", QUALITY_HOLDOUT_FOLD)
    return drop_low_quality(
        _repartition_across_cores(docs), fit_quality_model(training_docs, labels)
    )


def keep_one_of_each_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping exactly one row with the largest id for each text."""
    configure(spark)
    return drop_exact_duplicates(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping exactly one row with the smallest id for each cluster."""
    return drop_near_duplicates(_repartition_across_cores(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Duplicate rows get the same outcome."""
    return drop_contaminated(
        _repartition_across_cores(docs), read_input(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences; return chunks with token ``ids`` and their CRC32."""
    chunks = pack_documents(
        _repartition_across_cores(docs), get_vocabulary_path(TOKENIZER), 1024, end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_of_each_text),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, decontaminate and pack ``documents``, materialising each stage."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
