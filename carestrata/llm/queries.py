"""Named jobs that run the corpus operators on a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text). Large output values are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from carestrata.llm.decontamination import mark_contamination
from carestrata.llm.exact_dedup import mark_exact_duplicates
from carestrata.llm.frames import in_fold, text
from carestrata.llm.lattice import Vocabulary
from carestrata.llm.likelihood import fit_language_model, score_likelihood
from carestrata.llm.packing import pack_documents
from carestrata.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    label_with_patterns,
)
from carestrata.llm.private_patterns import PII_KINDS
from carestrata.llm.quality import fit_quality_model, score_quality
from carestrata.llm.sharding import shard_documents
from carestrata.llm.similarity import find_similarity_classes
from carestrata.llm.token_files import read_token_files, write_token_files
from carestrata.llm.tokens import get_vocabulary_path
from carestrata.llm.toxicity import fit_toxicity_model, score_toxicity
from carestrata.operators.columns import repartition_small_input
from carestrata.session import configure
from carestrata.sources.workspace import new_work_path

TOKENIZER = "byte_bpe_50k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"

# The fold held out from each model's training data, as (number of folds, fold index).
LIKELIHOOD_HOLDOUT_FOLD = (7, 2)
QUALITY_HOLDOUT_FOLD = (3, 1)
TOXICITY_HOLDOUT_FOLD = (4, 2)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{table}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents").select("doc_id", "text")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout_fold: tuple[int, int]
) -> DataFrame:
    labels = read_input(spark, data_dir, "labels").where(~in_fold(*holdout_fold))
    return labels.select("doc_id", col(label_col).alias("label"))


def _prediction_columns(
    holdout_fold: tuple[int, int], threshold: float
) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", in_fold(*holdout_fold).alias("held_out"), "score", predicted]


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token training sequences and return each piece's placement."""
    docs = repartition_small_input(_read_documents(spark, data_dir))
    pieces = pack_documents(
        docs, get_vocabulary_path(TOKENIZER, tokenizer_dir), 1024, end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a subword model and a word-count baseline."""
    docs = repartition_small_input(_read_documents(spark, data_dir))
    is_held_out = in_fold(*LIKELIHOOD_HOLDOUT_FOLD)
    vocabulary = Vocabulary.read(get_vocabulary_path(SUBWORD_VOCABULARY, tokenizer_dir))
    model = fit_language_model(docs.where(~is_held_out), vocabulary)
    return score_likelihood(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "log_perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality prose."""
    docs = repartition_small_input(_read_documents(spark, data_dir))
    model = fit_quality_model(
        docs, read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT_FOLD)
    )
    return score_quality(docs, model).select(
        _prediction_columns(QUALITY_HOLDOUT_FOLD, 0.5)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the number of contributing clauses."""
    docs = repartition_small_input(_read_documents(spark, data_dir))
    model = fit_toxicity_model(
        docs, read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT_FOLD)
    )
    n_clauses = size("clauses").cast("bigint").alias("n_clauses")
    return score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_HOLDOUT_FOLD, 0.3), n_clauses
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size."""
    return shard_documents(_read_documents(spark, data_dir), 8).select(
        "doc_id",
        "size",
        crc32(text()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination from matches of 13+ consecutive words."""
    docs = repartition_small_input(_read_documents(spark, data_dir))
    marked = mark_contamination(docs, read_input(spark, data_dir, "benchmark"))
    item_ids = sort_array(array_distinct("matches.item_id"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids, read it back and return counts and checksums."""
    path = new_work_path(spark, "token-ids")
    tokenizer_file = get_vocabulary_path(TOKENIZER, tokenizer_dir)
    write_token_files(_read_documents(spark, data_dir), path, tokenizer_file, end_id=2)
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email addresses, IP addresses, card numbers and phone numbers in each document."""
    docs = repartition_small_input(_read_documents(spark, data_dir))
    docs_with_spans = find_personal_data(docs, fit_tagger(label_with_patterns(docs)))
    pattern_spans = F.filter("spans", lambda span: span["found_by"] == "pattern")

    def count_pattern_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return docs_with_spans.select(
        "doc_id",
        *(count_pattern_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (Jaccard 0.8, 5-word shingles)."""
    return find_similarity_classes(
        repartition_small_input(_read_documents(spark, data_dir))
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate texts and mark the largest id in each group as the one to keep."""
    docs = _read_documents(spark, data_dir).withColumn("text_sha256", sha2(text(), 256))
    marked = mark_exact_duplicates(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
