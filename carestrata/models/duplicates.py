"""Detect duplicate patient records using only name, birth date and address.

The model has two stages, both trained on patients whose duplicates are known.

The first stage is blocking. A block is the set of records that agree on a blocking key, and its
match rate (how often two records are the same person) is estimated from counts by key and block
size. Five people with the same birth date and surname are worth comparing; a million records named
"Unknown" are not, and neither is a key value that has become common as the population grew. All
pairs in a block with a high match rate are candidates. Other blocks are refined by the fields
outside their key: identical profiles are deduplicated, the rest are sorted by those fields, and
each is compared with its predecessor (sorted neighbourhood). Profiles one edit apart in those
fields are paired regardless of sort position, by joining on their single-deletion variants. This
covers every such block without an all-pairs comparison.

The second stage classifies the candidate pairs with logistic regression. The number of candidates
grows linearly with the population rather than quadratically.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    log2,
    lower,
    nullif,
    overlay,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from carestrata.models.fitting import DECIMALS, fit_and_save
from carestrata.operators.joins import join_skewed
from carestrata.operators.timelines import Timeline, running_max
from carestrata.sources.workspace import materialise, materialise_with_metric

log = logging.getLogger(__name__)

BLOCKING_KEYS = (
    ("born", "first"),
    ("born", "last"),
    ("born", "postal"),
    ("first", "last", "city"),
    ("first", "last", "postal"),
    ("born", "first", "last"),
    ("born", "first", "postal"),
    ("born", "last", "postal"),
    ("born", "first", "last", "postal"),
)

# Minimum expected match rate for comparing all pairs in a block. Very large blocks never
# qualify, regardless of how many records one person has in the training data.
MIN_BLOCK_MATCH_RATE = 0.05
_MAX_ALL_PAIRS_BLOCK_SIZE = 256

_FUZZY_MATCH_FIELDS = ("first", "last", "born", "postal")
_EXACT_MATCH_FIELDS = ("gender", "city", "state")
_BLOCK_COLUMNS = ["for_training", "key", "block"]

# Neighbours in a large block are candidates unless a fuzzy-match field exceeds this edit distance.
_MAX_NEIGHBOUR_EDIT_DISTANCE = 2


def _normalise_text(text: Column | str) -> Column:
    return nullif(regexp_replace(lower(text), r"[^\p{L}\p{N}]", ""), lit(""))


def profiles(patients: DataFrame, persons: DataFrame) -> DataFrame:
    """Return each patient's normalised fields and person id, with a 50% training split by person."""
    fields = struct(
        _normalise_text("first_name").alias("first"),
        _normalise_text("last_name").alias("last"),
        col("birth_date").cast("string").alias("born"),
        _normalise_text(substring_index("postal_code", "-", 1)).alias("postal"),
        *(_normalise_text(name).alias(name) for name in _EXACT_MATCH_FIELDS),
    )
    for_training = (sha2("person_id", 256) < "8").alias("for_training")
    labelled = patients.join(persons, "patient_id")
    return labelled.select(
        "patient_id", "person_id", for_training, fields.alias("fields")
    )


def _pair_count(record_count: Column) -> Column:
    return record_count * (record_count - 1.0) / 2


def _assign_blocks(records: DataFrame) -> DataFrame:
    """Return the ``block`` for each record and blocking ``key``, skipping keys with null fields."""

    def hash_blocking_key(field_names: tuple[str, ...]) -> Column:
        values = [col("fields")[name] for name in field_names]
        return when(concat(*values).isNotNull(), xxhash64(*values))

    blocks = posexplode(array(*map(hash_blocking_key, BLOCKING_KEYS))).alias(
        "key", "block"
    )
    return records.select(
        "patient_id", "person_id", "for_training", "fields", blocks
    ).dropna()


def _estimate_block_match_rates(members: DataFrame) -> DataFrame:
    """Estimate the match rate (``share``) of each block with more than one record.

    The estimate pools training blocks with the same key and similar size, smoothed with one
    pseudo-block containing the person with the most records. This prior determines the rate for
    sizes not seen in training.
    """
    training_person_id = when(col("for_training"), col("person_id"))
    training_record_count = when(col("for_training"), col("count"))
    blocks = (
        members.groupBy(*_BLOCK_COLUMNS, training_person_id)
        .count()
        .groupBy(*_BLOCK_COLUMNS)
        .agg(
            F.sum("count").alias("size"),
            F.sum(_pair_count(training_record_count)).alias("true_pairs"),
            F.max(training_record_count).alias("most_records"),
        )
        .where("size > 1")
        .withColumn("size_class", ceil(log2("size")))
    )
    blocks, max_records_per_person = materialise_with_metric(
        blocks, "blocks", F.max("most_records")
    )
    pair_count = _pair_count(col("size"))
    by_size_class = blocks.where("for_training").groupBy("key", "size_class")
    observed_counts = by_size_class.agg(
        F.sum("true_pairs").alias("seen_true"), F.sum(pair_count).alias("seen")
    )
    prior_matches = _pair_count(least("size", lit(max_records_per_person or 1)))
    match_rate = (zeroifnull("seen_true") + prior_matches) / (
        zeroifnull("seen") + pair_count
    )
    match_rate = when(col("size") <= _MAX_ALL_PAIRS_BLOCK_SIZE, match_rate).otherwise(
        0.0
    )
    return blocks.join(observed_counts, ["key", "size_class"], "left").select(
        *_BLOCK_COLUMNS, match_rate.alias("share")
    )


def _generate_all_pairs(members: DataFrame) -> DataFrame:
    left = members.select(
        *_BLOCK_COLUMNS, "share", col("patient_id").alias("patient_id_a")
    )
    right = members.select(*_BLOCK_COLUMNS, col("patient_id").alias("patient_id_b"))
    return (
        left.join(right, _BLOCK_COLUMNS)
        .where("patient_id_a < patient_id_b")
        .drop(*_BLOCK_COLUMNS)
    )


def _find_sorted_neighbour_pairs(members: DataFrame) -> DataFrame:
    """Sort each block's distinct profiles and pair adjacent ones within the edit distance limit."""
    distinct_profiles = members.groupBy(*_BLOCK_COLUMNS, "share", "fields").agg(
        F.min("patient_id").alias("id")
    )
    timeline = Timeline.of(
        materialise(distinct_profiles, "large-blocks"),
        _BLOCK_COLUMNS,
        ["fields"],
        identity=["id", "key"],
    )
    pairs = timeline.before(previous=running_max(struct("fields", "id"))).rows.dropna(
        subset="previous"
    )
    for name in _FUZZY_MATCH_FIELDS:
        edit_distance = levenshtein(
            f"fields.{name}", f"previous.fields.{name}", _MAX_NEIGHBOUR_EDIT_DISTANCE
        )
        pairs = pairs.where(~edit_distance.eqNullSafe(-1))
    return pairs.select(
        "share", least("id", "previous.id"), greatest("id", "previous.id")
    )


def _fuzzy_fields_hash() -> Column:
    """Return a hash shared by records in the same split that agree on all fuzzy-match fields."""
    fuzzy_fields = struct(*(f"fields.{name}" for name in _FUZZY_MATCH_FIELDS))
    return xxhash64("for_training", to_json(fuzzy_fields)).alias("spelling")


def _get_non_blocking_fields(members: DataFrame) -> DataFrame:
    """Explode the fuzzy-match fields outside the blocking key, per block and ``spelling`` hash.

    ``value`` holds one such field and ``other`` holds the remaining one, if any.
    """

    def build_field_pairs(blocking_key: tuple[str, ...]) -> Column:
        values = [
            col("fields")[name]
            for name in _FUZZY_MATCH_FIELDS
            if name not in blocking_key
        ]
        first, second = values + [lit(None).cast("string")] * (2 - len(values))
        permutations = ((first, second), (second, first))
        return array(
            *(struct(a.alias("value"), b.alias("other")) for a, b in permutations)
        )

    values = inline(array(*map(build_field_pairs, BLOCKING_KEYS))[col("key")])
    exploded = members.select(
        xxhash64(*_BLOCK_COLUMNS).alias("bucket"), "share", _fuzzy_fields_hash(), values
    )
    return exploded.dropna(subset="value").distinct()


def _bucket_by_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into sub-buckets for the column's value and its single-deletion variants."""
    positions = sequence(lit(1), length(column) + 1)
    sub_buckets = transform(
        positions, lambda pos: xxhash64("bucket", overlay(column, lit(""), pos, 1))
    )
    return df.withColumn("bucket", explode(array_distinct(sub_buckets)))


def _find_one_edit_pairs(
    members: DataFrame, comparable_records: DataFrame
) -> DataFrame:
    """Find pairs in a block with one edit in one field and the other within one edit or null.

    Values one edit apart share a deletion variant. Buckets are split by both fields before the
    self-join, so two similar, frequent values don't produce a cross product of their records.
    """
    variants = _bucket_by_deletion_variants(_get_non_blocking_fields(members), "value")
    variants = materialise(variants.withColumn("value", xxhash64("value")), "variants")
    buckets = variants.groupBy("bucket").agg(
        (F.min("value") < F.max("value")).alias("is_mixed")
    )
    candidates = materialise(
        join_skewed(variants, buckets.where("is_mixed"), ["bucket"], "left_semi"),
        "near",
    )

    def pair_within_buckets(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = (
            left.alias("a").join(right.alias("b"), "bucket").where("a.value <> b.value")
        )
        hash_cols = ("a.spelling", "b.spelling")
        return joined.select(
            "a.share",
            least(*hash_cols).alias("low"),
            greatest(*hash_cols).alias("high"),
        )

    rebucketed = _bucket_by_deletion_variants(candidates, "other")
    pairs = (
        pair_within_buckets(rebucketed, rebucketed)
        .union(pair_within_buckets(candidates.where("other IS NULL"), candidates))
        .distinct()
    )
    for side in ("low", "high"):
        pairs = pairs.join(
            comparable_records.select("spelling", "id").toDF(side, f"{side}_id"), side
        )
    return pairs.select(
        "share", least("low_id", "high_id"), greatest("low_id", "high_id")
    )


def _select_comparable_records(members: DataFrame) -> DataFrame:
    """Return the ``id`` and ``spelling`` of the records to compare, and log how many are skipped.

    No model can distinguish identical profiles that are too numerous to be one person, so only one
    representative is kept.
    """
    max_match_rates = members.groupBy("patient_id", "for_training", "fields").agg(
        F.max("share").alias("best")
    )
    retained_id = when(col("best") >= MIN_BLOCK_MATCH_RATE, col("patient_id"))
    deduplicated = max_match_rates.groupBy("for_training", "fields", retained_id).agg(
        F.min("patient_id").alias("id"), (count("*") - 1).alias("others")
    )
    comparable_records, skipped_count = materialise_with_metric(
        deduplicated.select("id", _fuzzy_fields_hash(), "others"),
        "compared",
        zeroifnull(F.sum("others")),
    )
    level = logging.WARNING if skipped_count else logging.INFO
    log.log(
        level,
        "%d records are uncompared: too many others equal them in every field",
        skipped_count,
    )
    return comparable_records


def _build_comparison_features() -> dict[str, Column]:
    """Build per-field exact-match, fuzzy-match and null indicators for records ``a`` and ``b``."""
    indicators = {}
    for name in (*_FUZZY_MATCH_FIELDS, *_EXACT_MATCH_FIELDS):
        a = col("a.fields")[name]
        b = col("b.fields")[name]
        indicators[f"{name}_agrees"] = a == b
        indicators[f"{name}_unknown"] = a.isNull() | b.isNull()
        if name in _FUZZY_MATCH_FIELDS:
            indicators[f"{name}_similar"] = levenshtein(a, b, 1) >= 0
    return {
        name: zeroifnull(indicator.cast("double"))
        for name, indicator in indicators.items()
    }


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Generate candidate duplicate pairs with their comparison ``features``."""
    members = _assign_blocks(records)
    members = materialise(
        join_skewed(
            members, _estimate_block_match_rates(members), _BLOCK_COLUMNS, "inner"
        ),
        "blocked",
    )
    has_high_match_rate = col("share") >= MIN_BLOCK_MATCH_RATE
    pairs = _generate_all_pairs(members.where(has_high_match_rate)).union(
        _find_sorted_neighbour_pairs(members.where(~has_high_match_rate))
    )
    pairs = pairs.union(
        _find_one_edit_pairs(
            members.where(~has_high_match_rate), _select_comparable_records(members)
        )
    )
    pairs = pairs.groupBy("patient_id_a", "patient_id_b").agg(
        F.max("share").alias("share")
    )
    for side in "ab":
        side_records = records.select("patient_id", struct("*")).toDF(
            f"patient_id_{side}", side
        )
        pairs = pairs.join(side_records, f"patient_id_{side}")
    return pairs.select(
        "patient_id_a",
        "patient_id_b",
        "a.for_training",
        (col("a.person_id") == col("b.person_id")).alias("is_true_pair"),
        array("share", *_build_comparison_features().values()).alias("features"),
    )


def predict_duplicate_pairs(records: DataFrame, model_path: str) -> DataFrame:
    """Return the pairs of held-out ``profiles`` with a match probability of at least 0.5."""
    pairs = materialise(candidate_pairs(records), "candidate-pairs")
    pairs = pairs.withColumn("vector", array_to_vector(col("features")))
    training = pairs.where("for_training")
    held_out = pairs.where("NOT for_training")
    if training.select("is_true_pair").distinct().count() == 2:
        estimator = LogisticRegression(featuresCol="vector", regParam=0.001, tol=1e-4)
        examples = training.withColumn("label", col("is_true_pair").cast("double"))
        model = fit_and_save(estimator, examples, model_path)
        held_out = model.transform(held_out)
        score = vector_to_array(col("probability"))[1]
    else:
        # Training requires both classes, so fall back to the block match rate.
        score = col("features")[0]
    scored = held_out.withColumn("score", F.round(score, DECIMALS)).where(
        "score >= 0.5"
    )
    return scored.select("patient_id_a", "patient_id_b", "score", "is_true_pair")


def evaluate(pairs: DataFrame, records: DataFrame) -> dict[str, float | None]:
    """Log and return the held-out precision and recall of ``predict_duplicate_pairs``."""
    records_per_person = records.where("NOT for_training").groupBy("person_id").count()
    (actual_positives,) = records_per_person.agg(
        F.sum(_pair_count(col("count")))
    ).first()
    predicted_positives, true_positives = pairs.agg(
        count("*"), count_if("is_true_pair")
    ).first()
    metrics = {
        "precision": (
            true_positives / predicted_positives if predicted_positives else None
        ),
        "recall": true_positives / actual_positives if actual_positives else None,
    }
    log.info("%d probable duplicates: %s", predicted_positives, metrics)
    return metrics
