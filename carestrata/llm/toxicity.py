"""Score toxicity from the clauses matched by a weighted grammar (see ``abuse_grammar``).

Two components are learned from labels. The first is a lexicon of additional abusive terms in any
language. A word or stem becomes a candidate if it is associated with toxic texts, and is selected
if it is the best-supported candidate in several of them; this excludes harmless words that merely
recur in duplicates of a toxic text. A word with a selected stem is classified as harsh, or as an
insult if the labels support that exact word. The second is the logistic curve that maps a text's
summed clause weights to a probability.

Every labelled text is used, but a group of exact and near duplicates counts as one text throughout.
Otherwise the vocabulary of a large group would dominate the support counts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    exp,
    explode,
    lit,
    log1p,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from carestrata.llm.abuse_grammar import (
    HARSH,
    INSULT,
    OTHER,
    SCOPE_LENGTH,
    SEED_WORDS,
    TRIGGERS,
    build_clause_automaton,
)
from carestrata.llm.frames import (
    map_batches,
    cache_per_worker,
    text,
    make_text_udf,
    unpack_row_struct,
    row_struct,
)
from carestrata.llm.lookups import LookupTable, get_labelled_texts
from carestrata.llm.similarity import find_similarity_classes
from carestrata.llm.texts import (
    Words,
    lengths_to_offsets,
    build_list_array,
    offsets_to_segment_ids,
    ranges,
    slice_by_weight,
    sliced,
    build_struct_array,
    count_distinct_pairs,
    translate_bytes,
)
from carestrata.operators.joins import join_skewed
from carestrata.sources.workspace import materialise, materialise_with_metric

_CLAUSE_END = "."
_WORD_END = " "
_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 64
_CLAUSE_BATCH_SIZE = 4096

# Minimum toxic texts for a term to be a candidate, and minimum votes for it to be selected.
_LEAST_TEXTS, _LEAST_VOTES = 3, 2

# Without labels, a single plain insult scores about 0.5.
_PRIOR_COEFFICIENTS = (-3.0, 4.5)
_PRIOR_STRENGTH = 0.25

_PUNCTUATION_REPLACEMENTS = {
    "’": "'",
    "“": '"',
    "”": '"',
    "„": '"',
    "«": '"',
    "»": '"',
    "¡": " ",
    "¿": " ",
}
_CLAUSE_SCHEMA = "struct<words: string, weight: double>"


def _normalise_byte(byte: int) -> int:
    if chr(byte) in ".!?;\n":
        return ord(_CLAUSE_END)
    return (
        byte if byte >= 0x80 or chr(byte).isalnum() or chr(byte) in "'\"" else ord(" ")
    )


_BYTE_NORMALISATION_TABLE = bytes(map(_normalise_byte, range(256)))


class ToxicityModel(NamedTuple):
    """The learned lexicon (words and stems) and logistic coefficients."""

    insults: tuple[str, ...] = ()
    harsh_stems: tuple[str, ...] = ()
    intercept: float = _PRIOR_COEFFICIENTS[0]
    slope: float = _PRIOR_COEFFICIENTS[1]


def _words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, with quotes and clause terminators as separate words."""
    for mark, replacement in _PUNCTUATION_REPLACEMENTS.items():
        texts = pc.replace_substring(texts, mark, replacement)
    texts = translate_bytes(texts, _BYTE_NORMALISATION_TABLE)
    for mark in (_CLAUSE_END, '"'):
        texts = pc.replace_substring(texts, mark, f" {mark} ")
    words = Words.of(texts)
    return words._replace(vocabulary=pc.utf8_trim(pc.utf8_lower(words.vocabulary), "'"))


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the full words, then one array per stem length (null where a word is too short)."""
    full_words = pc.binary_join_element_wise(words.cast(pa.string()), _WORD_END, "")
    lengths = pc.utf8_length(words).to_numpy()
    stems = (
        pc.if_else(
            lengths >= length, pc.utf8_slice_codeunits(full_words, 0, length), None
        )
        for length in _STEM_LENGTHS
    )
    return [full_words, *stems]


def _find_first_matching_term(words: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the index of each word's first match in ``terms``, or ``len(terms)`` if none."""
    match_indices = pc.index_in(
        pa.concat_arrays(_extract_terms(words)), value_set=terms
    ).fill_null(len(terms))
    return (
        match_indices.to_numpy().reshape(1 + len(_STEM_LENGTHS), len(words)).min(axis=0)
    )


class ClauseMatcher:
    """Extracts the clauses that match the grammar from full texts, along with their weights."""

    def __init__(
        self, insults: tuple[str, ...] = (), harsh_stems: tuple[str, ...] = ()
    ):
        lexicon = {
            word: word_class
            for word_class, words in SEED_WORDS.items()
            for word in words.split()
        }
        lexicon |= dict.fromkeys(insults, INSULT)
        self._listed = pa.array(lexicon, pa.large_string())
        self._listed_classes = np.array([*lexicon.values(), OTHER], np.uint8)
        self._stems = pa.array(harsh_stems, pa.string())
        self._automaton = build_clause_automaton()

    def _classes(self, words: pa.Array) -> np.ndarray:
        classes = self._listed_classes[
            pc.index_in(words, self._listed).fill_null(-1).to_numpy()
        ]
        has_stem = _find_first_matching_term(words, self._stems) < len(self._stems)
        return np.where(has_stem & (classes == OTHER), HARSH, classes)

    def _weights(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute clause weights. ``OTHER`` words beyond all scopes have no effect, so skip them."""
        positions = np.arange(len(symbols))
        in_scope = (
            positions - np.maximum.accumulate(np.where(symbols != OTHER, positions, 0))
            <= SCOPE_LENGTH
        )
        symbols = symbols[in_scope]
        offsets = lengths_to_offsets(in_scope)[offsets]
        starts = offsets[:-1]
        stops = offsets[1:]
        weights = np.zeros(len(offsets) - 1)
        for batch_slice in slice_by_weight(
            np.ones(len(weights), int), _CLAUSE_BATCH_SIZE
        ):
            weights[batch_slice] = self._automaton.weights(
                symbols, starts[batch_slice], stops[batch_slice]
            )
        return weights

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        symbols = self._classes(words.vocabulary)[words.ids]
        is_clause_end = pc.equal(words.vocabulary, _CLAUSE_END).to_numpy(
            zero_copy_only=False
        )[words.ids]
        is_boundary = np.append(is_clause_end, True) | np.append(True, is_clause_end)
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        trigger_positions = np.flatnonzero(np.isin(symbols, TRIGGERS))
        end_indices = np.unique(np.searchsorted(boundaries, trigger_positions, "right"))
        starts = boundaries[end_indices - 1]
        lengths = boundaries[end_indices] - boundaries[end_indices - 1]

        positions = ranges(starts, lengths)
        offsets = lengths_to_offsets(lengths)
        clause_words = words.vocabulary.cast(pa.string()).take(words.ids[positions])
        clauses = build_struct_array(
            words=pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, clause_words), " "
            ),
            weight=self._weights(symbols[positions], offsets),
        )
        return build_list_array(
            clauses, np.searchsorted(words.bounds, starts, "right") - 1, len(texts)
        )


def _match_clauses(spark: SparkSession, model: ToxicityModel) -> Column:
    get_matcher = cache_per_worker(
        spark, ClauseMatcher, model.insults, model.harsh_stems
    )
    match_udf = make_text_udf(
        lambda texts: get_matcher()(texts), f"array<{_CLAUSE_SCHEMA}>"
    )
    return match_udf(text()).alias("clauses")


def _evidence_score() -> Column:
    return log1p(
        aggregate("clauses.weight", lit(0.0), lambda acc, weight: acc + weight)
    )


def _group_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Add a ``group`` id for near duplicates with the same label, and a sample weight ``part``.

    The weight is 1 / group size. A text without such duplicates has a null group and weight 1.
    """
    classes = find_similarity_classes(labelled).where("class_size > 1")
    duplicates = classes.join(labelled.drop("text"), "doc_id")
    duplicates = materialise(
        duplicates.select("doc_id", "label", col("class_id").alias("group")), "copies"
    )
    group_sizes = duplicates.groupBy("group", "label").count().where("count > 1")
    members = join_skewed(duplicates, group_sizes, ["group", "label"], "inner").drop(
        "label"
    )
    members = LookupTable(members, ["doc_id"], "groups")
    candidates, unmatched = members.sift(labelled)
    texts = candidates.join(members.rows, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    # Use decimals so that sums don't depend on row order.
    sample_weight = coalesce(1 / col("count"), lit(1)).cast("decimal(19, 18)")
    return texts.withColumn("part", sample_weight).drop("count")


def _iter_text_term_pairs(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield each term type's distinct text-term pairs as (text indices, term ids, dictionary)."""
    words = _words(texts)
    text_indices, word_ids, _ = count_distinct_pairs(
        offsets_to_segment_ids(words.bounds), words.ids
    )
    for terms in _extract_terms(words.vocabulary):
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.fill_null(-1).to_numpy()[word_ids]
        yield *count_distinct_pairs(
            text_indices[term_ids >= 0], term_ids[term_ids >= 0]
        )[:2], encoded.dictionary


def _explode_terms(texts: DataFrame, *keys: str) -> DataFrame:
    """Return one row per distinct ``term`` in each text, with the text's integer key columns."""

    def explode_batches(batches):
        for batch in sliced(batches):
            for text_indices, term_ids, terms in _iter_text_term_pairs(batch["text"]):
                yield {"term": terms.take(term_ids)} | {
                    key: batch[key].take(text_indices) for key in keys
                }

    schema = ", ".join(["term string", *(f"{key} long" for key in keys)])
    return map_batches(texts.select("text", *keys), explode_batches, schema)


def _count_texts_per_term(labelled: DataFrame) -> DataFrame:
    """Count the ``texts`` containing each ``term``.

    A duplicate group counts as one text containing the union of its members' terms.
    """

    def count_terms(batches):
        for batch in sliced(batches):
            for _, term_ids, terms in _iter_text_term_pairs(batch["text"]):
                yield {"term": terms, "texts": np.bincount(term_ids)}

    ungrouped = labelled.where("group IS NULL").select("text")
    partial_counts = map_batches(ungrouped, count_terms, "term string, texts long")
    group_terms = _explode_terms(
        labelled.where("group IS NOT NULL"), "group"
    ).distinct()
    partial_counts = partial_counts.union(group_terms.select("term", lit(1)))
    return partial_counts.groupBy("term").agg(F.sum("texts").alias("texts"))


def _find_candidate_terms(
    labelled: DataFrame, min_word_precision: float, min_stem_precision: float
) -> DataFrame:
    """Return terms that indicate toxicity, with their toxic (``texts``) and ``clean`` counts."""
    toxic_counts = _count_texts_per_term(labelled.where("label = 1"))
    toxic_counts = toxic_counts.where(
        (col("texts") > 1) & (F.length("term") <= _MAX_TERM_LENGTH)
    )
    clean_counts = _count_texts_per_term(labelled.where("label = 0")).withColumnRenamed(
        "texts", "clean"
    )
    min_precision = when(col("term").endswith(_WORD_END), min_word_precision).otherwise(
        min_stem_precision
    )
    terms = toxic_counts.join(clean_counts, "term", "left").fillna(0)
    return terms.where(col("texts") >= min_precision * (col("texts") + col("clean")))


def _select_terms_by_vote(toxic_texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select terms with enough votes. Each text votes for its best-supported, then longest, term."""
    grouped_texts = toxic_texts.withColumn("group", coalesce("group", "doc_id"))
    eligible_terms = candidates.where(col("texts") >= _LEAST_TEXTS)
    matches = join_skewed(
        _explode_terms(grouped_texts, "doc_id", "group"),
        eligible_terms,
        ["term"],
        "inner",
    )
    sort_key = struct(col("clean") - 2 * col("texts"), -F.length("term"), "term")
    votes = matches.groupBy("doc_id", "group").agg(
        F.min(sort_key)["term"].alias("term")
    )
    vote_counts = votes.groupBy("term").agg(count_distinct("group").alias("votes"))
    return vote_counts.where(col("votes") >= _LEAST_VOTES).select("term")


def _build_lexicon(toxic_texts: DataFrame, candidates: DataFrame) -> ToxicityModel:
    selected_terms = materialise(
        _select_terms_by_vote(toxic_texts, candidates), "adopted"
    )
    is_word = col("term").endswith(_WORD_END)
    terms = array("term", *(substring("term", 1, length) for length in _STEM_LENGTHS))
    word_terms = (
        candidates.where(is_word).select("term", explode(terms)).toDF("word", "term")
    )
    insults = (
        word_terms.join(selected_terms, "term", "left_semi").select("word").distinct()
    )
    return ToxicityModel(
        insults=tuple(
            sorted(word.removesuffix(_WORD_END) for (word,) in insults.collect())
        ),
        harsh_stems=tuple(
            sorted(stem for (stem,) in selected_terms.where(~is_word).collect())
        ),
    )


def _fit_logistic_curve(histogram: np.ndarray) -> tuple[float, float]:
    """Fit the MAP intercept and slope to (evidence, label, count) rows by damped Newton steps."""
    features = np.insert(histogram[:, :1], 0, 1, axis=1)
    labels = histogram[:, 1]
    counts = histogram[:, 2]
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(100):
        predicted = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (counts * (predicted - labels))
        gradient += _PRIOR_STRENGTH * (coefficients - _PRIOR_COEFFICIENTS)
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(2), gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    min_word_precision: float = 0.9,
    min_stem_precision: float = 0.4,
) -> ToxicityModel:
    """Fit a model on all documents labelled 1 (toxic) or 0 in ``labels`` (``doc_id``, ``label``).

    A candidate word or stem must meet the given minimum precision, the fraction of texts containing
    it that are toxic. All candidates are considered for the lexicon. Null and conflicting labels
    are ignored, and exact or near duplicates (see ``find_similarity_classes``) with the same label
    count once. If either class is missing, return the default model: the seed words and fixed
    coefficients.
    """
    reindexed = get_labelled_texts(docs, labels).withColumn(
        "doc_id", monotonically_increasing_id()
    )
    labelled, mean_label = materialise_with_metric(reindexed, "labelled", avg("label"))
    if mean_label in (None, 0, 1):
        return ToxicityModel()
    labelled = _group_near_duplicates(labelled)
    label_counts = dict(
        labelled.groupBy("label").agg(F.round(F.sum("part")).cast("long")).collect()
    )
    base_rate = label_counts[1] / (label_counts[0] + label_counts[1])
    # A term's precision must exceed the base rate, even when most labels are toxic.
    thresholds = (
        max(precision, (1 + 2 * base_rate) / 3)
        for precision in (min_word_precision, min_stem_precision)
    )
    model = _build_lexicon(
        labelled.where("label = 1"),
        materialise(_find_candidate_terms(labelled, *thresholds), "terms"),
    )
    matched = labelled.select("label", "part", _match_clauses(docs.sparkSession, model))
    histogram = (
        matched.groupBy(F.round(_evidence_score(), 2), "label")
        .agg(F.sum("part"))
        .collect()
    )
    intercept, slope = _fit_logistic_curve(np.array(sorted(histogram), float))
    return model._replace(intercept=intercept, slope=slope)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add the matched ``clauses`` (``words``, ``weight``) and a ``score`` from 0 to 1 to each row.

    Null and empty texts have no clauses and get the baseline score for zero evidence. Long texts
    and clauses are not truncated. Identical texts get the same score, regardless of id or frequency.
    Existing ``clauses`` and ``score`` columns are overwritten, and other columns are preserved.
    Empty input produces empty output. No shuffle is required.
    """
    matched = docs.select(row_struct(), _match_clauses(docs.sparkSession, model))
    score = 1 / (1 + exp(-model.intercept - model.slope * _evidence_score()))
    return unpack_row_struct(matched.withColumn("score", score), "clauses", "score")
