"""Detect and redact PII using regex patterns combined with a character-level tagger.

The tagger scans the full text in overlapping windows that are decoded in batches. When a window
contains a span, it is decoded again with its neighbours: each character takes its scores from the
window in which it is most central, and a single Viterbi pass covers the merged segment. A span
that crosses a window boundary is therefore neither split nor duplicated.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    concat,
    count,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from carestrata.llm.frames import (
    map_batches,
    text,
    make_text_udf,
    unpack_row_struct,
    row_struct,
)
from carestrata.llm.private_patterns import (
    PII_KINDS,
    Span,
    is_plausible,
    find_pattern_spans,
)
from carestrata.llm.span_examples import (
    EXAMPLE_LENGTH,
    encode_symbols,
    generate_training_batches,
)
from carestrata.llm.tagger import Tagger, train
from carestrata.llm.texts import lengths_to_offsets, offsets_to_segment_ids, sliced
from carestrata.sources.workspace import materialise_with_metric

# Each window is a core with a context margin on both sides. Cores cover the text without overlap.
CORE, MARGIN = 272, 24

_WINDOW_BATCH_SIZE = 1400
_SLICE_BYTES = 1 << 20
_CONTEXT_LENGTH = EXAMPLE_LENGTH // 2
_PII_HINT_PATTERN = re.compile(r"[0-9@]")

# Sample a plain prose excerpt from about one in this many texts.
_PROSE_SAMPLE_INTERVAL = 16

_SPAN_SCHEMA = "kind: string, start: long, end: long"
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]


def label_with_patterns(docs: DataFrame) -> DataFrame:
    """Weakly label an unannotated corpus with the regex patterns, returning (``text``, ``spans``).

    The Luhn check is skipped because a mistyped card number is still PII.
    """

    def label_batch(texts: pa.Array) -> pa.Array:
        spans = [
            find_pattern_spans(doc_text, check_cards=False)
            for doc_text in texts.to_pylist()
        ]
        return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))

    spans = make_text_udf(label_batch, f"array<struct<{_SPAN_SCHEMA}>>")(text())
    return docs.select(text(), spans.alias("spans"))


def _select_valid_spans(
    labels: Sequence[dict | None] | None, text_length: int
) -> list[Span]:
    """Return the valid spans in order, resolving overlaps by earliest start, then longest span."""
    spans = [Span(*map(label.get, Span._fields)) for label in labels or () if label]
    spans = [span for span in spans if None not in span and span.kind in PII_KINDS]
    valid_spans = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if (
            (valid_spans[-1].end if valid_spans else 0)
            <= span.start
            < span.end
            <= text_length
        ):
            valid_spans.append(span)
    return valid_spans


def _extract_excerpts(
    whole: str, spans: list[Span]
) -> Iterator[tuple[str, list[Span]]]:
    """Yield excerpts around each span, one sampled digit or "@", and occasionally plain prose."""
    text_hash = xxhash.xxh3_64_intdigest(whole)
    sample_pos = text_hash // _PROSE_SAMPLE_INTERVAL % (len(whole) + 1)
    anchors = [(span.start, span.end) for span in spans]
    if hint_match := _PII_HINT_PATTERN.search(whole, sample_pos):
        anchors.append((hint_match.start(), hint_match.start() + _CONTEXT_LENGTH))
    if text_hash % _PROSE_SAMPLE_INTERVAL == 0:
        anchors.append((sample_pos, sample_pos))
    starts, ends = np.array([span[1:] for span in spans], int).reshape(-1, 2).T.copy()
    for start, end in anchors:
        start, end = max(start - _CONTEXT_LENGTH, 0), end + _CONTEXT_LENGTH
        overlapping = spans[
            ends.searchsorted(start, "right") : starts.searchsorted(end)
        ]
        if overlapping:
            start, end = min(start, overlapping[0].start), max(end, overlapping[-1].end)
        if end - start <= 4 * EXAMPLE_LENGTH:
            yield whole[start:end], [
                Span(kind, a - start, b - start) for kind, a, b in overlapping
            ]


def _extract_excerpt_batches(batches):
    for batch in sliced(batches):
        excerpts = [
            excerpt
            for doc_text, labels in zip(
                batch["text"].to_pylist(), batch["spans"].to_pylist()
            )
            for excerpt in _extract_excerpts(
                doc_text, _select_valid_spans(labels, len(doc_text))
            )
        ]
        yield {
            "text": [excerpt_text for excerpt_text, _ in excerpts],
            "spans": [spans for _, spans in excerpts],
        }


def fit_tagger(
    labelled_docs: DataFrame,
    max_excerpts: int = 10_000,
    steps: int = 600,
    seed: int = 0,
) -> Tagger:
    """Train a tagger for ``PII_KINDS`` on ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Spark extracts short excerpts from all texts, deduplicates them and samples at most
    ``max_excerpts`` by hash, so the result doesn't depend on partitioning. Spans that are null, of
    an unknown kind or out of bounds are ignored. Without training data, the tagger predicts no spans.
    """
    schema = f"text string, spans array<struct<{_SPAN_SCHEMA}>>"
    excerpts = map_batches(
        labelled_docs.select(text(), "spans"), _extract_excerpt_batches, schema
    ).distinct()
    excerpts, n_excerpts = materialise_with_metric(excerpts, "excerpts", count("*"))
    # Filter before take(); otherwise every task would send up to a full sample of excerpts.
    sample_key = xxhash64(lit(seed), "text", "spans") / 2.0**64 + 0.5
    sample = (
        excerpts.where(sample_key * n_excerpts <= 1.1 * max_excerpts)
        .orderBy(sample_key)
        .take(max_excerpts)
    )
    return train(
        Tagger.untrained(len(PII_KINDS), seed=seed),
        generate_training_batches(sample, 32, seed),
        steps,
    )


def predict_spans(tagger: Tagger, texts: Sequence[str]) -> list[list[Span]]:
    """Run the tagger over each full text and return the predicted spans."""
    lengths = np.array([len(doc_text) for doc_text in texts], np.int64)
    first_windows = lengths_to_offsets(-(-lengths // CORE))
    rows = offsets_to_segment_ids(first_windows)
    offsets = (np.arange(len(rows)) - first_windows[rows]) * CORE
    margin = b" " * MARGIN
    padded = (
        encode_symbols(doc_text) + b" " * (-len(doc_text) % CORE) for doc_text in texts
    )
    buffer = np.frombuffer(margin.join([b"", *padded, margin + b" " * CORE]), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(buffer, CORE + 2 * MARGIN)
    windows = windows[np.arange(len(rows)) * CORE + rows * MARGIN]

    def iter_emissions(inputs: np.ndarray) -> Iterator[np.ndarray]:
        for batch_start in range(0, len(inputs), _WINDOW_BATCH_SIZE):
            yield tagger.emissions(
                inputs[batch_start:][:_WINDOW_BATCH_SIZE].T.astype(np.intp, order="C")
            )

    predictions = [[] for _ in texts]
    has_spans = np.concatenate(
        [np.empty(0, bool), *map(tagger.finds_spans, iter_emissions(windows))]
    )
    if not has_spans.any():
        return predictions

    # Recomputing emissions for these few windows uses far less memory than caching all of them.
    has_previous = offsets > 0
    precedes_span = np.roll(has_spans & has_previous, -1)
    follows_span = np.roll(has_spans, 1) & has_previous
    selected = np.flatnonzero(has_spans | precedes_span | follows_span)
    is_segment_start = (np.diff(selected, prepend=-2) > 1) | ~has_previous[selected]
    segment_offsets = np.append(np.flatnonzero(is_segment_start), len(selected)) * CORE
    core_scores = [
        scores[MARGIN:-MARGIN].transpose(2, 0, 1)
        for scores in iter_emissions(windows[selected])
    ]
    tags = tagger.best_tags(
        np.concatenate(core_scores).reshape(segment_offsets[-1], -1), segment_offsets
    )

    span_starts = np.flatnonzero(tags % 2)
    boundaries = np.append(np.flatnonzero((tags == 0) | (tags % 2 == 1)), len(tags))
    span_lengths = (
        boundaries[np.searchsorted(boundaries, span_starts, "right")] - span_starts
    )
    for span_start, span_length in zip(span_starts.tolist(), span_lengths.tolist()):
        window = selected[span_start // CORE]
        row = rows[window]
        start = int(offsets[window]) + span_start % CORE
        if start < lengths[row]:
            end = min(start + span_length, len(texts[row]))
            predictions[row].append(Span(PII_KINDS[tags[span_start] // 2], start, end))
    return predictions


def _merge_with_pattern_spans(whole: str, tagged: list[Span]) -> list[tuple]:
    spans, covered = [], bytearray(len(whole))
    for span in find_pattern_spans(whole):
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
        spans.append((*span, "pattern"))
    for span in tagged:
        if not any(covered[span.start : span.end]) and is_plausible(whole, span):
            spans.append((*span, "tagger"))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add PII ``spans`` (``kind``, ``start``, ``end``, ``found_by``), sorted by kind and start.

    Offsets are in code points. All regex matches are kept, plus plausible tagger spans that don't
    overlap them. Null and empty texts have no spans, and long texts are not truncated. Identical
    texts get identical spans, regardless of id or duplication. An existing ``spans`` column is
    replaced and other columns are preserved. Empty input produces empty output. Requires no shuffle.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        spans = list(
            map(_merge_with_pattern_spans, texts, predict_spans(tagger, texts))
        )
        return pa.array(
            spans, pa.list_(pa.struct([*_SPAN_FIELDS, ("found_by", pa.string())]))
        )

    spans = make_text_udf(
        detect_spans, f"array<struct<{_SPAN_SCHEMA}, found_by: string>>", _SLICE_BYTES
    )(text())
    return unpack_row_struct(docs.select(row_struct(), spans.alias("spans")), "spans")


def redact_spans(text_col: Column, spans: Column) -> Column:
    """Replace each span with its kind, e.g. ``[EMAIL]``. Overlapping spans are merged."""

    def redact_span(state: Column, span: Column) -> Column:
        gap_text = substring(text_col, state["done"] + 1, span["start"] - state["done"])
        with_placeholder = concat(
            state["text"], gap_text, lit("["), upper(span["kind"]), lit("]")
        )
        redacted = when(span["start"] >= state["done"], with_placeholder).otherwise(
            state["text"]
        )
        return struct(
            redacted.alias("text"), greatest(state["done"], span["end"]).alias("done")
        )

    def to_sortable_struct(span: Column) -> Column:
        start, end = (span[name].cast("int").alias(name) for name in ("start", "end"))
        return struct(
            start, (-span["end"]).alias("longest"), end, span["kind"].alias("kind")
        )

    return aggregate(
        sort_array(transform(spans, to_sortable_struct)),
        struct(lit("").alias("text"), lit(0).alias("done")),
        redact_span,
        lambda state: concat(state["text"], substr(text_col, state["done"] + 1)),
    )
