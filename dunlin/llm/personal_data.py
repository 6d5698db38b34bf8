"""PII detection and masking for email addresses, IP addresses, card numbers, phone numbers and secrets.

Regex patterns match the standard formats. A character-level tagger also runs on every text to catch what they miss:
keys and access tokens, "name [at] host [dot] org", IPv6 addresses and phone numbers without a country code.
"""

import random
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.personal_examples import generate_synthetic_mention
from dunlin.llm.personal_patterns import (
    TAGGED_KINDS,
    Span,
    fails_validation,
    pattern_spans,
)
from dunlin.llm.tables import sample_by_hash
from dunlin.llm.tagger import TaggedSpan, Tagger, to_symbols, train_tagger
from dunlin.llm.texts import concat_code_points, make_text_udf

CONFIDENCE_THRESHOLD = 0.9

# A text window and its per-character tags: 0 outside a span, otherwise the 1-based index of the span's kind.
Example = tuple[str, bytes]

_SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, by_pattern boolean, confidence double>>"
# Examples per training step: with a labelled span, with no span, and with a synthetic mention.
_LABELLED, _PLAIN, _PLANTED = 6, 14, 44
# Delimiters inserted before and after a synthetic mention.
_MENTION_PREFIXES = (" ", " ", " ", "\n", ": ", " (")
_MENTION_SUFFIXES = (" ", " ", ". ", ", ", "\n", ") ", "! ", "; ")
# Uppercase the context of some mentions so the tagger does not mistake uppercase words for keys.
_UPPERCASE_RATE = 0.08
# Fallback context for synthetic mentions when the corpus provides none.
_DEFAULT_BACKGROUND_TEXT = "Please write to us, or call the office at any time of the day. We look at all mail."
# Matches the remainder of a word or grouped number, scanning outward from a span boundary.
_WORD_TAIL_PATTERN = re.compile(r"(?:[A-Za-z0-9]|[.-](?=[0-9]))*+")


def train_personal_data_tagger(
    docs: DataFrame,
    spans: Column | None = None,
    sample_size: int = 2000,
    max_examples: int = 100_000,
    width: int = 80,
    steps: int = 1400,
) -> Tagger:
    """Train a tagger on about ``sample_size`` texts, split into ``width``-character windows that cover every span.

    ``spans`` is an array of (``kind``, ``start``, ``end``) per ``text``; by default the regex patterns supply labels.
    At most ``max_examples`` distinct windows are collected to the driver regardless of text length, prioritising those
    with a span. Windows without spans also serve as context for synthetic mentions and hard negatives. Null and empty
    texts, null spans and unknown kinds are ignored. If there is no text, training uses only synthetic examples.
    """
    input_df = docs.select(
        "text", *([] if spans is None else [spans.alias("spans")])
    ).filter("text != ''")

    def extract_windows(
        batch: pa.Array, labels: pa.Array | None = None
    ) -> list[list[Example]]:
        texts = batch.to_pylist()
        batch_spans = (
            map(pattern_spans, texts)
            if labels is None
            else map(_parse_label_spans, labels.to_pylist())
        )
        return [
            list(extract_training_windows(text, text_spans, width))
            for text, text_spans in zip(texts, batch_spans)
        ]

    windows = F.inline(
        make_text_udf(extract_windows, "array<struct<text string, tags binary>>")(
            *input_df.columns
        )
    )
    sampled_df = (
        sample_by_hash(input_df, sample_size / max(docs.count(), 1))
        .select(windows)
        .distinct()
    )
    table = (
        sampled_df.orderBy(F.hex("tags").rlike("^0*$"), F.xxhash64("text", "tags"))
        .limit(max_examples)
        .toArrow()
    )
    return fit_tagger_on_windows(
        list(zip(table["text"].to_pylist(), table["tags"].to_pylist())), width, steps
    )


def find_personal_data(
    docs: DataFrame, tagger: Tagger, min_confidence: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Add a ``spans`` column of (``kind``, ``start``, ``end``, ``by_pattern``, ``confidence``) structs.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by kind, in ``TAGGED_KINDS`` order, then by
    start. All regex matches are kept, even where two kinds overlap. A tagger span is expanded to word boundaries and
    added if the mean CRF probability of its kind over its characters is at least ``min_confidence``, unless it overlaps
    a higher-confidence span or fails validation. A null text is treated as empty and has no spans. Each row is
    processed independently and in full, regardless of length or repetition.
    """

    def detect_batch(batch: pa.Array) -> list[list[tuple]]:
        return detect_personal_data_spans(batch.to_pylist(), tagger, min_confidence)

    return docs.withColumn("spans", make_text_udf(detect_batch, _SPANS_SCHEMA)("text"))


def mask_personal_data(
    docs: DataFrame, tagger: Tagger, min_confidence: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder such as ``<email>`` or ``<secret>``.

    Overlapping spans are merged into one placeholder, using the kind of the earliest span. Null texts stay null.
    """

    def mask_batch(batch: pa.Array, is_null: pa.Array) -> list[str | None]:
        texts = batch.to_pylist()
        masked = map(
            _mask_spans,
            texts,
            detect_personal_data_spans(texts, tagger, min_confidence),
        )
        return [
            None if was_null else text
            for text, was_null in zip(masked, is_null.to_pylist())
        ]

    return docs.withColumn(
        "text", make_text_udf(mask_batch, "string")("text", F.isnull("text"))
    )


def detect_personal_data_spans(
    texts: list[str], tagger: Tagger, min_confidence: float = CONFIDENCE_THRESHOLD
) -> list[list[tuple]]:
    """Return the PII spans for each text, as described in ``find_personal_data``."""
    return [
        _reconcile_spans(text, tagged_spans, min_confidence)
        for text, tagged_spans in zip(texts, tagger.spans(texts))
    ]


def extract_training_windows(
    text: str, spans: list[Span], width: int
) -> Iterator[Example]:
    """Yield one or more windows covering each span, followed by the windows that contain no span."""
    rng = random.Random(zlib.crc32(text.encode()))
    tags = _spans_to_tags(text, spans)
    for _, start, end in spans:
        left_context = rng.randint(0, max(0, width - (end - start)))
        for offset in range(max(0, start - left_context), min(end, len(text)), width):
            yield text[offset : offset + width], tags[offset : offset + width].tobytes()
    for offset in range(0, len(text), width):
        if not tags[offset : offset + width].any():
            yield text[offset : offset + width], b""


def fit_tagger_on_windows(windows: Sequence[Example], width: int, steps: int) -> Tagger:
    """Fit a tagger on the windows, augmented with synthetic mentions inserted into those without spans."""
    positives, negatives = (
        [window for window in windows if any(window[1]) == has_span]
        for has_span in (True, False)
    )
    synthetic = _generate_synthetic_examples(
        [text for text, _ in negatives] or [_DEFAULT_BACKGROUND_TEXT],
        _PLANTED * steps // 2,
        width,
    )
    pools = ((positives, _LABELLED), (negatives, _PLAIN), (synthetic, _PLANTED))
    texts, tags = zip(*positives, *negatives, *synthetic)
    symbols = to_symbols(
        concat_code_points([text.ljust(width, "\n") for text in texts])[0]
    ).reshape(len(texts), -1)
    tag_matrix = np.frombuffer(
        b"".join(row.ljust(width, b"\0") for row in tags), np.uint8
    ).reshape(len(texts), -1)
    rng = np.random.default_rng(0)
    offsets = (0, len(positives), len(positives) + len(negatives))
    batch_indices = [
        offset + rng.integers(len(pool), size=(steps, n))
        for offset, (pool, n) in zip(offsets, pools)
        if pool
    ]
    return train_tagger(
        symbols[:, :-1], tag_matrix, len(TAGGED_KINDS) + 1, np.hstack(batch_indices)
    )


def _reconcile_spans(
    text: str, tagged_spans: list[TaggedSpan], min_confidence: float
) -> list[tuple[str, int, int, bool, float]]:
    spans = [(*span, True, 1.0) for span in pattern_spans(text)]
    candidates = [span for span in tagged_spans if span.confidence >= min_confidence]
    if not candidates:
        return spans
    assigned_tags = _spans_to_tags(text, spans)
    reversed_text = text[::-1]
    for span in sorted(candidates, key=lambda span: -span.confidence):
        kind = TAGGED_KINDS[span.tag - 1]
        start = (
            len(text)
            - _WORD_TAIL_PATTERN.match(reversed_text, len(text) - span.start).end()
        )
        end = _WORD_TAIL_PATTERN.match(text, span.end).end()
        confidence = span.confidence * (span.end - span.start) / (end - start)
        if (
            confidence < min_confidence
            or assigned_tags[start:end].any()
            or fails_validation(kind, text[start:end])
        ):
            continue
        assigned_tags[start:end] = span.tag
        spans.append((kind, start, end, False, confidence))
    return sorted(spans, key=lambda span: (TAGGED_KINDS.index(span[0]), span[1]))


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _spans_to_tags(text: str, spans: list[Span]) -> np.ndarray:
    tags = np.zeros(len(text), np.uint8)
    for kind, start, end, *_ in spans:
        tags[start:end] = TAGGED_KINDS.index(kind) + 1
    return tags


def _parse_label_spans(labels: list[dict | None] | None) -> list[Span]:
    spans = (
        (label["kind"], label["start"], label["end"]) for label in labels or [] if label
    )
    return [span for span in spans if span[0] in TAGGED_KINDS and None not in span]


def _generate_synthetic_examples(
    background_texts: list[str], count: int, width: int
) -> list[Example]:
    """Generate training examples by surrounding synthetic mentions with real text."""
    rng, examples = random.Random(0), []
    for _ in range(count):
        mention, spans = generate_synthetic_mention(rng)
        prefix = rng.choice(_MENTION_PREFIXES)
        suffix = rng.choice(_MENTION_SUFFIXES)
        before = (
            rng.choice(background_texts)[
                : rng.randint(0, max(0, width - len(mention) - 4))
            ]
            + prefix
        )
        after = suffix + rng.choice(background_texts) if rng.random() < 0.9 else ""
        if rng.random() < _UPPERCASE_RATE:
            before, after = before.upper(), after.upper()
        tags = bytes(len(before)) + _spans_to_tags(mention, spans).tobytes()
        examples.append(((before + mention + after)[:width], tags[:width]))
    return examples
