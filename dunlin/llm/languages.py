"""Span-level language identification for mixed-language text.

Each word's candidates are restricted to the languages that use its script, then scored by character trigrams. Viterbi
decoding finds the label sequence with the highest total score, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dunlin.errors import InputError
from dunlin.llm.tables import with_struct_fields
from dunlin.llm.texts import concat_code_points, make_text_udf, iter_text_slices

UNDETERMINED = "und"
# Number of trigram hash buckets per language, which keeps the model size independent of the corpus size.
TRIGRAM_BUCKETS = 1 << 16
MAX_LANGUAGES = 256

# (first code point, script) for each Unicode range. A range ends where the next one starts.
_SCRIPT_RANGES = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0700, "other"),
    (0x0750, "arabic"),
    (0x0780, "other"),
    (0x0900, "devanagari"),
    (0x0980, "bengali"),
    (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"),
    (0x0B00, "oriya"),
    (0x0B80, "tamil"),
    (0x0C00, "telugu"),
    (0x0C80, "kannada"),
    (0x0D00, "malayalam"),
    (0x0D80, "sinhala"),
    (0x0E00, "thai"),
    (0x0E80, "lao"),
    (0x0F00, "tibetan"),
    (0x1000, "myanmar"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "ethiopic"),
    (0x13A0, "other"),
    (0x1780, "khmer"),
    (0x1800, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "other"),
    (0x3400, "han"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD800, "other"),
    (0x20000, "han"),
)
_SCRIPTS = sorted({script for _, script in _SCRIPT_RANGES})
# A language is considered to use a script if that script accounts for at least this fraction of its letters.
_MIN_SCRIPT_SHARE = 0.02
# Scores are fixed-point integers with this many points per nat, which makes Viterbi decoding exact.
_POINTS_PER_NAT = 16
_EXCLUDED_SCORE = -(10**8)
# Caps the penalty, in nats, that a single word such as a name or stray token can apply to a language.
_MAX_NATS_PER_WORD = 40
_WORDS_PER_LANE = 64


@dataclass(frozen=True)
class _Words:
    """A tokenized batch of texts: word character ranges and scripts, trigram buckets, and per-text offsets.

    ``bounds`` holds the word offset of each text, followed by the total word count.
    """

    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    trigrams: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, code_point_table: np.ndarray) -> "_Words":
        """Tokenize texts into runs of same-script letters, and hash the trigram centered on each letter to a bucket."""
        code_points, text_starts = concat_code_points(texts.to_pylist())
        letters = np.concatenate(
            [
                code_point_table[:1],
                code_point_table.take(code_points, mode="clip"),
                code_point_table[:1],
            ]
        )
        scripts = (letters >> 24).astype(np.uint8)
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1])
        starts = boundaries[scripts[boundaries + 1] > 0]
        ends = boundaries[scripts[boundaries] > 0]
        hashes = (
            letters[:-2] * np.uint32(0x2C1B3C6D)
            + letters[1:-1] * np.uint32(0x297A2D39)
            + letters[2:]
        )
        trigrams = (
            hashes[scripts[1:-1] > 0]
            * np.uint32(0x9E3779B1)
            // np.uint32(2**32 // TRIGRAM_BUCKETS)
        )
        return cls(
            starts,
            ends,
            scripts[starts + 1] - 1,
            trigrams,
            text_starts,
            np.searchsorted(starts, text_starts),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language fixed-point trigram log probabilities, and a mask of the candidate languages for each script."""

    languages: list[str]
    trigram_points: np.ndarray
    candidates: np.ndarray
    alphabet: np.ndarray

    def label(self, texts: pa.Array, switch_penalty: float) -> list[dict]:
        """Return ``lang_pred``, ``score`` and ``spans`` for each text."""
        words = _Words.of(texts, self.alphabet)
        results = [
            {"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}
            for _ in range(len(texts))
        ]
        if not self.languages or not len(words.starts):
            return results
        letter_offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        scores = self._word_scores(words, letter_offsets[:-1])
        for result, offset, spans in zip(
            results,
            words.text_starts,
            viterbi_decode(
                scores, words.bounds, round(switch_penalty * _POINTS_PER_NAT)
            ),
        ):
            if spans:
                dominant_idx, score = _pick_dominant_language(
                    spans, scores, letter_offsets
                )
                char_spans = [
                    (
                        self.languages[lang_idx],
                        words.starts[start] - offset,
                        words.ends[end - 1] - offset,
                    )
                    for lang_idx, start, end in spans
                ]
                result.update(
                    lang_pred=self.languages[dominant_idx],
                    score=score,
                    spans=char_spans,
                )
        return results

    def _word_scores(self, words: _Words, letter_offsets: np.ndarray) -> np.ndarray:
        """Return a (language, word) score matrix, normalized so that each word's best language scores 0."""
        trigrams = words.trigrams.astype(np.intp)
        letter_scores = (row[trigrams] for row in self.trigram_points)
        totals = np.array(
            [
                np.add.reduceat(points, letter_offsets, dtype=np.int64)
                for points in letter_scores
            ]
        )
        is_candidate = self.candidates[:, words.scripts]
        totals -= totals.max(axis=0, where=is_candidate, initial=np.iinfo(np.int64).min)
        return np.where(
            is_candidate,
            np.maximum(totals, -_MAX_NATS_PER_WORD * _POINTS_PER_NAT),
            _EXCLUDED_SCORE,
        ).astype(np.int32)


def fit_language_model(
    docs_df: DataFrame, most_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model from trigram and script counts over the full ``text`` of every row with a non-null ``lang``.

    Rows are not deduplicated, and tasks emit only aggregated counts. To bound the model size, raises ``InputError`` if
    ``lang`` has more than ``most_languages`` distinct values.
    """
    code_point_table = _build_code_point_table()
    features_per_language = TRIGRAM_BUCKETS + len(_SCRIPTS)
    labelled_df = docs_df.selectExpr("string(lang) AS lang", "text").filter(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    if (
        docs_df.select("lang").dropna().distinct().limit(most_languages + 1).count()
        > most_languages
    ):
        raise InputError(f"The column lang holds more than {most_languages} languages")
    partial_counts_df = labelled_df.mapInArrow(
        lambda batches: _count_trigrams_and_scripts(batches, code_point_table),
        "lang string, cell bigint, n bigint",
    )
    sparse_counts = partial_counts_df.groupBy("lang", "cell").sum("n").toArrow()
    languages = sorted(sparse_counts["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), features_per_language))
    lang_indices = pc.index_in(
        sparse_counts["lang"], pa.array(languages, sparse_counts["lang"].type)
    )
    counts[lang_indices.to_numpy(), sparse_counts["cell"].to_numpy()] = sparse_counts[
        "sum(n)"
    ].to_numpy()
    frequencies = counts / counts[:, :TRIGRAM_BUCKETS].sum(axis=1, keepdims=True)
    # Use the same smoothing for all languages, so an unseen trigram does not favour the one with the least training text.
    log_probs = (
        np.log(frequencies[:, :TRIGRAM_BUCKETS] + 0.1 / TRIGRAM_BUCKETS)
        * _POINTS_PER_NAT
    )
    uses_script = frequencies[:, TRIGRAM_BUCKETS:] >= _MIN_SCRIPT_SHARE
    return LanguageModel(
        languages,
        log_probs.round().astype(np.int16),
        uses_script | ~uses_script.any(axis=0),
        code_point_table,
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = 40.0
) -> DataFrame:
    """Add ``spans`` (``lang``, ``start``, exclusive ``end``), ``lang_pred`` and ``score``, computed on the full text.

    ``lang_pred`` is the language with the most letters, with ties broken alphabetically. ``score`` is its fraction of
    the letters multiplied by its confidence. Each language switch costs ``switch_penalty`` nats. If no language in the
    model uses a script, all languages are candidates for it. Text that is null or has no letters is labelled ``und``
    with score 0 and no spans, as is all text if the model has no languages. Rows are labelled independently.
    """
    return_type = "struct<lang_pred string, score double, spans array<struct<lang string, start bigint, end bigint>>>"
    return with_struct_fields(
        docs_df,
        make_text_udf(lambda texts: model.label(texts, switch_penalty), return_type)(
            "text"
        ),
    )


def viterbi_decode(
    scores: np.ndarray, text_offsets: np.ndarray, penalty: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield the Viterbi path of each text as spans of (language index, start word, exclusive end word).

    A text's words are the columns of ``scores`` between two consecutive ``text_offsets``.
    """
    penalties = np.full(scores.shape[1] + 1, penalty, np.int32)
    penalties[text_offsets] = 0
    path_scores = _viterbi_forward(scores, penalties[:-1])
    # The best path into a language switches from the top-scoring one wherever staying would trail by more than the penalty.
    switch_points = [np.flatnonzero(row < -penalty) + 1 for row in path_scores]
    for text_start, end in zip(text_offsets.tolist(), text_offsets[1:].tolist()):
        spans = []
        while end > text_start:
            lang_idx = int(path_scores[:, end - 1].argmax())
            num_prior_switches = np.searchsorted(switch_points[lang_idx], end)
            start = (
                max(text_start, int(switch_points[lang_idx][num_prior_switches - 1]))
                if num_prior_switches
                else text_start
            )
            spans.append((lang_idx, start, end))
            end = start
        yield spans[::-1]


def _viterbi_forward(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Run the forward pass, returning the best path score per (language, word) relative to the best path at that word.

    Words are split into lanes for vectorization. A lane is recomputed until its initial state equals the final state
    of the previous lane. This converges quickly because the initial state only influences the first few words.
    """
    num_languages, num_words = scores.shape
    padding = -num_words % _WORDS_PER_LANE
    emissions = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(num_languages, -1, _WORDS_PER_LANE)
        .transpose(2, 0, 1)
        .copy()
    )
    switch_scores = -np.pad(penalties, (0, padding)).reshape(-1, _WORDS_PER_LANE).T
    path_scores = np.empty_like(emissions)
    initial_states = np.zeros_like(emissions[0])
    stale_lanes = np.arange(initial_states.shape[1])
    while len(stale_lanes):
        state = initial_states[:, stale_lanes]
        lane_scores = emissions.take(stale_lanes, axis=2)
        for step_scores, switch_score in zip(
            lane_scores, switch_scores[:, stale_lanes]
        ):
            step_scores += np.maximum(state, switch_score)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        path_scores[:, :, stale_lanes] = lane_scores
        stale_lanes = (
            np.flatnonzero(
                (initial_states[:, 1:] != path_scores[-1, :, :-1]).any(axis=0)
            )
            + 1
        )
        initial_states[:, stale_lanes] = path_scores[-1][:, stale_lanes - 1]
    return path_scores.transpose(1, 2, 0).reshape(num_languages, -1)[:, :num_words]


def _pick_dominant_language(
    spans: list[tuple[int, int, int]], scores: np.ndarray, letter_offsets: np.ndarray
) -> tuple[int, float]:
    letter_counts = np.zeros(len(scores))
    for lang_idx, start, end in spans:
        letter_counts[lang_idx] += letter_offsets[end] - letter_offsets[start]
    dominant_idx = int(letter_counts.argmax())
    log_likelihoods = sum(
        scores[:, start:end].sum(axis=1)
        for lang_idx, start, end in spans
        if lang_idx == dominant_idx
    )
    # Each letter appears in three trigrams, so divide by 3 to avoid overcounting the evidence.
    likelihoods = np.exp(
        (log_likelihoods - log_likelihoods.max()) / (3 * _POINTS_PER_NAT)
    )
    return dominant_idx, float(
        letter_counts[dominant_idx]
        / letter_counts.sum()
        * likelihoods[dominant_idx]
        / likelihoods.sum()
    )


def _count_trigrams_and_scripts(
    batches: Iterator[pa.RecordBatch], code_point_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield sparse letter counts per language. ``cell`` indexes the trigram buckets followed by the scripts."""
    counts_by_language = defaultdict(
        lambda: np.zeros(TRIGRAM_BUCKETS + len(_SCRIPTS), np.int64)
    )
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_language[language.as_py()]
            for row_slice in iter_text_slices(texts):
                words = _Words.of(texts[row_slice], code_point_table)
                counts[:TRIGRAM_BUCKETS] += np.bincount(
                    words.trigrams, minlength=TRIGRAM_BUCKETS
                )
                np.add.at(
                    counts[TRIGRAM_BUCKETS:], words.scripts, words.ends - words.starts
                )
    for language, counts in counts_by_language.items():
        feature_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_indices)),
                "cell": feature_indices,
                "n": counts[feature_indices],
            }
        )


def _build_code_point_table() -> np.ndarray:
    """Map each letter to its 1-based script id (top byte) and lowercase code point (low bytes), and non-letters to 0."""
    characters = np.arange(0x40000, dtype=np.uint32).view("U1")
    range_starts, script_names = zip(*_SCRIPT_RANGES)
    script_ids = np.array(
        [_SCRIPTS.index(name) + 1 for name in script_names], np.uint32
    )
    scripts = script_ids.repeat(np.diff([*range_starts, len(characters)]))
    lowercase = np.arange(len(characters), dtype=np.uint32)
    for code_point in np.flatnonzero(np.char.isupper(characters)):
        lowercase[code_point] = ord(chr(code_point).lower()[0])
    return np.where(np.char.isalpha(characters), scripts << 24 | lowercase, 0).astype(
        np.uint32
    )
