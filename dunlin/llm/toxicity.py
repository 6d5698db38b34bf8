"""A toxicity classifier: a factorization machine (Rendle, 2010) over the hashed terms of a text.

Every term has a weight and a short vector of latent factors. A text's log odds are the sum of its term weights plus,
for each pair of its terms, the dot product of their factors. This captures interactions that a linear model cannot,
such as an insult together with the mention of a group, while evaluating all pairs in one pass over the terms.

A long text has millions of pairs, nearly all of them harmless. Weights and factors are therefore regularized to exactly
zero unless the labels give enough evidence, so ordinary words do not affect the score however many there are.
"""

import math
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.scratch import Scratch
from dunlin.llm.tables import limit_by_hash
from dunlin.llm.texts import concat_ranges, make_text_udf
from dunlin.operators.frames import union_by_name, summarise, with_sql

THRESHOLD = 0.5
# Word prefixes of these lengths are also terms, so that inflections and compounds share features.
STEM_LENGTHS = (4, 6)

# Chinese and Japanese are written without spaces, so each character is treated as a word.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_WORD = re.compile(rf"[^\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")

_BATCH_SIZE = 256
_WEIGHT_RATE = 0.1
_FACTOR_RATE = 0.03
_BIAS_RATE = 1.0
_MOMENTUM = 0.9
_SCALE_MEMORY = 0.995
_LEAST_SCALE = 1e-3
_INIT_SCALE = 0.03


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The driver collects at most ``sample`` texts of at most ``vocabulary`` indices each.

    ``sample`` caps the labelled documents used for training, half for each label. ``vocabulary`` caps the terms that
    get parameters: a quarter are the most frequent, and the rest those most strongly associated with the label.
    """

    sample: int = 40_000
    vocabulary: int = 4096
    factors: int = 8
    steps: int = 600
    weight_penalty: float = 0.3
    factor_penalty: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``terms`` holds the sorted vocabulary hashes, each with a weight and a row of factors."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        row_indices, term_indices = _find_known_terms(texts, self.terms)
        # Half the squared sum of the factors equals the sum over all pairs, once self-interactions are subtracted.
        linear_weights = self.weights - (self.factors**2).sum(axis=1) / 2
        sums = [
            np.bincount(row_indices, column[term_indices], len(texts))
            for column in (linear_weights, *self.factors.T)
        ]
        return _sigmoid(self.bias + sums[0] + sum(total**2 for total in sums[1:]) / 2)

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of a whole text. Null or empty text scores as having no known terms."""
        return make_text_udf(self.probabilities, "double")(text)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit on the documents whose ``doc_id`` has a ``toxic`` of 0 or 1 in ``labels``, or on a stratified sample.

    The sample depends only on the ids, and is reweighted to the true label proportions. Null ids and labels are
    ignored, and null text is treated as empty. Texts with the same terms are deduplicated within each label. Unless
    both labels occur, nothing can be learned and every text scores the toxic fraction, with add-one smoothing.
    """
    valid_labels = labels.select("doc_id", "toxic").filter("toxic IN (0, 1)").distinct()
    with Scratch(docs.sparkSession) as scratch:
        count_exprs = {"clean": "count_if(toxic = 0)", "toxic": "count_if(toxic = 1)"}
        valid_labels, label_counts = scratch.measure(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
            **count_exprs,
        )
        max_per_label = config.sample // 2
        sampled_labels = F.broadcast(
            union_by_name(
                *(
                    limit_by_hash(
                        valid_labels.filter(f"toxic = {label}"), max_per_label
                    )
                    for label in (0, 1)
                )
            )
        )
        terms_udf = make_text_udf(
            lambda texts: _to_list_array(*hash_terms(texts), len(texts)),
            "array<bigint>",
        )
        texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        labelled = texts.select("toxic", terms_udf("text").alias("terms"))
        examples, example_counts = scratch.measure(labelled.distinct(), **count_exprs)
        if not all(example_counts.values()):
            bias = math.log(
                (example_counts["toxic"] + 1) / (example_counts["clean"] + 1)
            )
            return ToxicityModel(
                np.empty(0, np.int64), np.empty(0), np.empty((0, config.factors)), bias
            )

        terms, penalty_scales = _vocabulary(
            examples, example_counts, config.vocabulary, scratch
        )
        encoded = examples.mapInArrow(
            lambda batches: (_encode_batch(batch, terms) for batch in batches),
            "toxic int, places array<int>",
        )
        table = (
            encoded.orderBy(F.xxhash64("toxic", "places"))
            .limit(config.sample)
            .toArrow()
        )
    class_weights = np.array(
        [max(label_counts[label] / max_per_label, 1) for label in ("clean", "toxic")]
    )
    return ToxicityModel(
        terms, *_fit_factorization_machine(table, class_weights, penalty_scales, config)
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose text scores below ``threshold``."""
    return docs.filter(model.score("text") < threshold)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 32-bit hash of each text's distinct terms: its lowercased words and their stems."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    terms_per_token = [_extract_terms(token) for token in tokens.dictionary.to_pylist()]
    hashes = np.fromiter(
        map(
            xxhash.xxh32_intdigest,
            map(str.encode, chain.from_iterable(terms_per_token)),
        ),
        np.int64,
    )
    counts = np.fromiter(map(len, terms_per_token), np.int64)
    token_ids = tokens.indices.to_numpy()
    row_indices = np.repeat(
        pc.list_parent_indices(token_lists).to_numpy(), counts[token_ids]
    )
    pairs = np.sort(
        row_indices << 32
        | hashes[
            concat_ranges((np.cumsum(counts) - counts)[token_ids], counts[token_ids])
        ]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _extract_terms(token: str) -> list[str]:
    words = _WORD.findall(token.lower())
    return words + [
        f"{word[:length]}-"
        for word in words
        for length in STEM_LENGTHS
        if len(word) >= length
    ]


def _find_known_terms(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _lookup_hashes(*hash_terms(texts), terms)


def _lookup_hashes(
    row_indices: np.ndarray, hashes: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each hash found in the sorted ``terms``."""
    term_indices = np.searchsorted(terms, hashes)
    is_known = np.append(terms, -1)[term_indices] == hashes
    return row_indices[is_known], term_indices[is_known].astype(np.int32)


def _to_list_array(row_indices: np.ndarray, values: np.ndarray, count: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(count + 1)), values
    )


def _encode_batch(batch: pa.RecordBatch, terms: np.ndarray) -> pa.RecordBatch:
    matches = _lookup_hashes(
        pc.list_parent_indices(batch["terms"]).to_numpy(),
        batch["terms"].flatten().to_numpy(),
        terms,
    )
    return pa.record_batch(
        {
            "toxic": batch["toxic"].cast(pa.int32()),
            "places": _to_list_array(*matches, len(batch)),
        }
    )


def _vocabulary(
    examples: DataFrame, example_counts: dict, vocab_size: int, scratch: Scratch
) -> tuple[np.ndarray, np.ndarray]:
    """Select the vocabulary and return its sorted terms, with a multiplier for each term's weight penalty.

    A term's evidence is the log-likelihood ratio of its association with the label. Among n uninformative terms, chance
    alone reaches about log n, so a term with less is penalized proportionally more. The most frequent terms are kept
    regardless of their evidence, because a term may matter only in an interaction.
    """
    toxic = example_counts["toxic"]
    clean = example_counts["clean"]
    postings = examples.selectExpr("toxic", "explode(terms) AS term")
    term_counts = summarise(postings, "term", uses="count(*)", hits="sum(toxic)")
    cells = (
        "hits",
        "uses - hits",
        f"{toxic} - hits",
        f"{clean} - uses + hits",
        toxic + clean,
    )
    margins = ("uses", f"{toxic + clean} - uses", toxic, clean)
    cells_sql, margins_sql = (
        " + ".join(f"({n}) * ln(greatest({n}, 1))" for n in counts)
        for counts in (cells, margins)
    )
    scored_terms, metrics = scratch.measure(
        with_sql(term_counts, evidence=f"{cells_sql} - ({margins_sql})"),
        terms="count(*)",
    )
    candidates = scored_terms.filter("uses > 1")
    num_frequent = vocab_size // 4
    top_terms = (
        candidates.orderBy(F.desc(sort_column), "term").limit(count)
        for sort_column, count in (
            ("uses", num_frequent),
            ("evidence", vocab_size - num_frequent),
        )
    )
    selected = union_by_name(*top_terms).toArrow()
    terms, first_rows = np.unique(selected["term"].to_numpy(), return_index=True)
    evidence = np.maximum(selected["evidence"].to_numpy()[first_rows], 1)
    return terms, np.maximum(math.log(metrics["terms"] + 1) / evidence, 1)


def _fit_factorization_machine(
    examples: pa.Table,
    class_weights: np.ndarray,
    penalty_scales: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the weights, factors and bias using Adam on the log loss, with proximal lasso and group lasso steps."""
    labels = examples["toxic"].to_numpy()
    term_indices = pc.list_flatten(examples["places"]).to_numpy()
    counts = pc.list_value_length(examples["places"]).to_numpy().astype(np.int64)
    offsets = np.cumsum(counts) - counts
    num_examples = len(labels)
    rng = np.random.default_rng(config.seed)
    sample_weights = class_weights[labels] / class_weights[labels].mean()
    weight_penalties = config.weight_penalty * penalty_scales / num_examples
    # A term's gradient noise grows with the square root of its frequency, so the penalty must too to outweigh it.
    factor_penalties = (
        config.factor_penalty
        * np.sqrt(np.bincount(term_indices, minlength=len(penalty_scales)))
        / num_examples
    )

    weights = _GroupLassoParameters(np.zeros((len(penalty_scales), 1)))
    factors = _GroupLassoParameters(
        rng.normal(0, _INIT_SCALE, (len(penalty_scales), config.factors))
    )
    bias = math.log((sample_weights @ labels) / (sample_weights @ (1 - labels)))
    for progress in np.arange(config.steps) / config.steps:
        batch = rng.integers(0, num_examples, _BATCH_SIZE)
        features = np.zeros((_BATCH_SIZE, len(penalty_scales)), np.float32)
        features[
            np.repeat(np.arange(_BATCH_SIZE), counts[batch]),
            term_indices[concat_ranges(offsets[batch], counts[batch])],
        ] = 1
        linear_weights = (
            weights.values - (factors.values**2).sum(axis=1, keepdims=True) / 2
        )
        sums = features @ np.hstack([linear_weights, factors.values])
        probabilities = _sigmoid(bias + sums[:, 0] + (sums[:, 1:] ** 2).sum(axis=1) / 2)
        errors = (
            (probabilities - labels[batch]) * sample_weights[batch] / _BATCH_SIZE
        ).astype(np.float32)[:, None]
        gradients = features.T @ np.hstack([errors, errors * sums[:, 1:]])

        lr_scale = 1 - progress
        # All-zero factors have no gradient, so warm up their penalty to let interactions be learned first.
        factor_gradients = gradients[:, 1:] - gradients[:, :1] * factors.values
        factors.step(
            factor_gradients,
            _FACTOR_RATE * lr_scale,
            factor_penalties * min(2 * progress, 1),
        )
        weights.step(gradients[:, :1], _WEIGHT_RATE * lr_scale, weight_penalties)
        bias -= _BIAS_RATE * lr_scale * float(errors.sum())
    return weights.values[:, 0].astype(float), factors.values.astype(float), bias


class _GroupLassoParameters:
    """One row of parameters per term, whose L2 norm is shrunk towards zero after every optimizer step."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.float32)
        self._steps = 0
        self._velocity = np.zeros_like(self.values)
        self._scale = np.zeros(len(values))

    def step(
        self, gradients: np.ndarray, learning_rate: float, penalties: np.ndarray
    ) -> None:
        self._steps += 1
        self._velocity += (1 - _MOMENTUM) * (gradients - self._velocity)
        mean_squares = (gradients**2).sum(axis=1) / max(gradients.shape[1], 1)
        self._scale += max(1 - _SCALE_MEMORY, 1 / self._steps) * (
            mean_squares - self._scale
        )
        step_sizes = learning_rate / (np.sqrt(self._scale) + _LEAST_SCALE)
        self.values -= step_sizes[:, None] * self._velocity
        norms = np.maximum(
            np.linalg.norm(self.values, axis=1), np.finfo(np.float32).tiny
        )
        self.values *= np.maximum(1 - step_sizes * penalties / norms, 0)[:, None]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
