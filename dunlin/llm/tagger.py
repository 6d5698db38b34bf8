"""A character-level tagger in NumPy: a bidirectional LSTM with a linear-chain CRF layer (Huang, Xu and Yu, 2015).

Tag 0 is "outside". The batch (window) dimension is the last axis, so each recurrent step is a few vectorised operations
on long rows. Both directions are computed in the same step.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from dunlin.llm.texts import concat_code_points, concat_ranges, runs

EMBEDDING_DIM = 8
HIDDEN_DIM = 16
# The model reads the whole window, but only the scores for its centre are kept. The margins, each the length of a long
# mention, provide context and are scored by the adjacent windows.
WINDOW_SIZE = 512
WINDOW_MARGIN = 48

_NON_ASCII, _SYMBOLS = 128, 129
_PADDING = ord("\n")
_WINDOW_BATCH_SIZE = 512


class TaggedSpan(NamedTuple):
    """A span with an exclusive ``end``. ``confidence`` is the mean CRF marginal of ``tag`` over its characters."""

    tag: int
    start: int
    end: int
    confidence: float


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF weights. Self-transitions score 0, as the bias makes them redundant; all others score at most 0."""

    embedding: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, num_tags: int, rng: np.random.Generator) -> "Tagger":
        """Initialise small random weights, with similar embeddings per character class and a forget gate bias of 1."""
        embedding = rng.normal(0, 0.7, (EMBEDDING_DIM, _SYMBOLS))
        for is_in_class in (str.isdigit, str.islower, str.isupper):
            class_symbols = [
                symbol for symbol in range(_NON_ASCII) if is_in_class(chr(symbol))
            ]
            embedding[:, class_symbols] = 0.3 * embedding[
                :, class_symbols
            ] + rng.normal(0, 0.7, (EMBEDDING_DIM, 1))
        recurrent = rng.normal(
            0, 0.25, (2, 4 * HIDDEN_DIM, HIDDEN_DIM + EMBEDDING_DIM + 1)
        )
        recurrent[:, HIDDEN_DIM : 2 * HIDDEN_DIM, -1] = 1
        readout = rng.normal(0, 0.25, (2, num_tags, HIDDEN_DIM))
        transitions = 3 * np.eye(num_tags) - 3
        weights = embedding, recurrent, readout, np.zeros((num_tags, 1)), transitions
        return cls(*(array.astype(np.float32) for array in weights))

    def spans(self, texts: list[str]) -> list[list[TaggedSpan]]:
        """Return the spans of the highest-scoring tag sequence for each text.

        Scores from overlapping windows are merged before decoding, so a span that crosses a window boundary is neither
        duplicated nor split.
        """
        code_points, text_starts = concat_code_points(texts)
        relative_scores = self._gains(to_symbols(code_points), text_starts)
        spans_by_text = [[] for _ in texts]
        for range_start, range_end in zip(
            *_find_candidate_ranges(relative_scores.max(axis=0))
        ):
            emissions = np.insert(
                relative_scores[:, range_start:range_end], 0, 0, axis=0
            ).T
            path = self.best_path(emissions)
            if not any(path):
                continue
            probs = self.marginals(emissions)
            text_index = np.searchsorted(text_starts, range_start, side="right") - 1
            offset = int(range_start - text_starts[text_index])
            for start, end in pairwise(
                np.flatnonzero(np.diff(path, prepend=0, append=0)).tolist()
            ):
                if tag := path[start]:
                    spans_by_text[text_index].append(
                        TaggedSpan(
                            tag,
                            offset + start,
                            offset + end,
                            float(probs[start:end, tag].mean()),
                        )
                    )
        return spans_by_text

    def marginals(self, emissions: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each tag at each step. Takes the same input as ``best_path``."""
        outside_scores = np.where(np.arange(len(self.bias)) == 0, 0, -np.inf)
        scores = np.vstack(
            [
                outside_scores,
                emissions - emissions.max(axis=1, keepdims=True),
                outside_scores,
            ]
        )
        forward, backward, _ = _forward_backward(
            np.exp(scores)[..., None], np.exp(self.transitions.astype(np.float64))
        )
        return np.minimum(forward * backward, 1)[1:-1, :, 0]

    def best_path(self, emissions: np.ndarray) -> list[int]:
        """Run Viterbi decoding on (step, tag) scores, assuming the "outside" tag immediately before and after them."""
        trellis = np.empty_like(emissions)
        trellis[0] = self.transitions[0] + emissions[0]
        for step in range(1, len(emissions)):
            step_scores = (trellis[step - 1][:, None] + self.transitions).max(
                axis=0
            ) + emissions[step]
            trellis[step] = step_scores - step_scores.max()
        path = [0]
        for scores in trellis[::-1]:
            path.append(int((scores + self.transitions[:, path[-1]]).argmax()))
        return path[:0:-1]

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return tag scores (step, tag, window) for symbols (step, window), appending activations to ``cache``."""
        num_steps, num_windows = symbols.shape
        embedded = self.embedding.take(symbols, axis=1)
        inputs = np.ones(
            (2, HIDDEN_DIM + EMBEDDING_DIM + 1, num_windows), embedded.dtype
        )
        scores = np.empty((num_steps, 2, len(self.bias), num_windows), embedded.dtype)
        hidden = inputs[:, :HIDDEN_DIM]
        hidden[:] = cell = np.zeros_like(hidden)
        for step in range(num_steps):
            inputs[0, HIDDEN_DIM:-1], inputs[1, HIDDEN_DIM:-1] = (
                embedded[:, step],
                embedded[:, -1 - step],
            )
            gates = self.recurrent @ inputs
            np.tanh(gates, out=gates)
            # Compute the sigmoid as a scaled and shifted tanh.
            sigmoid_gates = gates[:, : 3 * HIDDEN_DIM]
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            input_gate, forget_gate, output_gate, cell_candidate = _split_gates(gates)
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * cell_candidate
            cell_tanh = np.tanh(cell)
            if cache is not None:
                cache.append((inputs.copy(), gates, prev_cell, cell_tanh))
            np.multiply(output_gate, cell_tanh, out=hidden)
            np.matmul(self.readout, hidden, out=scores[step])
        return scores[:, 0] + scores[::-1, 1] + self.bias

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Tagger"]:
        """Return the loss for ``tags`` (step, window) and a ``Tagger`` holding the gradient of each weight.

        The loss is the CRF negative log-likelihood plus a per-character cross-entropy term. The second term makes the
        emission scores alone predict "outside" for plain text, so little of it needs decoding.
        """
        cache = []
        emissions = self.emissions(symbols, cache)
        crf_loss, grad_emissions, grad_transitions = _crf_gradients(
            emissions, self.transitions, tags
        )
        softmax_loss, grad_softmax = _softmax_gradients(emissions, tags)
        grad_emissions = (grad_emissions + grad_softmax).astype(emissions.dtype)
        grad_scores = np.stack([grad_emissions, grad_emissions[::-1]], axis=1)

        inputs, gates, prev_cell, cell_tanh = map(np.array, zip(*cache))
        grad_gates = self._through_time(
            self.readout.mT @ grad_scores, gates, prev_cell, cell_tanh
        )
        grad_inputs = self.recurrent[:, :, HIDDEN_DIM:-1].mT @ grad_gates
        grad_embedded = (grad_inputs[:, 0] + grad_inputs[::-1, 1]).swapaxes(0, 1)
        return crf_loss + softmax_loss, Tagger(
            np.array(
                [
                    np.bincount(symbols.ravel(), row.ravel(), _SYMBOLS)
                    for row in grad_embedded
                ]
            ),
            (grad_gates @ inputs.mT).sum(axis=0),
            (grad_scores @ (_split_gates(gates)[2] * cell_tanh).mT).sum(axis=0),
            grad_emissions.sum(axis=(0, 2))[:, None],
            grad_transitions,
        )

    def _through_time(
        self,
        grad_output: np.ndarray,
        gates: np.ndarray,
        prev_cell: np.ndarray,
        cell_tanh: np.ndarray,
    ) -> np.ndarray:
        """Backpropagate the output gradients through time and return the gradients of the gate pre-activations."""
        input_gate, forget_gate, output_gate, cell_candidate = _split_gates(gates)
        grad_gates = np.concatenate(
            [
                cell_candidate,
                prev_cell,
                cell_tanh,
                input_gate * (1 - cell_candidate**2),
            ],
            axis=2,
        )
        grad_gates[:, :, : 3 * HIDDEN_DIM] *= (
            2 * gates[:, :, : 3 * HIDDEN_DIM] * (1 - gates[:, :, : 3 * HIDDEN_DIM])
        )
        d_hidden_d_cell = output_gate * (1 - cell_tanh**2)
        hidden_weights_t = self.recurrent[:, :, :HIDDEN_DIM].mT.copy()
        grad_hidden = grad_cell = 0
        for step in reversed(range(len(gates))):
            grad_hidden = grad_hidden + grad_output[step]
            grad_cell = grad_cell + grad_hidden * d_hidden_d_cell[step]
            grad_gates[step] *= np.concatenate(
                [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
            )
            grad_hidden = hidden_weights_t @ grad_gates[step]
            grad_cell = grad_cell * forget_gate[step]
        return grad_gates

    def _gains(self, symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the other tags' scores relative to "outside" at each character. Windows never span two texts."""
        stride = WINDOW_SIZE - 2 * WINDOW_MARGIN
        lengths = np.diff(text_starts)
        windows_per_text = -(-lengths // stride)
        padded_lengths = windows_per_text * stride + WINDOW_MARGIN
        padded_starts = WINDOW_MARGIN + np.cumsum(padded_lengths) - padded_lengths
        padded = np.full(WINDOW_MARGIN + padded_lengths.sum(), _PADDING, np.uint8)
        padded[concat_ranges(padded_starts, lengths)] = symbols
        window_indices = concat_ranges(
            np.zeros_like(windows_per_text), windows_per_text
        )
        window_starts = (
            padded_starts.repeat(windows_per_text)
            + stride * window_indices
            - WINDOW_MARGIN
        )
        valid_mask = (
            np.arange(stride)
            < (lengths.repeat(windows_per_text) - stride * window_indices)[:, None]
        )
        relative_scores = np.empty(
            (len(self.bias) - 1, len(window_starts), stride), np.float32
        )
        for batch_start in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            scores = self.emissions(
                padded[window_starts[batch] + np.arange(WINDOW_SIZE)[:, None]]
            )[WINDOW_MARGIN:-WINDOW_MARGIN]
            relative_scores[:, batch] = (scores[:, 1:] - scores[:, :1]).transpose(
                1, 2, 0
            )
        relative_scores = np.array([row[valid_mask] for row in relative_scores])
        # Force the newline separator after each text to be tagged "outside".
        relative_scores[:, text_starts[1:] - 1] = -1e9
        return relative_scores


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to the tagger's vocabulary: ASCII plus a single symbol for all other characters."""
    return np.minimum(code_points, _NON_ASCII).astype(np.uint8)


def train_tagger(
    symbols: np.ndarray,
    tags: np.ndarray,
    num_tags: int,
    batches: np.ndarray,
    learning_rate: float = 0.03,
) -> Tagger:
    """Train on equal-length examples (rows of ``symbols`` and ``tags``), with one Adam step per row of ``batches``."""
    tagger, (num_steps, batch_size) = (
        Tagger.untrained(num_tags, np.random.default_rng(0)),
        batches.shape,
    )
    weights = list(vars(tagger).values())
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    for step, batch_indices in enumerate(batches, 1):
        grads = list(
            vars(
                tagger.gradients(symbols[batch_indices].T, tags[batch_indices].T)[1]
            ).values()
        )
        clip_scale = 1 / max(
            batch_size, np.sqrt(sum((grad**2).sum() for grad in grads)) / 5
        )
        step_size = (
            learning_rate
            * min(1, 2 - 2 * (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * ((clip_scale * grad) ** 2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        np.fill_diagonal(np.minimum(tagger.transitions, 0, out=tagger.transitions), 0)
    return tagger


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., start : start + HIDDEN_DIM, :]
        for start in range(0, 4 * HIDDEN_DIM, HIDDEN_DIM)
    ]


def _find_candidate_ranges(
    max_relative_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges to decode. Elsewhere the best path is "outside", as a span needs a positive relative score."""
    prefix_sums = np.concatenate(
        [[0], np.cumsum(max_relative_scores, dtype=np.float64)]
    )
    return runs(
        np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        > np.minimum.accumulate(prefix_sums[:-1])
    )


def _softmax_gradients(
    emissions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray]:
    shifted = emissions - emissions.max(axis=1, keepdims=True)
    log_probs = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    observed = _one_hot(tags, emissions.shape[1])
    return float(-(observed * log_probs).sum()), np.exp(log_probs) - observed


def _one_hot(tags: np.ndarray, num_tags: int) -> np.ndarray:
    return (tags[:, None] == np.arange(num_tags)[:, None]).astype(np.float64)


def _forward_backward(
    emission_factors: np.ndarray, transition_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the forward and backward messages, scaled so their product is a marginal probability, and the scales."""
    forward = np.empty_like(emission_factors)
    backward = np.ones_like(emission_factors)
    scales = np.empty_like(emission_factors[:, :1])
    for step in range(len(emission_factors)):
        unnormalised = emission_factors[step] * (
            transition_factors.T @ forward[step - 1] if step else 1
        )
        scales[step] = unnormalised.sum(axis=0)
        forward[step] = unnormalised / scales[step]
    scaled_factors = emission_factors / scales
    for step in reversed(range(len(emission_factors) - 1)):
        backward[step] = transition_factors @ (
            scaled_factors[step + 1] * backward[step + 1]
        )
    return forward, backward, scales


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its emission and transition gradients (expected minus observed counts)."""
    emissions = (emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
    emission_factors = np.exp(emissions)
    transition_factors = np.exp(transitions.astype(np.float64))
    forward, backward, scales = _forward_backward(emission_factors, transition_factors)
    observed = _one_hot(tags, len(transitions))
    observed_transitions = (observed[:-1] @ observed[1:].swapaxes(1, 2)).sum(axis=0)
    expected_transitions = transition_factors * (
        forward[:-1] @ (emission_factors * backward / scales)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (observed * emissions).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        float(loss),
        forward * backward - observed,
        expected_transitions - observed_transitions,
    )
