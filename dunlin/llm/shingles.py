"""The shingle sets of texts, their MinHash signatures, and their exact comparison, for use inside tasks."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from dunlin.llm.texts import to_utf8_bytes, concat_ranges
from dunlin.operators.arrays import to_matrix

NUM_PERMUTATIONS = 128
# The chance that a pair exactly at the similarity threshold has too few collisions. It falls steeply above that.
MAX_FALSE_NEGATIVE_RATE = 1e-7

_MULTIPLIERS = np.array(
    [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(NUM_PERMUTATIONS)],
    np.uint32,
)
_SHINGLE_BATCH_SIZE = 2048
_HASH_MIX_CONSTANT = np.uint64(0x9E3779B97F4A7C15)


def match_threshold(similarity: float) -> int:
    """The most collisions that can be asked of a pair of this similarity without missing more than ``MISS_RATE``."""
    chances = (
        math.comb(NUM_PERMUTATIONS, hits)
        * similarity**hits
        * (1 - similarity) ** (NUM_PERMUTATIONS - hits)
        for hits in range(NUM_PERMUTATIONS + 1)
    )
    return max(
        1, sum(at_most <= MAX_FALSE_NEGATIVE_RATE for at_most in accumulate(chances))
    )


@dataclass(frozen=True)
class Shingling:
    """Shingles of ``words`` words, the Jaccard ``similarity`` of linked sets, and the ``collisions`` it implies."""

    words: int
    similarity: Fraction
    collisions: int

    @classmethod
    def of(cls, words: int, similarity: float) -> "Shingling":
        """The similarity is taken as the nearest plain fraction, so that 0.8 is exactly four fifths."""
        return cls(
            words,
            Fraction(similarity).limit_denominator(10**6),
            match_threshold(similarity),
        )

    def sign(self, texts: pa.Array) -> list[dict]:
        """For each text its ``n_shingles``, and unless that is 0 its set's ``digest``, ``signature`` and ``sketch``."""
        return [_compute_signature(self._hashes(text)) for text in to_utf8_bytes(texts)]

    def are_similar(self, texts: pa.Array, others: pa.Array) -> list[bool]:
        """For each pair of texts, whether their full sets are linked."""
        verdicts, last_text, second = [], None, set()
        for text, other_text in zip(to_utf8_bytes(texts), to_utf8_bytes(others)):
            if other_text != last_text:
                last_text = other_text
                second = self._set(other_text)
            verdicts.append(self._linked(self._set(text), second))
        return verdicts

    def links_in_tile(self, tile: pa.Table) -> pa.Table:
        """Compare each row that ``asks`` with those that do not. Gives just enough links to connect their ``root``s.

        Pairs are screened in bulk on hashed shingles. One that would join two components is confirmed on its full sets.
        """
        asks = tile["asks"].to_numpy()
        settled = tile["settled"].to_numpy()
        signatures = to_matrix(tile["signature"])
        texts = to_utf8_bytes(tile["text"])
        roots = tile["root"].to_numpy()
        sets = [self._hashes(text) for text in texts]
        sizes = np.array([len(own) for own in sets])
        starts = np.cumsum(sizes) - sizes
        shingles = np.unique(np.concatenate(sets), return_inverse=True)[1]
        owner = np.full(len(shingles), -1)
        joined = roots.copy()
        links = []
        for row in np.flatnonzero(asks):
            mates = np.flatnonzero(
                ~asks & (settled | (roots < roots[row])) & (joined != joined[row])
            )
            mates = mates[
                (signatures[mates] == signatures[row]).sum(axis=1) >= self.collisions
            ]
            if not len(mates):
                continue
            owner[shingles[starts[row] : starts[row] + sizes[row]]] = row
            is_common = (
                owner[shingles[concat_ranges(starts[mates], sizes[mates])]] == row
            )
            common = np.add.reduceat(
                is_common, np.cumsum(sizes[mates]) - sizes[mates], dtype=np.int64
            )
            for mate in mates[self._suffices(common, sizes[mates] + sizes[row])]:
                if joined[mate] != joined[row] and self._linked(
                    self._set(texts[row]), self._set(texts[mate])
                ):
                    joined[joined == joined[row]] = joined[mate]
                    links.append((roots[row], roots[mate]))
        return pa.table(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["root", "other_root"]
        )

    def _linked(self, first: set, second: set) -> bool:
        return self._suffices(len(first & second), len(first) + len(second))

    def _suffices(
        self, common: int | np.ndarray, both_sizes: int | np.ndarray
    ) -> bool | np.ndarray:
        return self.similarity.denominator * common >= self.similarity.numerator * (
            both_sizes - common
        )

    def _set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def _hashes(self, text: bytes) -> np.ndarray:
        """The set as sorted 64-bit hashes."""
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.words, len(words))
        count = len(words) - width + 1
        shingles = hashes[:count]
        for offset in range(1, width):
            shingles = (shingles ^ (shingles >> 29)) * _HASH_MIX_CONSTANT + hashes[
                offset : offset + count
            ]
        shingles = np.sort(shingles)
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def _compute_signature(shingles: np.ndarray) -> dict:
    if not len(shingles):
        return {"n_shingles": 0}
    winners = shingles[:0]
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        rivals = np.concatenate(
            [winners, shingles[start : start + _SHINGLE_BATCH_SIZE]]
        )
        winners = rivals[(_MULTIPLIERS * rivals.astype(np.uint32)).argmin(axis=1)]
    # A minimum is a small number, and those collide by chance. The winner's other half is spread evenly.
    signature = (winners >> 32).astype(np.int32)
    sketch = np.packbits([signature & 1, signature & 2]).view(np.int64).tolist()
    digest = xxhash.xxh3_128_digest(shingles.tobytes())
    return {
        "n_shingles": len(shingles),
        "digest": digest,
        "signature": signature,
        "sketch": tuple(sketch),
    }
