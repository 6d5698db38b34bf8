"""Test that the encoded blocks read on every training pass are compact and lossless."""

import numpy as np
import pytest

from dunlin.operators.softmax import _encode_block, _decode_blocks


def test_low_cardinality_columns_use_one_byte_per_row():
    rng = np.random.default_rng(0)
    matrix = np.column_stack(
        [rng.normal(size=(10_000, 4)), np.log1p(rng.integers(0, 40, (10_000, 36)))]
    )
    assert _encode_block(matrix).nbytes < matrix.nbytes / 4


@pytest.mark.parametrize("rows", [0, 1, 256, 257, 3000])
def test_block_round_trip_is_bit_exact(rows):
    indices = np.arange(rows)
    special_values = np.resize([0.0, -0.0, np.nan, np.inf, 5e-324], rows)
    matrix = np.column_stack(
        [
            indices / 7,
            indices % 256 / 3,
            special_values,
            indices % 257 / 3,
            np.ones(rows),
        ]
    )
    (decoded,) = _decode_blocks([_encode_block(matrix)])
    assert decoded.shape == matrix.shape
    assert decoded.tobytes() == matrix.tobytes()
