"""Helpers for running NumPy code on a text column, in slices small enough to allocate per-character arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 19

# ASCII whitespace, used as the word delimiter wherever words are runs of any other characters.
WHITE_SPACE = r"\x20\x09-\x0D"


def make_text_udf(
    func: Callable[..., list | np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF over a text column and any extra columns, returning the SQL type ``return_type``.

    ``func`` receives Arrow arrays for a slice of whole texts, with null texts replaced by empty strings, and returns
    one value per row.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        results = (
            func(texts[rows].fill_null(""), *(column[rows] for column in extra_columns))
            for rows in iter_text_slices(texts)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    # Mark the UDF as nondeterministic so the optimiser does not evaluate it again for a filter on its result.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over row slices with about ``SLICE_BYTES`` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    )
    return map(slice, [0, *boundaries.tolist()], [*boundaries.tolist(), len(texts)])


def concat_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each followed by a newline, and their start offsets plus the final end."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return code_points, np.cumsum([0, *(len(text) + 1 for text in texts)])


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, on which ``lower`` and ``split`` handle only ASCII letters and whitespace."""
    return texts.cast(pa.large_binary()).to_pylist()


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
