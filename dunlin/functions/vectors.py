"""Aggregate and distance functions for numeric array columns."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_sum(column: str) -> Column:
    """Aggregate arrays into their element-wise sum, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column))))


def vector_mean(column: str, weight: str | None = None) -> Column:
    """Aggregate arrays into their element-wise mean."""
    return vector_to_array(
        Summarizer.mean(
            array_to_vector(F.col(column)), F.col(weight) if weight else None
        )
    )


def squared_distance_sql(left: str, right: str) -> str:
    """Return SQL for the squared Euclidean distance between two arrays."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> (a - b) * (a - b)), 0D, (total, term) -> total + term)"
