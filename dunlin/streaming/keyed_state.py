"""Running aggregates per key, kept in Spark's state store.

One Python call per invoice would cost far more than the aggregation itself, so keys are hashed into buckets (the
``part`` column) of a few thousand rows, with one state entry per bucket. Hot keys are salted across all buckets
instead. Partial aggregates can be merged, so bucket assignment never affects the result and the number of buckets can
grow between runs.
"""

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dunlin.operators.arrays import register_pickle_by_value
from dunlin.operators.frames import join_lookup, merged, get_shuffle_partitions
from dunlin.sources.store import Release, Store
from dunlin.streaming.batches import process_available

PART_ROWS = 2048

_SAMPLES_PER_TASK = 1000

Reducer = Callable[[pd.DataFrame], pd.DataFrame]


def assign_salt(
    df: DataFrame, key: str, row_id: str, rows_per_bucket: int = PART_ROWS
) -> Column:
    """Return each row's bucket, given all rows received so far in ``df``. A key is hot if it would fill half a task."""
    num_rows = max(df.count(), 1)
    num_tasks = get_shuffle_partitions(df.sparkSession)
    fraction = min(_SAMPLES_PER_TASK * num_tasks / num_rows, 1.0)
    key_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_keys = [
        row[key]
        for row in key_counts.where(
            F.col("count") > fraction * max(num_rows / num_tasks / 2, rows_per_bucket)
        ).collect()
    ]
    bucket_hash = F.when(F.col(key).isin(hot_keys), F.xxhash64(row_id)).otherwise(
        F.xxhash64(key)
    )
    return F.pmod(bucket_hash, F.lit(1 << (num_rows // rows_per_bucket).bit_length()))


def maintain_aggregates(
    stream: DataFrame,
    key: str,
    reduce_fn: Reducer,
    finalize_fn: Callable[[DataFrame], DataFrame],
    store: Store,
    name: str,
) -> DataFrame:
    """Incrementally update the table ``name`` from a stream with a ``part`` column, and return the table.

    ``reduce_fn`` reduces rows with any mix of keys to partial aggregates with the same schema. After each batch,
    ``finalize_fn`` receives the partial aggregates of every changed key from all buckets, and its result replaces the
    rows for those keys.
    """

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        partials = pa.deserialize_pandas(state.get[0]) if state.exists else None
        changed_keys = set()
        for batch in batches:
            partials = reduce_fn(pd.concat([partials, batch], ignore_index=True))
            changed_keys.update(batch[key])
        state.update(
            (pa.serialize_pandas(partials, preserve_index=False).to_pybytes(),)
        )
        yield partials[partials[key].isin(changed_keys)]

    def upsert_batch(updates: DataFrame, release: Release) -> None:
        partials_table = f"{name}_parts"
        release.replace(
            **{partials_table: merged(store.get(partials_table), updates, key, "part")}
        )
        changed_key_partials = join_lookup(
            release.read(partials_table),
            updates.select(key).distinct(),
            key,
            how="left_semi",
        )
        release.replace(
            **{name: merged(store.get(name), finalize_fn(changed_key_partials), key)}
        )

    partials_stream = stream.groupBy("part").applyInPandasWithState(
        update_state,
        stream.schema,
        "rows binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return process_available(partials_stream, store, name, upsert_batch, "update").read(
        name
    )


register_pickle_by_value(__name__)
