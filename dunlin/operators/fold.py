"""Apply events to keyed state in strict order, where each event's outcome depends on the preceding events.

Each key's events are split into chunks of bounded length, and every chunk is folded inside the JVM. Almost all keys
have one chunk and finish in a single pass. The chunks of a hot key are folded in parallel, each from a speculative
start state: the initial state plus the changes made by earlier chunks. This repeats until the start states converge, at
which point each chunk starts from the final state of the previous one. Every pass finalises at least one more chunk,
and since events mostly overwrite the state, a few passes are usually enough.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from dunlin.operators.frames import summarise, with_sql
from dunlin.operators.ordered import RangeBlocks, scan_aggregates, with_row_number
from dunlin.sources.workspace import pin

EVENTS_PER_CHUNK = 1000


class FoldResult(NamedTuple):
    """The final ``state`` of every key that had events, and the ``outcome`` of every ``event``."""

    states: DataFrame
    outcomes: DataFrame


def fold_in_order(
    states: DataFrame,
    events: DataFrame,
    key: str,
    order_by: str,
    step_sql: str,
    events_per_chunk: int = EVENTS_PER_CHUNK,
) -> FoldResult:
    """Fold each key's ``event`` structs, sorted by ``order_by``, into its ``state`` struct. Pin ``events`` first.

    ``step_sql`` is a SQL lambda that takes a state and an event and returns a struct of the new ``state`` and a string
    ``outcome``. A key with no existing state starts with all fields null.
    """
    state_type = states.schema["state"].dataType
    fields = state_type.names
    chunked_events = with_sql(
        with_row_number(events, [order_by], [key]),
        chunk=f"(posicion - 1) div {events_per_chunk:d}",
        last_chunk=f"(posicion_total - 1) div {events_per_chunk:d}",
    )
    chunks = summarise(
        chunked_events,
        key,
        "chunk",
        "last_chunk",
        events="sort_array(collect_list(struct(posicion, event))).event",
    )
    initial_state_sql = _struct_sql({name: f"state.{name}" for name in fields})
    fold_sql = f"""aggregate(
        events,
        CAST(struct(start, array()) AS struct<state: {state_type.simpleString()}, outcomes: array<string>>),
        (done, event) -> transform(
            zip_with(array(done.state), array(event), {step_sql}),
            next -> struct(next.state AS state, array_append(done.outcomes, next.outcome) AS outcomes))[0])"""
    folded = pin(
        with_sql(
            with_sql(chunks.join(states, key, "left"), start=initial_state_sql),
            result=fold_sql,
        )
    )

    hot_key_chunks = folded.filter("last_chunk > 0")
    if not hot_key_chunks.isEmpty():
        folded = folded.filter("last_chunk = 0").unionByName(
            _refold_until_consistent(hot_key_chunks, key, fields, fold_sql)
        )
    return FoldResult(
        folded.filter("chunk = last_chunk").select(key, "result.state"),
        folded.selectExpr(
            key, "inline(arrays_zip(events, result.outcomes)) AS (event, outcome)"
        ),
    )


def _struct_sql(fields: dict[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _refold_until_consistent(
    chunks: DataFrame, key: str, fields: list[str], fold_sql: str
) -> DataFrame:
    """Recompute chunks that were folded from a stale start state until none remain."""
    while True:
        speculative = pin(
            with_sql(
                _with_speculative_state(chunks, key, fields),
                start="guess",
                is_stale="NOT (guess <=> start)",
            )
        )
        if speculative.filter("is_stale").isEmpty():
            return chunks
        chunks = pin(
            with_sql(speculative, result=f"if(is_stale, {fold_sql}, result)").select(
                chunks.columns
            )
        )


def _with_speculative_state(
    chunks: DataFrame, key: str, fields: list[str]
) -> DataFrame:
    # Wrap each changed value in an array to distinguish "set to null" from "unchanged".
    changes = {
        f"set_{name}": f"if(result.state.{name} <=> start.{name}, NULL, array(result.state.{name}))"
        for name in fields
    }

    def with_prior_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        forward_filled = scan_aggregates(df, window, latest=list(changes))
        return forward_filled.withColumns(
            {f"was_{name}": F.lag(f"set_{name}").over(window) for name in fields}
        )

    scanned = RangeBlocks(chunks, [key], ["chunk"]).scan(
        with_sql(chunks, **changes), with_prior_changes
    )
    start_state_sql = _struct_sql(
        {name: f"coalesce(was_{name}, array(state.{name}))[0]" for name in fields}
    )
    return scanned.selectExpr(*chunks.columns, f"{start_state_sql} AS guess")
