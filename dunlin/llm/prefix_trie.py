"""Conversation prefix trie, used to measure how much a prefix cache or tree-structured batching would share.

Implemented as a burst trie (Heinz, Zobel and Williams, 2002). Each conversation is a path of turn ids. The upper trie
nodes are called *heads*. The suffix of a path below its last head is stored in a *container* with the other suffixes
that start with the same turn. A container that exceeds its capacity bursts: it becomes a head, and its suffixes are
split into new containers by their next turn. Each partition then sorts its containers and builds their nodes in one
scan, and the heads aggregate their subtrees. This avoids skew: a common prefix does not send all of its conversations
to a single task.
"""

from collections.abc import Iterable, Iterator
from itertools import count, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dunlin.errors import InputError
from dunlin.llm.scratch import Scratch, materialize
from dunlin.llm.tables import with_group_aggregates
from dunlin.operators.frames import union_by_name, summarise, with_sql

CONTAINER_CAPACITY = 256

_ID_BYTES = 16
# Each pass bursts up to four times as many levels as the previous one, so long shared prefixes need few passes.
_FIRST_LEVELS, _MOST_LEVELS = 2, 512
_NODE_BATCH_SIZE = 8192
_NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves n_tokens saved_tokens ending".split()
_CONTAINER_NODE_SCHEMA = f"{' bigint, '.join(_NODE_COLUMNS)} bigint, heads array<binary>, head_tokens array<bigint>"


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to the ``ending`` of its terminal node."""

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    capacity: int = CONTAINER_CAPACITY,
) -> PrefixTrie:
    """Build a prefix trie of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each distinct prefix of turns is a node, whose members are the conversations with that prefix. A node is keyed by
    ``depth`` and ``conv_id``, its minimum member id, and references its parent by ``parent_conv_id``. ``n_convs``,
    ``n_children`` and ``n_leaves`` count its members, its children and the leaves in its subtree. ``n_tokens`` is the
    size of its last turn according to ``tokens``, an expression over role and text that defaults to the text's UTF-8
    byte length. ``saved_tokens`` is the subtree's total saving from storing each node once instead of once per member.
    ``ending`` is the minimum id of the conversations that end at the node, or null. ``capacity`` is the maximum number
    of suffixes per container and affects only the execution plan.

    Turns are ordered by ``turn``, nulls first, with ties broken by the hash of role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. ``conv_ids``
    may list conversations with no turns, which end at the root. If there are no conversations, there is no root. Turns
    are compared by a 128-bit prefix of the SHA-256 of their role and full text, so texts are never shuffled: each
    conversation is shuffled as a single row of 24 bytes per turn.
    """
    if capacity < 1:
        raise InputError(f"A container must hold at least one suffix, not {capacity}")
    with Scratch(turns.sparkSession) as scratch:
        paths = scratch.keep(
            _build_paths(
                turns, conv_ids, F.octet_length("text") if tokens is None else tokens
            )
        )
        counted_paths = scratch.keep(
            with_group_aggregates(
                paths, "digest", "conv_id", ending="min(conv_id)", n_convs="count(*)"
            )
        )
        assigned_paths = _burst_containers(
            counted_paths.where("conv_id = ending").drop("digest"), capacity, scratch
        )
        container_nodes = scratch.keep(
            _build_container_nodes(assigned_paths.where("length(suffix) > 0"))
        )
        paths_ending_at_heads = assigned_paths.where("length(suffix) = 0").selectExpr(
            "ending", "n_convs", "heads", "sizes AS head_tokens"
        )
        upper_nodes = _build_upper_nodes(
            container_nodes.where("heads IS NOT NULL"), paths_ending_at_heads, scratch
        )
        nodes = union_by_name(
            upper_nodes, container_nodes.where("heads IS NULL")
        ).select(*(F.col(name).cast("bigint") for name in _NODE_COLUMNS))
        return PrefixTrie(
            materialize(nodes), materialize(counted_paths.select("conv_id", "ending"))
        )


def _build_paths(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Column
) -> DataFrame:
    """Return each conversation's concatenated turn ids (``suffix``), their ``digest``, and ``sizes`` by depth."""
    filled_turns = turns.withColumns(
        {name: F.coalesce(name, F.lit("")) for name in ("role", "text")}
    )
    turn_id = F.expr(_hash_sql("concat(octet_length(role), ':', role, text)")).alias(
        "id"
    )
    steps = filled_turns.select(
        "conv_id",
        F.struct("turn", turn_id, tokens.cast("bigint").alias("size")).alias("step"),
    )
    if conv_ids is not None:
        steps = union_by_name(steps, conv_ids.select("conv_id"))
    steps_by_conv = summarise(
        steps.where("conv_id IS NOT NULL"),
        "conv_id",
        steps="sort_array(collect_list(step))",
    )
    paths = steps_by_conv.selectExpr(
        "conv_id",
        "unhex(array_join(transform(steps.id, id -> hex(id)), '')) AS suffix",
        "array_prepend(transform(steps.size, size -> nvl(size, 0)), 0L) AS sizes",
    )
    return with_sql(paths, digest=_hash_sql("suffix"))


def _hash_sql(expr: str) -> str:
    return f"unhex(left(sha2({expr}, 256), {2 * _ID_BYTES}))"


def _burst_containers(paths: DataFrame, capacity: int, scratch: Scratch) -> DataFrame:
    """Split each distinct path into the ``heads`` it traverses from the root and the remaining ``suffix``."""
    pending_df = with_sql(paths, heads="array(binary(''))")
    finished_dfs = []
    for iteration in count():
        levels = min(_FIRST_LEVELS * 4**iteration, _MOST_LEVELS)
        container_id_sql = _hash_sql(
            f"concat(element_at(heads, -1), substring(suffix, 1, level * {_ID_BYTES}))"
        )
        levels_sql = f"array_remove(sequence(0, least({levels}, int(length(suffix) / {_ID_BYTES}))), 0)"
        candidates_df = with_sql(
            pending_df,
            containers=f"transform({levels_sql}, level -> {container_id_sql})",
        )
        exploded_df = candidates_df.selectExpr(
            "conv_id", "explode(containers) AS container"
        )
        # A container is never larger than its parent, so the oversized containers form a prefix of every path.
        oversized_df = with_group_aggregates(
            exploded_df, "container", "conv_id", size="count(*)"
        ).where(f"size > {capacity}")
        burst_df = with_sql(
            candidates_df.join(
                summarise(oversized_df, "conv_id", bursts="int(count(*))"),
                "conv_id",
                "left",
            ).fillna(0, "bursts"),
            heads="concat(heads, slice(containers, 1, bursts))",
            suffix=f"substring(suffix, bursts * {_ID_BYTES} + 1)",
            goes_on=f"bursts = {levels}",
        )
        burst_df, metrics = scratch.measure(
            burst_df.drop("containers", "bursts"), going_on="count_if(goes_on)"
        )
        finished_dfs.append(burst_df.where("NOT goes_on"))
        if not metrics["going_on"]:
            return union_by_name(*finished_dfs)
        pending_df = burst_df.where("goes_on")


def _build_container_nodes(container_paths: DataFrame) -> DataFrame:
    """Build the nodes of all containers. Each container's root has its ancestor ``heads`` instead of a parent id."""
    schema = to_arrow_schema(StructType.fromDDL(_CONTAINER_NODE_SCHEMA))

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch.to_pylist())
        nodes = (
            node
            for _, group in groupby(paths, lambda path: path["container"])
            for node in _iter_container_nodes(group)
        )
        while node_batch := list(islice(nodes, _NODE_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(node_batch, schema)

    keyed_df = with_sql(
        container_paths,
        container=f"concat(element_at(heads, -1), substring(suffix, 1, {_ID_BYTES}))",
    )
    return (
        keyed_df.repartition("container")
        .sortWithinPartitions("container", "suffix")
        .mapInArrow(build_partition_nodes, _CONTAINER_NODE_SCHEMA)
    )


def _iter_container_nodes(sorted_paths: Iterable[dict]) -> Iterator[dict]:
    """Yield one container's nodes from its sorted suffixes. The stack holds only the current suffix's nodes."""
    stack, previous_suffix = [], b""

    def pop_finished_nodes(prefix_length: int) -> Iterator[dict]:
        while len(stack) > prefix_length:
            node, children = stack.pop()
            node["n_children"], node["n_leaves"] = (
                len(children),
                sum(child["n_leaves"] for child in children) or 1,
            )
            node["n_convs"] += sum(child["n_convs"] for child in children)
            node["conv_id"] = min(
                {node["ending"], *(child["conv_id"] for child in children)} - {None}
            )
            child_savings = sum(child["saved_tokens"] for child in children)
            node["saved_tokens"] = (
                child_savings + (node["n_convs"] - 1) * node["n_tokens"]
            )
            yield from (
                child | {"parent_conv_id": node["conv_id"]} for child in children
            )
            if stack:
                stack[-1][1].append(node)
            else:
                yield node | {
                    "heads": path["heads"],
                    "head_tokens": path["sizes"][: node["depth"]],
                }

    for path in sorted_paths:
        yield from pop_finished_nodes(
            _common_prefix_length(previous_suffix, path["suffix"])
        )
        for depth in range(len(path["heads"]) + len(stack), len(path["sizes"])):
            stack.append(
                (
                    {
                        "depth": depth,
                        "n_tokens": path["sizes"][depth],
                        "n_convs": 0,
                        "ending": None,
                    },
                    [],
                )
            )
        stack[-1][0].update(n_convs=path["n_convs"], ending=path["ending"])
        previous_suffix = path["suffix"]
    yield from pop_finished_nodes(0)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(
        np.frombuffer(left, np.uint8, length) != np.frombuffer(right, np.uint8, length)
    )
    return (mismatches[0] if len(mismatches) else length) // _ID_BYTES


def _build_upper_nodes(
    container_roots: DataFrame, paths_ending_at_heads: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the head nodes, plus the container roots with their parent ids filled in.

    Each container, and each path that ends at a head, is exploded into one row per ancestor head. The row with a head's
    minimum ``conv_id`` is its representative (``speaker``). Only the representative propagates that head's contribution
    to its ancestors, which avoids double counting.
    """
    descendants_df = union_by_name(
        container_roots.select(
            "conv_id",
            "n_convs",
            "heads",
            "head_tokens",
            F.struct(*_NODE_COLUMNS).alias("top"),
        ),
        with_sql(paths_ending_at_heads, conv_id="ending"),
    )
    exploded_df = descendants_df.selectExpr(
        "*", "size(heads) - 1 AS lowest", "posexplode(heads) AS (depth, head)"
    )
    exploded_df = with_sql(exploded_df, n_tokens="head_tokens[depth]").drop(
        "heads", "head_tokens"
    )
    bottom_up_window = "OVER (PARTITION BY conv_id ORDER BY depth DESC)"
    contributions_df = with_sql(
        with_group_aggregates(
            exploded_df,
            "head",
            "conv_id",
            speaker="min(conv_id)",
            members="sum(n_convs)",
        ),
        saved=f"nvl(top.saved_tokens, 0) + sum(if(conv_id = speaker, (members - 1) * n_tokens, 0)) {bottom_up_window}",
        brings_child=f"if(depth = lowest, top IS NOT NULL, lag(speaker) {bottom_up_window} = conv_id)",
        above=f"lead(speaker) {bottom_up_window}",
    )
    contributions_df = scratch.keep(contributions_df)
    head_nodes = summarise(
        contributions_df,
        "speaker",
        "depth",
        parent_conv_id="min(above)",
        n_convs="min(members)",
        n_children="count_if(brings_child)",
        n_leaves="nvl(sum(top.n_leaves), 1)",
        n_tokens="min(n_tokens)",
        saved_tokens="sum(saved)",
        ending="min(if(depth = lowest, ending, NULL))",
    )
    linked_roots = contributions_df.where("depth = lowest AND top IS NOT NULL").select(
        "top.*", "speaker"
    )
    return union_by_name(
        head_nodes.withColumnRenamed("speaker", "conv_id"),
        with_sql(linked_roots, parent_conv_id="speaker"),
    )
