"""Mix data sources to target weights using only DataFrame operations.

Each source's documents are shuffled into a token stream, which is split into fixed-size blocks. Output slots are
assigned to sources using the van der Corput sequence, so that every contiguous range of the mixture stays close to the
target weights. A source's n-th slot receives its n-th block.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.errors import InputError
from dunlin.llm.scratch import materialize
from dunlin.llm.tables import join_to_documents, pack_one_row_per_key, row_key
from dunlin.llm.texts import WHITE_SPACE
from dunlin.operators.frames import join_lookup, summarise, with_sql
from dunlin.operators.ordered import with_running_totals, with_row_number

_POINTS_PER_BIN = 1024


class MixturePlan:
    """A sampling plan for mixing ``docs`` by ``source``. Tokens are delimited by ASCII whitespace.

    Sources are sorted by code point, nulls last, and assigned ``weights`` round-robin. A total of ``budget`` times the
    corpus token count is allocated by weight. Each source is capped at ``max_epochs`` times its size, and the excess is
    redistributed to the others. Targets are rounded to whole tokens, so one document per source may be truncated.

    Null or blank texts have size 0 and are never sampled. Long texts span multiple blocks. Duplicate rows and rows with
    a null id each count as a document. The result is deterministic for the same rows and ``seed``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Sequence[float] = (5, 2, 1),
        budget: float = 1.0,
        max_epochs: float = 3,
        block_tokens: int = 2048,
        seed: int = 0,
    ):
        if min(*weights, budget, max_epochs, block_tokens) <= 0:
            raise InputError(
                "The weights, budget, epochs and block size of a mix must be positive"
            )
        self._docs = docs
        self._max_epochs = max_epochs
        self._block = block_tokens
        doc_sizes = docs.select(
            "doc_id",
            row_key().alias("key"),
            _source_join_key(),
            _count_tokens().alias("size"),
        )
        self._distinct = distinct_docs = materialize(
            summarise(doc_sizes, *doc_sizes.columns, copies="count(*)")
        )
        source_sizes = summarise(
            distinct_docs, "origin", source_size="sum(size * copies)"
        )
        self._sources = self._with_targets(source_sizes, weights, budget)
        shuffled = with_sql(
            distinct_docs, draw=f"xxhash64({seed}, key)", tokens="size * copies"
        )
        bucket_sql = (
            f"shiftright(draw, {64 - max(1, distinct_docs.count().bit_length() // 2)})"
        )
        doc_offsets = _with_offsets(shuffled, bucket_sql, ["draw", "key"], "tokens")
        exploded = doc_offsets.selectExpr(
            "*", "explode(sequence(0, copies - 1)) AS copy"
        )
        self._placed = join_lookup(
            with_sql(exploded, offset="offset + copy * size"),
            self._sources,
            "origin",
            how="inner",
        )

    def schedule(self) -> DataFrame:
        """Map each ``slot`` (its number in read order) to a source, as ``origin``, and to a ``block`` of that source.

        The first 2^k van der Corput points are exactly the multiples of 2^-k, so mapping them through the cumulative
        block counts gives each source exactly one slot per block. Points beyond the total leave unused slot numbers.
        """
        sources = self._sources.filter("blocks > 0")
        bits = max(1, ((sources.agg(F.sum("blocks")).first()[0] or 1) - 1).bit_length())
        reversed_bits = " | ".join(
            f"shiftleft(shiftright(id, {bit}) & 1, {bits - 1 - bit})"
            for bit in range(bits)
        )
        points = self._docs.sparkSession.range(2**bits).selectExpr(
            "id AS slot", f"{reversed_bits} AS point"
        )
        intervals = sources.selectExpr(
            "origin", "reach - blocks AS low", "reach"
        ).selectExpr(
            "*",
            f"explode(sequence(low DIV {_POINTS_PER_BIN}, (reach - 1) DIV {_POINTS_PER_BIN})) AS bin",
        )
        candidates = with_sql(points, bin=f"point DIV {_POINTS_PER_BIN}").join(
            intervals, "bin"
        )
        assigned = candidates.filter("point >= low AND point < reach").selectExpr(
            "slot", "origin", "1L AS one"
        )
        ranked = _with_offsets(
            assigned, f"shiftright(slot, {bits - bits // 2})", ["slot"], "one"
        )
        return ranked.selectExpr("slot", "origin", "offset AS block")

    def pieces(self) -> DataFrame:
        """Return the document spans in each ``slot``: ``n_tokens`` from ``first_token``, placed at ``position``."""
        doc_epochs = self._placed.filter("size > 0").selectExpr(
            "*", f"explode(sequence(0, {math.ceil(self._max_epochs) - 1})) AS epoch"
        )
        within_quota = with_sql(
            doc_epochs, start="epoch * source_size + offset"
        ).filter("start < quota")
        blocks = with_sql(within_quota, stop="least(start + size, quota)").selectExpr(
            "origin",
            "doc_id",
            "key",
            "copy",
            "size",
            "epoch",
            "start",
            "stop",
            f"explode(sequence(start DIV {self._block}, (stop - 1) DIV {self._block})) AS block",
        )
        scheduled = blocks.join(self.schedule(), ["origin", "block"])
        spans = with_sql(scheduled, begin=f"greatest(start, block * {self._block})")
        return spans.selectExpr(
            "slot",
            f"begin % {self._block} AS position",
            "origin",
            "doc_id",
            "key",
            "copy",
            "size",
            "epoch",
            "begin - start AS first_token",
            f"least(stop, (block + 1) * {self._block}) - begin AS n_tokens",
        )

    def allocation(self) -> DataFrame:
        """Return each document's ``size`` and tokens ``taken``, with its source's ``source_size`` and ``target``."""
        doc_keys = ["origin", "key", "copy"]
        sampled_tokens = summarise(
            self.pieces(), *doc_keys, taken="sum(n_tokens)", first_slot="min(slot)"
        )
        return self._placed.join(sampled_tokens, doc_keys, "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "origin.source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, one row per sampled document and epoch, to be read by ``slot`` and ``position``.

        Adds those two columns, ``epoch``, ``size`` and the token count ``taken``. Partly sampled texts are truncated.
        """
        sample_keys = ["origin", "key", "copy", "size", "epoch"]
        samples = summarise(
            self.pieces(),
            *sample_keys,
            taken="sum(n_tokens)",
            at="min(struct(slot, position))",
        )
        placements = samples.selectExpr(
            "struct(origin, key) AS key",
            "at.slot",
            "at.position",
            "epoch",
            "size",
            "taken",
        )
        docs = self._docs
        join_key = F.struct(_source_join_key(), row_key().alias("key"))
        if not self._distinct.filter("copies > 1").isEmpty():
            # Each duplicate row already has its own samples, so deduplicate to avoid join fan-out.
            docs = pack_one_row_per_key(docs, join_key).select("row.*")
        mixed = join_to_documents(docs, placements, "inner", join_key)
        tokens = F.regexp_extract_all(
            "text", F.lit(rf"\G[{WHITE_SPACE}]*+[^{WHITE_SPACE}]+"), 0
        )
        truncated = F.array_join(F.slice(tokens, 1, F.col("taken").cast("int")), "")
        return mixed.withColumn(
            "text",
            F.when(F.col("taken") < F.col("size"), truncated).otherwise(F.col("text")),
        )

    def _with_targets(
        self, source_sizes: DataFrame, weights: Sequence[float], budget: float
    ) -> DataFrame:
        """Add each source's ``target``, whole-token ``quota``, ``blocks`` and cumulative block count ``reach``."""
        weights_sql = ", ".join(f"{float(weight)}D" for weight in weights)
        numbered = with_row_number(
            materialize(source_sizes),
            ["origin.unnamed", "origin.source"],
            name="number",
        )
        weighted = with_sql(
            numbered,
            weight=f"array({weights_sql})[int((number - 1) % {len(weights)})]",
            most=f"{float(self._max_epochs)}D * source_size",
        )
        targets = weighted.withColumn(
            "target",
            F.least(
                "most", F.col("weight") * _compute_tokens_per_weight(weighted, budget)
            ),
        )
        quotas = with_sql(targets, quota="least(floor(target + 0.5), floor(most))")
        block_counts = with_sql(
            quotas, blocks=f"(quota + {self._block - 1}) DIV {self._block}"
        )
        cumulative = with_running_totals(
            block_counts, [], ["number"], reach=F.col("blocks")
        )
        return materialize(
            cumulative.select(
                "origin", "source_size", "target", "quota", "blocks", "reach"
            )
        )


def _compute_tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the tokens per unit of weight at which the source targets, each capped at ``most``, sum to the budget."""
    rate = 0.0
    while True:
        is_capped = F.col("most") <= F.col("weight") * rate
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("most"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_rate = (
            (budget * total_tokens - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _with_offsets(
    df: DataFrame, bucket_sql: str, order_by: list[str], value_col: str
) -> DataFrame:
    """Add ``offset``, the sum of ``value_col`` over the preceding rows of the same source.

    ``bucket_sql`` must be non-decreasing in ``order_by``. When the bucket count is close to the bucket size, each
    window partition holds at most about the square root of the total row count, however large the source.
    """
    bucketed = with_sql(df, stretch=bucket_sql)
    bucket_offsets = summarise(
        bucketed, "origin", "stretch", total=f"sum({value_col})"
    ).select(
        "origin",
        "stretch",
        _exclusive_running_sum("total", ["origin"], ["stretch"]).alias("stretch_start"),
    )
    offset = F.col("stretch_start") + _exclusive_running_sum(
        value_col, ["origin", "stretch"], order_by
    )
    return (
        bucketed.join(bucket_offsets, ["origin", "stretch"])
        .withColumn("offset", offset)
        .drop("stretch", "stretch_start")
    )


def _exclusive_running_sum(
    value_col: str, partition_by: list[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _source_join_key() -> Column:
    """Return a null-safe join key for the source."""
    return F.expr("struct(source IS NULL AS unnamed, source) AS origin")


def _count_tokens() -> Column:
    return F.coalesce(
        F.regexp_count("text", F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)
    ).cast("bigint")
