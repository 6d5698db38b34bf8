"""Line fingerprints: a SimHash split into blocks, and a sketch that gives a lower bound on edit distance.

Each bit of a SimHash (Charikar, 2002) is the majority vote of that bit across the word hashes, so changing a word flips
few bits. Here each distinct word contributes to one of three blocks. Replacing a word affects at most two, so by the
pigeonhole principle, lines that are one edit apart, or whose fingerprints differ in at most two bits, share a block.
"""

from pyspark.sql import DataFrame

from dunlin.operators.frames import summarise, with_sql

# A word is encoded as a hash of this many bits, prefixed by two bits that give longer words smaller values.
WORD_BITS = 20
NUM_BLOCKS = 3
BLOCK_BITS = 32
SKETCH_COLUMNS = tuple(f"sketch{part}" for part in range(4))
REPEAT_SKETCH_COLUMNS = tuple(f"repeats{bit}" for bit in range(4))

# Blocks built from fewer distinct words often collide for unrelated lines.
_MIN_BLOCK_FEATURES = 3
# One long packs the vote counts for the same bit of every block, in lanes wide enough that no line can overflow them.
_LANE_BITS = WORD_BITS + 1


def hash_words_sql(line_expr: str) -> str:
    """Build SQL that splits a line on single spaces and hashes each word, producing the ``words`` array."""
    length_prefix = "greatest(least(5 - shiftright(octet_length(word), 1), 3), 0)"
    word_hash = (
        f"shiftleft({length_prefix}, {WORD_BITS}) | (hash(word) & {2**WORD_BITS - 1})"
    )
    return f"transform(split({line_expr}, ' '), word -> {word_hash})"


def compute_fingerprints(lines_df: DataFrame) -> DataFrame:
    """Return ``n_words``, ``SKETCH_COLUMNS`` and SimHash ``blocks`` per ``node``. A block with too few words is null."""
    words_df = lines_df.selectExpr(
        "node", "n_words", "explode_outer(array_distinct(words)) AS word"
    )
    hashed_df = with_sql(
        words_df,
        ballot="xxhash64(word)",
        lane=f"word % {NUM_BLOCKS} * {_LANE_BITS}",
        mark=f"word % {64 * len(SKETCH_COLUMNS)}",
    )
    vote_aggs = {
        f"votes{bit}": f"sum(shiftleft(shiftright(ballot, {bit}) & 1, lane))"
        for bit in range(BLOCK_BITS)
    }
    build_sketch_sql = (
        "bit_or(if(mark DIV 64 = {}, shiftleft(1L, mark % 64), 0L))".format
    )
    sketch_aggs = {
        name: build_sketch_sql(part) for part, name in enumerate(SKETCH_COLUMNS)
    }
    aggregated_df = summarise(
        hashed_df,
        "node",
        "n_words",
        voters="sum(shiftleft(1L, lane))",
        **vote_aggs,
        **sketch_aggs,
    )

    def build_block_sql(block_idx: int) -> str:
        extract_lane = (
            f"(shiftright({{}}, {block_idx * _LANE_BITS}) & {2**_LANE_BITS - 1})".format
        )
        num_features = extract_lane("voters")
        bit_exprs = (
            f"if({extract_lane(name)} > shiftright({num_features}, 1), {1 << bit}L, 0L)"
            for bit, name in enumerate(vote_aggs)
        )
        return f"if({num_features} >= {_MIN_BLOCK_FEATURES}, {' | '.join(bit_exprs)}, NULL)"

    return aggregated_df.selectExpr(
        "node",
        "n_words",
        *SKETCH_COLUMNS,
        f"array({', '.join(map(build_block_sql, range(NUM_BLOCKS)))}) AS blocks",
    )


def build_block_postings(fingerprints_df: DataFrame) -> DataFrame:
    """Return a (``bucket``, ``node``) posting for each non-null SimHash block."""
    blocks_df = fingerprints_df.selectExpr(
        "node", "posexplode(blocks) AS (number, block)"
    ).filter("block IS NOT NULL")
    return blocks_df.selectExpr(f"block * {NUM_BLOCKS} + number AS bucket", "node")


def edit_lower_bound_sql(left: str, right: str) -> str:
    """Build SQL for a lower bound on the edit distance between two structs of ``n_words`` and ``SKETCH_COLUMNS``.

    Each bit set only in the source line implies a word to delete or replace, and any length deficit requires insertions.
    """

    def build_directed_bound(source: str, target: str) -> str:
        unmatched_bits = " + ".join(
            f"bit_count({source}.{name} & ~{target}.{name})" for name in SKETCH_COLUMNS
        )
        return f"{unmatched_bits} + greatest({target}.n_words - {source}.n_words, 0)"

    return f"greatest({build_directed_bound(left, right)}, {build_directed_bound(right, left)})"


def repeats(lines_df: DataFrame) -> DataFrame:
    """Compute a 64-bin word histogram, as ``REPEAT_SKETCH_COLUMNS``, for each ``node`` made up mostly of repeated words.

    Each bin holds its fraction of the line's words in 64ths, capped at 15, and each of the four longs stores one bit
    plane for all bins. The regular sketch alone gives only a weak bound for such lines.
    """
    repetitive_df = lines_df.filter("2 * size(array_distinct(words)) < n_words")
    bin_frequency = (
        "least(64L * (n_words - size(array_remove(bins, bin))) DIV n_words, 15)"
    )
    # Pass the binned words as a lambda argument so they are computed once rather than once per bin.
    binned_words = "array(transform(words, word -> word % 64))"
    histogram_df = with_sql(
        repetitive_df,
        shares=f"transform({binned_words}, bins -> transform(sequence(0, 63), bin -> {bin_frequency}))[0]",
    )
    build_bits_sql = "transform(shares, (share, bin) -> shiftleft(shiftright(share, {}) & 1, bin))".format
    bit_plane_exprs = (
        f"aggregate({build_bits_sql(bit)}, 0L, (low, bit) -> low | bit) AS {name}"
        for bit, name in enumerate(REPEAT_SKETCH_COLUMNS)
    )
    return histogram_df.selectExpr("node", *bit_plane_exprs)


def repeat_edit_lower_bound_sql(left: str, right: str) -> str:
    """Build SQL for a lower bound like ``edit_lower_bound_sql``, using ``REPEAT_SKETCH_COLUMNS``.

    Every word in a bin that is empty in the other line must be deleted or replaced.
    """

    def build_directed_bound(source: str, target: str) -> str:
        empty_bins = f"~({' | '.join(f'{target}.{name}' for name in SKETCH_COLUMNS)})"
        unmatched_frequency = " + ".join(
            f"{2**bit}L * bit_count({source}.{name} & {empty_bins})"
            for bit, name in enumerate(REPEAT_SKETCH_COLUMNS)
        )
        return f"({unmatched_frequency}) * {source}.n_words DIV 64"

    return f"greatest({build_directed_bound(left, right)}, {build_directed_bound(right, left)})"
