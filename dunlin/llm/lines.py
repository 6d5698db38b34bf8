"""Fuzzy line deduplication across a corpus, using only DataFrame operations.

Normalised lines are first deduplicated exactly. The rest are joined on the pigeonhole blocks of their SimHash and
linked where the edit distance confirms the match. A fingerprint is not guaranteed to find every pair that is several
edits apart, so a search by word segments then handles the lines that are still in different components. Every filter
applied before a comparison is a lower bound on the edit distance, so no similar pair is missed.
"""

import string
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.errors import InputError
from dunlin.llm.line_prints import (
    REPEAT_SKETCH_COLUMNS,
    WORD_BITS,
    build_block_postings,
    edit_lower_bound_sql,
    repeat_edit_lower_bound_sql,
    compute_fingerprints,
    hash_words_sql,
    repeats,
)
from dunlin.llm.line_segments import (
    LARGE_BUCKET_THRESHOLD,
    EditTolerance,
    build_segment_postings,
    telling_words,
)
from dunlin.llm.linking import (
    connected_components,
    cluster_postings,
    join_pair_endpoints,
)
from dunlin.llm.scratch import Scratch, materialize
from dunlin.llm.tables import join_to_documents, pack_row_without_text, row_key
from dunlin.operators.frames import join_lookup, union_by_name, summarise, with_sql

# Computing the edit distance costs line length times the threshold, so smaller thresholds are tried first.
_BANDS = (8, 128, 2048)
# Steps that shuffle word arrays run in batches, each about 1 / _NUM_BATCHES of the corpus.
_NUM_BATCHES = 3
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Matches word separators other than plain spaces. Excluding the most common characters first speeds up matching.
_IRREGULAR_SEPARATOR_PATTERN = (
    f"[[^{string.ascii_lowercase} ]&&[^{_WORD_CHARS}]][^{_WORD_CHARS}]*"
)


class _Candidates(NamedTuple):
    """Candidate search results.

    ``alike`` holds the SimHash pairs, ``mates`` and ``crowds`` the segment postings of small and large buckets, and
    ``suspects`` the lines that any of them reference. ``sketches`` holds the sketch of every line.
    """

    alike: DataFrame
    mates: DataFrame
    crowds: DataFrame
    suspects: DataFrame
    sketches: DataFrame


def deduplicate_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove from each ``text`` the lines that are exact or near duplicates of an earlier line in the corpus.

    Lines are split on ``\\n``, lowercased and compared as sequences of alphanumeric words. Two lines are linked if
    their word-level edit distance is at most ``1 - similarity`` times the longer one's word count. The first occurrence
    in each connected component is kept, ordered by ``doc_id`` (nulls last) and line number.

    Adds ``n_lines`` and ``removed_lines``, the zero-based indices of the removed lines. Lines without words are always
    kept, so a null or empty text is unchanged; a null text has no lines. Lines are never truncated for comparison. Rows
    with the same id and text count as one document, and each gets its result. In scripts written without spaces a whole
    clause counts as one word, so such lines are linked only where whole clauses match. Words are compared by 20-bit
    hashes, so about one changed word in a million is treated as unchanged.
    """
    if not 0 < similarity <= 1:
        raise InputError(f"similarity must be above 0 and at most 1, not {similarity}")
    tolerance = EditTolerance(similarity)
    with Scratch(docs.sparkSession) as scratch:
        # The table of all lines' words is by far the largest, and only the candidate search needs it.
        with Scratch(docs.sparkSession) as search_scratch:
            lines = search_scratch.keep(_get_distinct_lines(docs))
            candidates = _find_candidates(lines, tolerance, scratch)
            first_occurrences = scratch.keep(lines.select("first.key", "first.line_no"))
        near_duplicates = _find_near_duplicate_lines(candidates, tolerance, scratch)
        line_numbers = union_by_name(
            first_occurrences, near_duplicates.selectExpr("key", "line_no AS beaten")
        )
        # A document's lines are spread across all tasks, so partial aggregation before the shuffle would not help.
        kept = summarise(
            line_numbers.repartition("key"),
            "key",
            kept="array_except(collect_list(line_no), collect_list(beaten))",
        )
        return _rebuild_texts(docs, materialize(kept))


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct normalised line with a ``node`` id, its hashed ``words`` and its ``first`` occurrence."""
    keyed_docs = docs.select("doc_id", row_key().alias("key"), "text")
    raw_lines = keyed_docs.select(
        "doc_id",
        "key",
        F.posexplode_outer(F.split("text", "\n")).alias("line_no", "raw"),
    )
    cleaned = raw_lines.withColumn(
        "spaced",
        F.trim(F.regexp_replace(F.lower("raw"), _IRREGULAR_SEPARATOR_PATTERN, " ")),
    )
    normalised = cleaned.selectExpr(
        "if(contains(spaced, '  '), regexp_replace(spaced, '  +', ' '), spaced) AS line",
        "struct(doc_id IS NULL AS nameless, doc_id, key, line_no) AS place",
    )
    # Filter after assigning ids, so the optimiser cannot push the filter down and normalise every line twice.
    distinct_lines = with_sql(
        summarise(normalised, "line", first="min(place)"),
        node="monotonically_increasing_id()",
    )
    return distinct_lines.filter("line != ''").selectExpr(
        "node",
        "first",
        "octet_length(line) - octet_length(replace(line, ' ')) + 1 AS n_words",
        f"{hash_words_sql('line')} AS words",
    )


def _find_candidates(
    lines: DataFrame, tolerance: EditTolerance, scratch: Scratch
) -> _Candidates:
    """Find candidate duplicates by SimHash block and by segment. The result has no lineage back to ``lines``."""
    _, prefilter = _build_edit_limit_exprs(tolerance)
    fingerprints = scratch.keep(compute_fingerprints(lines))
    sketches = fingerprints.drop("blocks")
    simhash_pairs = join_pair_endpoints(
        _build_block_pairs(build_block_postings(fingerprints)), sketches, sketches
    ).filter(prefilter)
    simhash_pairs = scratch.keep(simhash_pairs.select("node", "other"))

    with Scratch(lines.sparkSession) as segment_scratch:
        small_bucket_postings, large_groups = _split_by_bucket_size(
            build_segment_postings(lines, tolerance, segment_scratch), scratch
        )
        segment_postings = scratch.keep(
            _filter_with_candidate_match(
                _deduplicate_buckets(small_bucket_postings).join(sketches, "node"),
                prefilter,
            )
        )
    candidate_batches = (
        scratch.keep(
            _named_in(
                batch, _get_pair_nodes(simhash_pairs), segment_postings, large_groups
            )
        )
        for batch in _split_by_hash(lines, "node", _NUM_BATCHES)
    )
    return _Candidates(
        simhash_pairs,
        segment_postings,
        large_groups,
        union_by_name(*candidate_batches),
        sketches,
    )


def _find_near_duplicate_lines(
    candidates: _Candidates, tolerance: EditTolerance, scratch: Scratch
) -> DataFrame:
    """Return the ``key`` and ``line_no`` of each first occurrence that is not the earliest in its component."""
    simhash_pairs, segment_postings, large_groups, candidate_lines, sketches = (
        candidates
    )
    max_edits, prefilter = _build_edit_limit_exprs(tolerance)
    postings = union_by_name(
        segment_postings,
        _refine_large_buckets(
            large_groups, candidate_lines, sketches, tolerance, prefilter, scratch
        ),
    )
    postings = scratch.keep(
        postings.join(repeats(candidate_lines), "node", "left").fillna(
            0, list(REPEAT_SKETCH_COLUMNS)
        )
    )
    lines_to_compare = _named_in(
        candidate_lines, _get_pair_nodes(simhash_pairs), postings
    )
    encoded_lines = scratch.keep(
        lines_to_compare.selectExpr(
            "node", "n_words", f"{_encode_words_as_chars('words')} AS symbols"
        )
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        within_distance = "levenshtein(a.symbols, b.symbols, {}) >= 0".format
        conditions = [
            *(
                f"({max_edits} > {2 * band} AND {within_distance(band)})"
                for band in _BANDS
            ),
            within_distance(max_edits),
        ]
        return join_pair_endpoints(pairs, encoded_lines, encoded_lines).filter(
            " OR ".join(conditions)
        )

    simhash_components = connected_components(verify_pairs(simhash_pairs), scratch)
    prefilter += f" AND {repeat_edit_lower_bound_sql('a', 'b')} <= {max_edits}"
    roots = cluster_postings(
        postings, prefilter, verify_pairs, scratch, known=simhash_components
    )
    clustered = with_sql(
        candidate_lines.join(roots, "node", "left"), root="coalesce(root, node)"
    ).select("root", "first")
    with_earliest = join_lookup(
        clustered,
        summarise(clustered, "root", earliest="min(first)"),
        "root",
        how="inner",
    )
    return with_earliest.filter("first != earliest").select(
        "first.key", "first.line_no"
    )


def _build_edit_limit_exprs(tolerance: EditTolerance) -> tuple[str, str]:
    """Return SQL for the edit limit between lines ``a`` and ``b``, and for whether their lower bound is within it."""
    max_edits = tolerance.edits("greatest(a.n_words, b.n_words)")
    return max_edits, f"{edit_lower_bound_sql('a', 'b')} <= {max_edits}"


def _get_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(node, other)) AS node")


def _build_block_pairs(postings: DataFrame) -> DataFrame:
    """Pair each ``node`` with the smallest ``other`` node of each shared block, keeping the pair count linear."""
    shared_buckets = summarise(
        postings, "bucket", other="min(node)", size="count(*)"
    ).filter("size > 1")
    return (
        join_lookup(postings, shared_buckets, "bucket", how="inner")
        .filter("node != other")
        .select("node", "other")
        .distinct()
    )


def _refine_large_buckets(
    large_groups: DataFrame,
    lines: DataFrame,
    sketches: DataFrame,
    tolerance: EditTolerance,
    prefilter: str,
    scratch: Scratch,
) -> DataFrame:
    """Return postings, with sketches, in which the similar lines of each large group share a bucket.

    The larger the corpus, the more groups a line belongs to, and each needs a copy of its words. The groups are
    therefore processed in enough batches to keep the words on disk at any one time to a fixed fraction of the corpus.
    """
    with Scratch(lines.sparkSession) as member_scratch:
        members, member_stats = member_scratch.measure(
            large_groups.join(sketches, "node"), words="sum(n_words)"
        )
        (total_words,) = sketches.selectExpr("nvl(sum(n_words), 1)").first()
        batches = _split_by_hash(
            members, "crowd", _NUM_BATCHES * member_stats["words"] // total_words + 1
        )
        return union_by_name(
            *(
                _build_rare_word_postings(batch, lines, tolerance, prefilter, scratch)
                for batch in batches
            )
        )


def _build_rare_word_postings(
    members: DataFrame,
    lines: DataFrame,
    tolerance: EditTolerance,
    prefilter: str,
    scratch: Scratch,
) -> DataFrame:
    """Build postings for ``members``, which holds complete groups. Lines with few distinctive words share a bucket."""
    sketches = members.drop("crowd").distinct()
    # Build the hash table on the narrow side to avoid sorting the word arrays.
    members_with_words = lines.select("node", "words").join(
        members.hint("shuffle_hash"), "node"
    )
    with Scratch(lines.sparkSession) as batch_scratch:
        members_with_words = batch_scratch.keep(members_with_words)
        reference_lines = members_with_words.filter("node = crowd").selectExpr(
            "crowd", "words AS usual"
        )
        postings = telling_words(
            join_lookup(members_with_words, reference_lines, "crowd", how="inner"),
            tolerance,
        )
        small_bucket_postings, large_groups = _split_by_bucket_size(
            batch_scratch.keep(postings.select("bucket", *sketches.columns)),
            batch_scratch,
        )
        large_bucket_postings = large_groups.withColumnRenamed("crowd", "bucket").join(
            sketches, "node"
        )
        return scratch.keep(
            union_by_name(
                _filter_with_candidate_match(small_bucket_postings, prefilter),
                large_bucket_postings,
            )
        )


def _split_by_hash(rows: DataFrame, key: str, num_batches: int) -> list[DataFrame]:
    return [
        rows.filter(f"pmod(xxhash64({key}), {num_batches}) = {batch_index}")
        for batch_index in range(num_batches)
    ]


def _named_in(lines: DataFrame, *tables: DataFrame) -> DataFrame:
    return lines.join(
        union_by_name(*tables).select("node").distinct().hint("shuffle_hash"),
        "node",
        "left_semi",
    )


def _split_by_bucket_size(
    postings: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the postings of small buckets, and each ``node`` of the large buckets with its group id, ``crowd``.

    The group id is the bucket's smallest node. Buckets from the same passage usually share it, so they form one group.
    """
    large_buckets = scratch.keep(
        summarise(postings, "bucket", crowd="min(node)", size="count(*)").filter(
            f"size > {LARGE_BUCKET_THRESHOLD}"
        )
    )
    large_groups = scratch.keep(
        postings.join(large_buckets, "bucket").select("crowd", "node").distinct()
    )
    return postings.join(large_buckets, "bucket", "left_anti"), large_groups


def _deduplicate_buckets(postings: DataFrame) -> DataFrame:
    """Keep one bucket per distinct set of nodes, since near duplicates share many segments."""
    bucket_nodes = summarise(postings, "bucket", nodes="sort_array(collect_list(node))")
    return (
        bucket_nodes.select("nodes")
        .distinct()
        .selectExpr("xxhash64(nodes) AS bucket", "explode(nodes) AS node")
    )


def _filter_with_candidate_match(members: DataFrame, prefilter: str) -> DataFrame:
    join_condition = F.expr(f"a.bucket = b.bucket AND a.node != b.node AND {prefilter}")
    return members.alias("a").join(members.alias("b"), join_condition, "left_semi")


def _encode_words_as_chars(words: str) -> str:
    """Return SQL that encodes each word as one character, so that ``levenshtein`` counts word-level edits."""
    code_point = f"lpad(hex(65536 + word % {2**WORD_BITS}), 8, '0')"
    return f"decode(unhex(array_join(transform({words}, word -> {code_point}), '')), 'UTF-32')"


def _rebuild_texts(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rebuild each text from the ``kept`` lines for its ``key``, plus any lines without words."""
    packed_docs = join_to_documents(pack_row_without_text(docs), kept)
    # Without the generator, the optimiser would inline the split into a later filter and repeat it for every line.
    with_lines = with_sql(packed_docs, lines=r"explode(array(split(text, '\n')))")
    with_line_numbers = with_sql(
        with_lines, numbers="sequence(0, array_size(lines) - 1)"
    )
    has_word = f"lines[number] RLIKE r'[{_WORD_CHARS}]'"
    with_removed = with_sql(
        with_line_numbers,
        removed=f"filter(array_except(numbers, nvl(kept, array())), number -> {has_word})",
    )
    remaining_text = r"array_join(transform(array_except(numbers, removed), number -> lines[number]), '\n')"
    row = (
        F.col("row")
        .withField(
            "text", F.expr(f"if(array_size(removed) > 0, {remaining_text}, text)")
        )
        .withField("n_lines", F.expr("bigint(nvl(array_size(lines), 0))"))
        .withField("removed_lines", F.expr("nvl(removed, array())"))
    )
    return with_removed.select(row.alias("row")).select("row.*")
