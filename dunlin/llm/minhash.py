"""Near-duplicate detection using an inverted-index join on MinHash signatures.

Each (coordinate, value) of a document's signature identifies a posting list, or bucket. Two documents are a candidate
pair if they collide in enough buckets. Such a pair must share a bucket in both documents' prefixes (their shortest
posting lists), so only prefixes are joined. Long lists are skipped, and their collisions are counted by comparing the
two signatures (Li, Lu and Lu, 2008). Candidates are then verified against their full shingle sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.linking import (
    drop_singleton_buckets,
    cluster_postings,
    join_pair_endpoints,
)
from dunlin.llm.scratch import Scratch, materialize
from dunlin.llm.shingles import NUM_PERMUTATIONS, Shingling
from dunlin.llm.tables import pack_one_row_per_key, row_key
from dunlin.llm.texts import make_text_udf
from dunlin.operators.frames import (
    join_lookup,
    narrowed,
    get_shuffle_partitions,
    summarise,
    with_sql,
)

# Approximate upper limits on the number of documents and shingles on each side of a tile.
TILE_DOCUMENTS = 1024
SHINGLES_PER_TILE = 500_000

# The two lowest bits of every coordinate, packed into longs. Stored with each posting to bound a pair's collisions.
_SKETCH_COLUMNS = [
    f"{bit}{part}" for bit in ("low", "high") for part in range(NUM_PERMUTATIONS // 64)
]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    The whole text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    n-grams of ``shingle_words`` words; a shorter document is a single shingle. Documents are linked if the Jaccard
    similarity of their shingle sets is at least ``similarity``. ``component_id`` is the smallest id in the document's
    connected component, and ``kept`` is true for the document with that id.

    Null or blank texts have no shingles and no links. Duplicate rows each get a result row. A document with a null id
    is linked like any other, but is kept only if every id in its group is null.
    """
    components = _assign_components(docs, Shingling.of(shingle_words, similarity))
    return components.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Rows with the same id and text are deduplicated to one.
    """
    components = _assign_components(docs, Shingling.of(shingle_words, similarity))
    canonical_keys = components.filter("key = first.key").select("key").distinct()
    return (
        pack_one_row_per_key(docs, row_key())
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _assign_components(docs: DataFrame, shingling: Shingling) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles`` and its component's canonical document as ``first``."""
    texts = docs.select(row_key().alias("key"), "doc_id", "text")
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.keep(_compute_signatures(texts, shingling))
        nodes = scratch.keep(_deduplicate_shingle_sets(signatures))
        prefixes = scratch.keep(
            _apply_prefix_filter(nodes, shingling.collisions, scratch).join(
                nodes, "node"
            )
        )
        # One byte per value is enough to count collisions: truncation adds rare false matches but never loses one.
        top_bytes_sql = (
            "transform(signature, value -> tinyint(shiftright(value, 24))) AS signature"
        )
        candidate_nodes = prefixes.selectExpr("node", "first.key", top_bytes_sql)
        node_data = scratch.keep(
            summarise(texts, "key", text="first(text)")
            .join(candidate_nodes, "key")
            .drop("key")
        )
        roots = cluster_postings(
            prefixes.selectExpr(
                "explode(prefix) AS bucket", "node", "n_shingles", "sketch.*"
            ),
            _candidate_filter_sql(shingling),
            lambda pairs: _verify_pairs(scratch.keep(pairs), node_data, shingling),
            scratch,
            lambda large_buckets: _link_large_buckets_in_tiles(
                scratch.keep(large_buckets), node_data, shingling
            ),
        )
        clustered = with_sql(
            nodes.select("digest", "node", "first").join(roots, "node", "left"),
            root="nvl(root, node)",
        )
        canonical = join_lookup(
            clustered.drop("first"),
            summarise(clustered, "root", first="min(first)"),
            "root",
        )
        assigned = join_lookup(
            signatures, canonical.select("digest", "first"), "digest"
        )
        return materialize(
            assigned.selectExpr(
                "own.key", "own.doc_id", "n_shingles", "coalesce(first, own) AS first"
            )
        )


def _compute_signatures(texts: DataFrame, shingling: Shingling) -> DataFrame:
    sketch_fields = ", ".join(f"{name} bigint" for name in _SKETCH_COLUMNS)
    schema = f"struct<n_shingles bigint, digest binary, signature array<int>, sketch struct<{sketch_fields}>>"
    doc_ref = F.expr("struct(doc_id IS NULL AS nameless, doc_id, key) AS own")
    return texts.select(
        doc_ref, make_text_udf(shingling.sign, schema)("text").alias("signed")
    ).select("own", "signed.*")


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Create one ``node`` per distinct shingle set, so that exact duplicates are indexed only once."""
    aggregations = {
        name: f"first({name})" for name in ("n_shingles", "signature", "sketch")
    }
    shingle_sets = summarise(
        signatures.filter("n_shingles > 0"), "digest", first="min(own)", **aggregations
    )
    return with_sql(shingle_sets, node="monotonically_increasing_id()")


def _apply_prefix_filter(
    nodes: DataFrame, min_collisions: int, scratch: Scratch
) -> DataFrame:
    """Return each node's buckets, excluding singleton buckets and the ``min_collisions - 1`` largest."""
    postings = nodes.selectExpr(
        "node", "posexplode(signature) AS (coordinate, value)"
    ).selectExpr("node", f"bigint(value) * {NUM_PERMUTATIONS} + coordinate AS bucket")
    # A node's postings are spread across all partitions, so map-side aggregation would not reduce the shuffle.
    by_node = drop_singleton_buckets(postings, scratch).repartition("node")
    node_buckets = summarise(
        by_node, "node", lists="collect_list(struct(length, bucket))"
    )
    return node_buckets.filter(f"size(lists) >= {min_collisions}").selectExpr(
        "node",
        f"slice(sort_array(lists).bucket, 1, size(lists) - {min_collisions - 1}) AS prefix",
    )


def _candidate_filter_sql(shingling: Shingling) -> str:
    """Build a SQL predicate that prunes pairs whose set sizes or sketches differ too much."""
    sketch_distance = " + ".join(
        f"bit_count((a.low{part} ^ b.low{part}) | (a.high{part} ^ b.high{part}))"
        for part in range(NUM_PERMUTATIONS // 64)
    )
    size_columns = "a.n_shingles, b.n_shingles"
    threshold = shingling.similarity
    return (
        f"{threshold.denominator} * least({size_columns}) >= {threshold.numerator} * greatest({size_columns}) "
        f"AND {sketch_distance} <= {NUM_PERMUTATIONS - shingling.collisions}"
    )


def _verify_pairs(
    pairs: DataFrame, node_data: DataFrame, shingling: Shingling
) -> DataFrame:
    """Keep the pairs that have enough signature collisions and meet the Jaccard threshold on their full shingle sets."""
    # Most documents with a prefix share it by chance and are in no pair, so filter first to avoid shuffling their texts.
    endpoints = (
        narrowed(node_data, pairs.selectExpr(f"{column} AS node"))
        for column in ("node", "other")
    )
    collisions_sql = (
        "size(array_remove(zip_with(a.signature, b.signature, (x, y) -> x = y), false))"
    )
    candidates = join_pair_endpoints(pairs, *endpoints).filter(
        f"{collisions_sql} >= {shingling.collisions}"
    )
    return candidates.filter(
        make_text_udf(shingling.are_similar, "boolean")("a.text", "b.text")
    )


def _link_large_buckets_in_tiles(
    buckets: DataFrame, node_data: DataFrame, shingling: Shingling
) -> DataFrame:
    """Find links in large buckets whose members are all near the similarity threshold, making every pair a candidate.

    Each tile compares a block of a bucket's unresolved (not ``settled``) members with a block of all its members.
    Pairs are generated only within a task.
    """
    load_sql = f"greatest(n_shingles / {SHINGLES_PER_TILE}, 1 / {TILE_DOCUMENTS})"
    grid_sizes = summarise(
        buckets,
        "crowd",
        across=f"ceil(sum({load_sql}))",
        down=f"ceil(sum(if(settled, 0, {load_sql})))",
    )
    members = join_lookup(buckets, grid_sizes, "crowd").join(
        narrowed(node_data, buckets.select("node")), "node"
    )
    hash_sql = "array(pmod(xxhash64(node), {}))".format
    replicate_sql = "sequence(0, {} - 1)".format
    with_side = with_sql(
        members, asks="explode(if(settled, array(false), array(false, true)))"
    )
    with_x = with_sql(
        with_side,
        x=f"explode(if(asks, {replicate_sql('across')}, {hash_sql('across')}))",
    )
    with_xy = with_sql(
        with_x, y=f"explode(if(asks, {hash_sql('down')}, {replicate_sql('down')}))"
    )
    tile_keys = ["crowd", "x", "y"]
    tile_rows = with_xy.select(
        *tile_keys, "asks", "settled", "root", "signature", "text"
    )
    # Set the partition count explicitly, because a tile costs far more to compute than its byte size suggests.
    tiles = tile_rows.repartition(
        get_shuffle_partitions(buckets.sparkSession), *tile_keys
    ).groupBy(tile_keys)
    return tiles.applyInArrow(
        lambda tile: shingling.links_in_tile(tile), "root bigint, other_root bigint"
    )
