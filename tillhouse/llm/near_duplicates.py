"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each remaining document by the (coordinate, value) pairs of its signature. The first few coordinates
   act as a prefilter: documents with too few collisions there are ruled out, which eliminates most of them.
3. Apply prefix filtering. Two signatures that match in ``t`` of ``k`` coordinates must share one of the
   ``k - t + 1`` shortest posting lists of either, so only that prefix is joined. Long lists caused by
   boilerplate are skipped, and their collisions are counted by probing the signatures of candidate pairs.
4. Verify pairs with at least ``t`` collisions against their full shingle sets.

Posting lists are processed in two passes, so a large cluster costs only one or two comparisons per member.
The first pass compares each member with the most central member of its list. The second compares all pairs
that the first left unconnected, in bounded-size tiles. Posting lists are never truncated.

To handle skew, posting lists are only aggregated map-side or joined to one row per list, a join that adaptive
query execution (AQE) can split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.tasks import to_valid_utf8, unique_column_name, with_arrow_columns
from tillhouse.plans.joins import Lookup, lookup_join
from tillhouse.plans.scratch import checkpoint, checkpoint_as_parquet

_DOC_KEY_COLUMNS = ("doc_id", "text_hash")
_TILE_KEY_COLUMNS = ("key", "low", "high")
_SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<long>"
_PROFILE_SCHEMA = "shingles array<long>, signature array<long>"
_CANDIDATES_SCHEMA = (
    "key long, low long, high long, node long, component long, partners array<long>"
)
_SHINGLES_PER_SLOT = 1024


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), *, block_size: int = 256
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate group. Only ``doc_id`` and the full ``text`` are used.

    - ``doc_id`` and ``n_shingles``: the ID and shingle set size. A text shorter than a shingle counts as one.
    - ``component_id``: the smallest ``doc_id`` in the document's connected component.
    - ``kept``: whether ``doc_id`` equals ``component_id``.
    - ``text_hash``: distinguishes rows that share a ``doc_id``. Each is evaluated on its own text.

    Null texts and texts without words never match. Duplicate rows get the same result, and a null ``doc_id``
    sorts last. A task compares two blocks of about ``block_size`` documents at a time, or fewer if the
    documents are long.
    """
    texts = docs.select("doc_id", _text_hash().alias("text_hash"), "text")
    sketches = with_arrow_columns(
        texts, to_valid_utf8("text"), minhash.sketch, _SKETCH_SCHEMA
    ).drop("text")
    nodes = checkpoint_as_parquet(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )

    duplicates = Lookup(_find_exact_duplicates(nodes))
    screened = _filter_candidate_nodes(
        duplicates.join(nodes.select("node", "signature"), ["node"], "left_anti"),
        minhash,
    )
    profiles = checkpoint_as_parquet(
        _compute_shingles_and_signatures(texts, nodes.join(screened, "node"), minhash),
        "profiles",
    )

    postings = _build_prefix_index(profiles, minhash)
    initial_components = connected_components(
        _find_edges_to_centres(postings, profiles, minhash).union(duplicates.table)
    )
    non_centres = _with_component(
        postings.filter(F.col("node") != F.col("centre")).select(
            "key", "node", "n_shingles"
        ),
        initial_components,
    )
    edges = _find_remaining_edges(
        checkpoint(non_centres), profiles, minhash, block_size
    )
    merged_components = connected_components(edges).toDF("component", "merged")

    members = _with_component(
        nodes.select("node", *_DOC_KEY_COLUMNS, "n_shingles"), initial_components
    )
    members = lookup_join(members, merged_components, ["component"]).withColumn(
        "component", F.coalesce("merged", "component")
    )
    return _assign_component_ids(checkpoint(members.drop("node", "merged")))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicate_groups` keeps, with their columns unchanged.

    Rows with the same ``doc_id`` and ``text`` are deduplicated to one.
    """
    hash_col = unique_column_name(docs, "text_hash")
    join_keys = ["doc_id", hash_col]
    hashed_docs = docs.withColumn(hash_col, _text_hash())
    groups = find_near_duplicate_groups(docs, minhash).withColumnRenamed(
        "text_hash", hash_col
    )
    duplicates = checkpoint(
        groups.groupBy(*join_keys, "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    result = lookup_join(
        hashed_docs,
        duplicates.select(*join_keys),
        join_keys,
        "left_anti",
        null_safe=True,
    )
    repeated = duplicates.filter("kept").select(*join_keys)
    if repeated.count():
        deduped = lookup_join(
            hashed_docs, repeated, join_keys, "left_semi", null_safe=True
        ).dropDuplicates(join_keys)
        result = result.union(deduped)
    return result.drop(hash_col)


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _find_exact_duplicates(nodes: DataFrame) -> DataFrame:
    """Map each duplicate ``node`` to its ``original``, the smallest node ID with the same shingle set."""
    non_empty = nodes.filter(F.col("n_shingles") > 0).select("node", "digest")
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("node").alias("original"), F.count("*").alias("size")
    )
    joined = lookup_join(
        non_empty, digest_groups.filter(F.col("size") > 1), ["digest"], "inner"
    )
    return joined.filter(F.col("node") != F.col("original")).select("node", "original")


def _get_shared_postings(signatures: DataFrame) -> DataFrame:
    """Explode each ``signature`` to one row per ``key`` shared with another node, adding the list's ``length``."""
    postings = signatures.withColumn("key", F.explode("signature")).drop("signature")
    lengths = (
        postings.groupBy("key")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > 1)
    )
    return postings.join(checkpoint(lengths), "key")


def _filter_candidate_nodes(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return nodes that share at least ``min_screen_matches`` screening coordinates with any other nodes."""
    shared_counts = _get_shared_postings(sketches).groupBy("node").count()
    return shared_counts.filter(F.col("count") >= minhash.min_screen_matches).select(
        "node"
    )


def _compute_shingles_and_signatures(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Re-read the texts of ``nodes`` to compute their shingle sets and full signatures."""
    node_texts = lookup_join(
        texts,
        nodes.select("node", "n_shingles", *_DOC_KEY_COLUMNS),
        _DOC_KEY_COLUMNS,
        "inner",
        null_safe=True,
    )
    node_texts = node_texts.select("node", "n_shingles", "text").dropDuplicates(
        ["node"]
    )
    return with_arrow_columns(
        node_texts, to_valid_utf8("text"), minhash.profile, _PROFILE_SCHEMA
    ).drop("text")


def _build_prefix_index(profiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Index each ``node`` by the ``key`` of every posting list in its prefix, and add that list's ``centre``.

    Singleton lists would sort first in every prefix and are omitted. The centre is the member with the largest
    total posting list length, which is typically the source text that the others were copied from.
    """
    keys_by_length = F.sort_array(F.collect_list(F.struct("length", "key")))["key"]
    max_mismatches = F.size("keys") - minhash.min_matches
    prefixes = checkpoint(
        _get_shared_postings(profiles.drop("shingles"))
        .groupBy("node", "n_shingles")
        .agg(keys_by_length.alias("keys"), F.sum("length").alias("centrality"))
        .filter(max_mismatches >= 0)
        .withColumn("keys", F.slice("keys", 1, max_mismatches + 1))
    )
    postings = prefixes.withColumn("key", F.explode("keys"))
    centres = postings.groupBy("key").agg(
        F.max(F.struct("centrality", "node", "n_shingles")).alias("best")
    )
    centres = centres.select(
        "key",
        F.col("best.node").alias("centre"),
        F.col("best.n_shingles").alias("centre_size"),
    )
    return checkpoint(
        postings.select("key", "node", "n_shingles").join(checkpoint(centres), "key")
    )


def _find_edges_to_centres(
    postings: DataFrame, profiles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified near-duplicate edges between each posting list's members and its centre."""
    size_cols = ("n_shingles", "centre_size")
    size_filter = 100 * F.least(*size_cols) >= minhash.min_percent * F.greatest(
        *size_cols
    )
    pairs = (
        postings.filter("node <> centre")
        .filter(size_filter)
        .select("node", "centre")
        .toDF("left", "right")
        .distinct()
    )

    def join_profiles(edges: DataFrame, column_name: str) -> DataFrame:
        values = profiles.select("node", column_name)
        return edges.join(values.toDF("left", "ours"), "left").join(
            values.toDF("right", "theirs"), "right"
        )

    overlap = F.size(F.array_intersect("ours", "theirs")).cast("long")
    candidates = (
        join_profiles(pairs, "signature")
        .filter(overlap >= minhash.min_matches)
        .select("left", "right")
    )
    total_size = F.size("ours").cast("long") + F.size("theirs")
    is_similar = (
        100 + minhash.min_percent
    ) * overlap >= minhash.min_percent * total_size
    return (
        join_profiles(candidates, "shingles").filter(is_similar).select("left", "right")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _pack_signature() -> Column:
    """Pack 30 bits of each signature value with a low bit that flags whether the key is in the node's ``prefix``."""

    def pack_key(key: Column) -> Column:
        return (key % 2**30 * 2).cast("int") + F.array_contains("prefix", key).cast(
            "int"
        )

    return F.transform("signature", pack_key).alias("probe")


def _find_remaining_edges(
    postings: DataFrame, profiles: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return verified edges from posting lists whose non-centre members still span multiple components."""
    by_node = _assign_comparison_blocks(postings, block_size).groupBy(
        "node", "component", "n_shingles"
    )
    assignments = by_node.agg(
        F.collect_list("key").alias("prefix"), F.collect_list("place").alias("places")
    )
    members = (
        assignments.join(profiles.select("node", "signature"), "node")
        .select("node", "component", "n_shingles", _pack_signature(), "places")
        .select("node", "component", "n_shingles", "probe", F.inline("places"))
        .withColumn("other", F.explode(F.sequence("first_other", "last_other")))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other", "first_other", "last_other")
    )
    candidates = members.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(
        _wrap_group_method(minhash.candidates_in), _CANDIDATES_SCHEMA
    )
    with_shingles = candidates.join(profiles.select("node", "shingles"), "node")
    return with_shingles.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(
        _wrap_group_method(minhash.links_in), "left long, right long"
    )


def _wrap_group_method(method):
    """Wrap a bound method so that Spark does not count ``self`` as a parameter and pass the grouping key."""
    return lambda tile: method(tile)


def _assign_comparison_blocks(postings: DataFrame, block_size: int) -> DataFrame:
    """Add ``place`` to each posting in a multi-component list: its block and the block range to compare against.

    The last blocks of a list are reserved for its largest component and are never compared with each other.
    """
    slots = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT))
    component_slots = postings.groupBy("key", "component").agg(slots.alias("slots"))
    list_stats = component_slots.groupBy("key").agg(
        F.count("*").alias("components"),
        F.max_by("component", "slots").alias("largest"),
        F.ceil(F.max("slots") / block_size).alias("inner"),
        F.ceil((F.sum("slots") - F.max("slots")) / block_size).alias("outer"),
    )
    largest_blocks = F.col("inner")
    other_blocks = F.col("outer")
    node_hash = F.xxhash64("node")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(
        in_largest, other_blocks + F.pmod(node_hash, largest_blocks)
    ).otherwise(F.pmod(node_hash, other_blocks))
    first_other = F.when(
        ~in_largest & (F.col("components") == 2), other_blocks
    ).otherwise(0)
    last_other = F.when(in_largest, other_blocks - 1).otherwise(
        other_blocks + largest_blocks - 1
    )
    assignment = F.struct(
        "key",
        block.alias("block"),
        first_other.alias("first_other"),
        last_other.alias("last_other"),
    )
    return postings.join(
        checkpoint(list_stats.filter(F.col("components") > 1)), "key"
    ).withColumn("place", assignment)


def _assign_component_ids(members: DataFrame) -> DataFrame:
    groups = members.groupBy("component").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("size")
    )
    component_id = F.coalesce("smallest", "doc_id")
    return lookup_join(members, groups.filter(F.col("size") > 1), ["component"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
    )
