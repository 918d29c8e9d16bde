"""Exact Jaccard self-join on word shingles, using prefix filters under multiple global orderings.

Under any token ordering, two sets can be similar only if their prefixes share a token, so each
additional ordering prunes more pairs (Rong et al., "Efficient and Scalable Processing of String
Similarity Join", 2013). Each stage below processes less data than the previous one.

1. Deduplicate documents with identical shingle sets into a single set.
2. Using hash order, which needs no statistics, drop sets whose prefix is mostly unshared tokens.
3. Sort the remaining sets' tokens by ascending frequency, keeping only a count of unshared tokens.
4. Partition sets into bounded blocks. Replicate each set to every block with overlapping prefixes.
5. For each pair of blocks, intersect the filters of all orderings and verify the candidates.

No stage materializes pairs, and a large group of near-duplicates is spread over many tasks.
Counting all its links requires every pair of its blocks. Deduplication needs no counts, so before
stage 4 it replicates one representative set, the *anchor*, to each of those blocks. The sets
connected to it there form an *anchor cluster* (the ``clan`` column) and are never compared with
each other again. The cost of a cluster is linear in its size, and the resulting groups are
unchanged because all other sets are still compared with every member.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    struct,
)

from wickwork.llm.corpus import semi_join_documents, text_key, anti_join_documents
from wickwork.llm.shingles import LINKED_SCHEMA, Similarity
from wickwork.operators.components import connected_components
from wickwork.sources.workspace import scratch_tables, materialize_to_parquet

BLOCK_SETS = 512

_BLOCK_TOKENS = 1 << 19
_NO_CLAN = -1
_FIRST_ROW = "min(struct(doc_id IS NULL AS unnamed, doc_id, text_key)) AS first"
_IS_FIRST = "first IS NULL OR (first.doc_id <=> doc_id AND first.text_key = text_key) AS is_first"

# Writes a table and reads it back. Joining against a materialized table, rather than directly
# against an aggregate, also lets Spark split a join key that is skewed on the other side.
Materializer = Callable[[DataFrame], DataFrame]


def find_similarity_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Assign each row to its connected component in the document similarity graph.

    Words are split on ASCII whitespace and A-Z is lowercased. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the group's minimum ``doc_id``), ``n_links`` (the number of other rows linked
    directly to this one), ``text_key`` and ``is_first`` (true for the group's minimum id and key).

    Texts that are null or contain no words have no shingles or links. Duplicate rows are linked to
    each other and all are returned. Null ids sort last. Other columns are ignored.
    """
    return _run_similarity_join(documents, similarity, block_sets, count_links=True)


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Keep the first row of each `find_similarity_groups` group, and all rows without words."""
    duplicates = _run_similarity_join(
        documents, similarity, block_sets, count_links=False
    ).filter("n_links > 0")
    first_rows = semi_join_documents(
        documents, duplicates.filter("is_first")
    ).dropDuplicates(["doc_id", "text"])
    return anti_join_documents(documents, duplicates).union(first_rows)


def _run_similarity_join(
    documents: DataFrame, similarity: Similarity, block_sets: int, count_links: bool
) -> DataFrame:
    """Compute the groups described in `find_similarity_groups`.

    If ``count_links`` is false, ``n_links`` only indicates whether a row has any links.
    """
    with scratch_tables(documents.sparkSession, "jaccard") as store:
        summaries = store(
            documents.select(
                "doc_id", text_key(), similarity.outline("text").alias("outline")
            )
            .select("doc_id", "text_key", "outline.*")
            .withColumn("row_id", monotonically_increasing_id())
        )
        by_digest = summaries.filter("size > 0").groupBy(
            "digest", "size", "max_private"
        )
        set_id = F.min("row_id").alias("set_id")
        sets = store(
            by_digest.agg(set_id, count("*").alias("n_copies"), expr(_FIRST_ROW))
        )
        probes = by_digest.agg(set_id, first("probe").alias("probe"))

        candidates = store(_filter_by_shared_probes(sets, probes))
        ranked = store(
            _sort_tokens_by_frequency(
                _build_full_shingle_sets(documents, candidates, similarity), store
            )
        )
        prefix_index = store(_build_prefix_index(ranked, store))
        home_tokens = store(_assign_home_tokens(prefix_index))
        if count_links:
            links = _link(
                ranked,
                _replicate_to_candidate_blocks(
                    prefix_index, home_tokens, block_sets, store
                ),
                similarity,
            )
        else:
            anchored_sets = _assign_blocks(
                store(_assign_hot_token_anchors(prefix_index, home_tokens, block_sets)),
                block_sets,
                store,
            )
            clusters = store(_find_anchor_clusters(ranked, anchored_sets, similarity))
            visits = _replicate_to_candidate_blocks(
                prefix_index,
                store(_isolate_clusters(home_tokens, clusters)),
                block_sets,
                store,
            )
            links = _link(ranked, visits, similarity).union(clusters)
        groups = store(_resolve_groups(sets, store(links), store))
        result = summaries.join(groups, "digest", "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "text_key",
            _IS_FIRST,
        )
        return materialize_to_parquet(result, "groups")


def _filter_by_shared_probes(sets: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the sets with enough shared probe tokens, each with the key of its first document."""
    unshared_counts = (
        probes.selectExpr("set_id", "explode(probe) AS token")
        .groupBy("token")
        .agg(count("*").alias("n_sets"), F.min("set_id").alias("set_id"))
        .filter("n_sets = 1")
        .groupBy("set_id")
        .agg(count("*").alias("n_private"))
    )
    candidates = sets.join(unshared_counts, "set_id", "left").filter(
        "coalesce(n_private, 0) <= max_private"
    )
    return candidates.select(
        "first.doc_id", "first.text_key", "set_id", "size", "n_copies"
    )


def _build_full_shingle_sets(
    documents: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    join_key = struct("doc_id", "text_key").alias("key")
    texts = semi_join_documents(documents.select("doc_id", "text"), candidates)
    shingled = texts.select(
        "doc_id", text_key(), similarity.whole_set("text").alias("whole")
    )
    deduplicated = shingled.groupBy(join_key).agg(first("whole").alias("whole"))
    joined = deduplicated.join(
        candidates.select(join_key, "set_id", "size", "n_copies"), "key"
    )
    return joined.select("set_id", "size", "n_copies", "whole.*")


def _sort_tokens_by_frequency(
    shingle_sets: DataFrame, store: Materializer
) -> DataFrame:
    """Sort ``shared`` tokens rarest first, keeping only sets with a shared token in the ``prefix``.

    Both arrays exclude tokens unique to the set. ``n_early`` is the remaining early prefix length.
    """
    shingle_sets = store(shingle_sets)
    postings = shingle_sets.selectExpr("set_id", "explode(tokens) AS token")
    frequencies = store(postings.groupBy("token").count().filter("count > 1"))
    return (
        postings.join(frequencies, "token")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(expr("sort_array(collect_list(struct(count, token))).token AS shared"))
        .join(shingle_sets.drop("tokens"), "set_id")
        .withColumn("n_own", expr("CAST(size - size(shared) AS INT)"))
        .filter("n_own < n_prefix")
        .selectExpr(
            "set_id",
            "size",
            "n_copies",
            "shared",
            "slice(shared, 1, n_prefix - n_own) AS prefix",
            "n_early - n_own AS n_early",
        )
    )


def _build_prefix_index(ranked: DataFrame, store: Materializer) -> DataFrame:
    """Index sets by each prefix ``token`` that could yield a match, with its count in ``n_sets``."""
    postings = ranked.selectExpr(
        "set_id", "size", "n_early", "posexplode(prefix) AS (place, token)"
    )
    postings = postings.selectExpr(
        "set_id", "size", "token", "place < n_early AS early"
    )
    shared_tokens = store(
        _count_sets_by(postings, "token").filter("n_sets > 1 AND any_early")
    )
    return postings.join(shared_tokens.drop("any_early"), "token")


def _count_sets_by(postings: DataFrame, *keys: str) -> DataFrame:
    return postings.groupBy(*keys).agg(
        count("*").alias("n_sets"), expr("any(early) any_early")
    )


def _assign_home_tokens(prefix_index: DataFrame) -> DataFrame:
    """Use each set's most frequent prefix token as its blocking key, ``home``.

    Most of the set's near-duplicates share this token.
    """
    return prefix_index.groupBy("set_id", "size").agg(
        expr("max(struct(n_sets, token)).token AS home"),
        expr("sum(n_sets) / size AS typicality"),
        lit(_NO_CLAN).cast("long").alias("clan"),
    )


def _assign_blocks(
    keyed_sets: DataFrame, block_sets: int, store: Materializer
) -> DataFrame:
    """Hash-partition the sets for each ``home`` key into the fewest blocks of bounded size."""
    n_blocks_expr = f"ceil(greatest(count(*) / {block_sets}, sum(size) / {_BLOCK_TOKENS})) AS n_blocks"
    block_id = expr("xxhash64(home, pmod(xxhash64(set_id), n_blocks))")
    with_block_counts = keyed_sets.join(
        store(keyed_sets.groupBy("home").agg(expr(n_blocks_expr))), "home"
    )
    return with_block_counts.withColumn("block", block_id)


def _assign_hot_token_anchors(
    prefix_index: DataFrame, home_tokens: DataFrame, block_sets: int
) -> DataFrame:
    """Return the sets with a hot home token, replacing ``home`` with that token's anchor.

    A token is hot if it occurs in more than ``block_sets`` prefixes. Its anchor is the most
    representative set containing it, so a group's home tokens tend to share one anchor.
    """
    hot_postings = prefix_index.filter(col("n_sets") > block_sets).join(
        home_tokens.drop("home"), "set_id"
    )
    anchor = expr("max(struct(typicality, set_id)).set_id AS anchor")
    anchors = hot_postings.groupBy(col("token").alias("home")).agg(anchor)
    # Rebalancing forces the join to reshuffle this side, which lets Spark split a skewed home key.
    anchored_sets = home_tokens.join(anchors.hint("rebalance"), "home")
    return anchored_sets.selectExpr("set_id", "size", "anchor AS home")


def _find_anchor_clusters(
    ranked: DataFrame, anchored_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the sets connected to their anchor (``root``) by links within their own block."""

    def link_to_anchor(tile: pa.Table) -> pa.Table:
        return similarity.link_to_anchor(tile)

    stack_expr = "stack(2, set_id, true, home, false) AS (set_id, is_resident)"
    block_members = (
        anchored_sets.selectExpr("block", "home AS anchor", stack_expr)
        .groupBy("block", "anchor", "set_id")
        .agg(F.max("is_resident").alias("is_resident"))
        .join(ranked.select("set_id", "size", "n_copies", "shared"), "set_id")
    )
    return block_members.groupBy("block", "anchor").applyInArrow(
        link_to_anchor, LINKED_SCHEMA
    )


def _isolate_clusters(home_tokens: DataFrame, clusters: DataFrame) -> DataFrame:
    """Give each anchor cluster its own blocking key so that no other set shares its blocks."""
    return home_tokens.join(clusters, "set_id", "left").selectExpr(
        "set_id", "size", "coalesce(root, home) AS home", "coalesce(root, clan) AS clan"
    )


def _replicate_to_candidate_blocks(
    prefix_index: DataFrame, keyed_sets: DataFrame, block_sets: int, store: Materializer
) -> DataFrame:
    """Return each set and its own ``block`` once per target block (``host``) that may hold a match.

    Members of an anchor cluster are not replicated to that cluster's blocks.
    """
    blocks = _assign_blocks(keyed_sets, block_sets, store).select(
        "set_id", "clan", "block"
    )
    block_postings = store(
        prefix_index.select("set_id", "token", "early").join(blocks, "set_id")
    )
    targets = store(_count_sets_by(block_postings, "token", "clan", "block"))
    cluster_tokens = (
        targets.filter(col("clan") != _NO_CLAN).select("token", "clan").distinct()
    )
    targets = targets.withColumnsRenamed({"clan": "host_clan", "block": "host"})
    cross_cluster_targets = targets.join(cluster_tokens, "token").filter(
        "clan != host_clan"
    )
    eligible_targets = targets.withColumn("clan", lit(_NO_CLAN)).unionByName(
        cross_cluster_targets
    )
    candidate_filter = "(early OR any_early) AND (host != block OR n_sets > 1)"
    visits = block_postings.join(eligible_targets, ["token", "clan"]).filter(
        candidate_filter
    )
    return visits.select("set_id", "block", "host").distinct()


def _link(ranked: DataFrame, visits: DataFrame, similarity: Similarity) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        return similarity.link_tile(tile)

    replicas = visits.join(
        ranked.select("set_id", "size", "n_copies", "shared"), "set_id"
    )
    tiles = replicas.selectExpr(
        "*", "least(block, host) AS low", "greatest(block, host) AS high"
    )
    return tiles.groupBy("low", "high").applyInArrow(link_tile, LINKED_SCHEMA)


def _resolve_groups(
    sets: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    """Return ``n_links`` and the group's ``first`` row for each linked or duplicated ``digest``."""
    components = connected_components(links, "set_id", "root").toDF(
        "set_id", "component"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    members = store(
        sets.join(link_counts, "set_id", "left")
        .join(components, "set_id", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(component, set_id) AS component",
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    first_rows = store(members.groupBy("component").agg(F.min("first").alias("first")))
    return members.drop("first").join(first_rows, "component").drop("component")
