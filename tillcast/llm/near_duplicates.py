"""Near-duplicate detection: a corpus self-join on the Jaccard similarity of word shingles.

Candidates are pruned as in BayesLSH-Lite: Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from math import comb

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    xxhash64,
)

from tillcast.llm import corpus
from tillcast.llm.components import connected_components
from tillcast.llm.execution import (
    NARROW_ROW_BYTES,
    skew_safe_join,
    partition_count,
    checkpoint_and_release_shuffles,
)
from tillcast.llm.kernels import minhash

# SQL expressions for a node's block index and for all block indices, given its group's block count ``blocks``.
OWN_BLOCK = "pmod(xxhash64(node), blocks)"
ALL_BLOCKS = "sequence(0, blocks - 1)"


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. Candidate pairs match in one of ``bands`` bands of
    ``band_rows`` MinHash values, and are pruned once the probability that they reach the threshold
    falls below ``tolerance``. With the defaults, the false negative rate is about 1 in 100,000 at the
    threshold and under 1 in 50 million at 0.85. A block holds at most roughly ``block_rows`` documents
    and ``block_bytes`` of text; a task processes one tile (a pair of blocks) at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    tolerance: float = 1e-6
    block_rows: int = 1024
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError("threshold must lie in (0, 1] and tolerance in [0, 1).")
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or self.bands * self.band_rows % minhash.PRUNING_STEP_SIZE
        ):
            raise ValueError(
                f"Sizes must be positive, and bands * band_rows a multiple of {minhash.PRUNING_STEP_SIZE}."
            )

    def least_matches(self) -> list[int]:
        """Return the minimum number of matching MinHash values a pair needs to pass each pruning step.

        Under a uniform prior, ``m`` matches in ``n`` values give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above the threshold is that of ``m`` or fewer successes in ``n + 1`` trials.
        """

        def find_min_matches(n: int) -> int:
            t = self.threshold
            posterior = accumulate(
                comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return next(
                (m for m, mass in enumerate(posterior) if mass >= self.tolerance), n
            )

        return [
            find_min_matches(n)
            for n in range(
                minhash.PRUNING_STEP_SIZE,
                self.bands * self.band_rows + 1,
                minhash.PRUNING_STEP_SIZE,
            )
        ]


def _group_into_tiles(
    members: DataFrame, group_col: str, others: str = ALL_BLOCKS
) -> GroupedData:
    """Hash each group's members into blocks and replicate each to the tiles pairing its block with ``others``."""
    replicated = members.selectExpr(
        "*", f"{OWN_BLOCK} AS block", f"explode({others}) AS other"
    ).drop("partners")
    tiles = replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    tile_keys = [group_col, "low", "high"]
    return (
        tiles.drop("blocks", "other")
        .repartition(partition_count(members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )


def _build_lsh_buckets(
    nodes: DataFrame, rule: NearDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the LSH buckets with two or more nodes, and their members, both with the block count ``blocks``."""
    banded = nodes.select("node", explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        count("*").alias("n"),
        F.min("node").alias("lowest"),
        bit_xor(xxhash64("node")).alias("members"),
    )
    # Near duplicates collide in most bands, so deduplicate buckets that have the same members.
    buckets = (
        buckets.filter("n > 1")
        .groupBy("n", "lowest", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    buckets = checkpoint_and_release_shuffles(
        buckets.select(
            "bucket", "n", "lowest", ceil(col("n") / rule.block_rows).alias("blocks")
        )
    )
    return buckets, checkpoint_and_release_shuffles(
        skew_safe_join(banded, buckets.drop("n"), "bucket", "node", sizes=buckets)
    )


def _find_candidate_components(
    nodes: DataFrame, buckets: DataFrame, members: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Group the nodes so that every candidate pair that survives pruning lies within one ``component``.

    A large bucket is treated as fully connected if its first block is mostly connected. This skips its
    pairwise comparisons and can only enlarge a component, whose candidates are all verified later.
    """
    sketches = nodes.select("node", "sketch")
    min_matches = rule.least_matches()
    first_blocks = members.filter(f"blocks > 1 AND {OWN_BLOCK} = 0").withColumn(
        "blocks", lit(1)
    )
    bucket_density = _group_into_tiles(
        first_blocks.join(sketches, "node"), "bucket"
    ).applyInArrow(
        lambda block: minhash.probe_bucket_density(block, min_matches),
        "bucket long, dense boolean",
    )
    members = skew_safe_join(
        members,
        checkpoint_and_release_shuffles(bucket_density.filter("dense")),
        "bucket",
        "node",
        "left",
        sizes=buckets,
    )
    candidate_edges = _group_into_tiles(
        members.filter("dense IS NULL").join(sketches, "node"), "bucket"
    ).applyInArrow(
        lambda tile: minhash.connect_candidates(tile, min_matches),
        "node long, root long",
    )
    return connected_components(
        candidate_edges.union(members.filter("dense").select("node", "lowest"))
    )


def _with_block_count(members: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Add the number of ``blocks`` that each member's component needs."""
    row_count = count("*")
    block_count = least(
        row_count,
        ceil(
            greatest(
                row_count / rule.block_rows,
                F.sum(octet_length("text")) / rule.block_bytes,
            )
        ),
    )
    sizes = checkpoint_and_release_shuffles(
        members.groupBy("component")
        .agg(row_count.alias("n"), block_count.alias("blocks"))
        .filter("blocks > 1")
    )
    return skew_safe_join(
        members, sizes.drop("n"), "component", "node", "left", sizes=sizes
    ).fillna({"blocks": 1})


def _with_partners(members: DataFrame, bucketed: DataFrame) -> DataFrame:
    """Add ``partners``: the blocks containing a node's candidates, or null to compare against all blocks.

    In a long chain of revisions, a text is then shuffled at most once per candidate rather than once per
    block. A large bucket spans nearly every block anyway, so its members' blocks are not collected.
    """
    node_blocks = members.filter("blocks > 1").selectExpr(
        "node", "component", f"{OWN_BLOCK} AS block"
    )
    bucket_blocks = bucketed.selectExpr("node", "bucket", "blocks > 1 AS large").join(
        node_blocks, "node"
    )
    bucket_window = Window.partitionBy(
        "component", "bucket", expr("IF(large, node, NULL)")
    )
    candidate_blocks = (
        bucket_blocks.withColumn("met", collect_set("block").over(bucket_window))
        .groupBy("node")
        .agg(
            bool_or("large").alias("large"),
            array_distinct(flatten(collect_set("met"))).alias("partners"),
        )
    )
    partners = checkpoint_and_release_shuffles(
        candidate_blocks.filter("NOT large").drop("large")
    )
    return skew_safe_join(
        members,
        partners,
        "node",
        "node",
        "left",
        row_bytes=NARROW_ROW_BYTES + 8 * size("partners"),
    )


def _verified(
    members: DataFrame, rule: NearDedupConfig, others: str = ALL_BLOCKS
) -> DataFrame:
    min_matches = rule.least_matches()
    shingle_words = rule.shingle_words
    threshold = rule.threshold
    links = _group_into_tiles(members, "component", others).applyInArrow(
        lambda tile: minhash.verify_candidates(
            tile, min_matches, shingle_words, threshold
        ),
        "node long, root long, links long",
    )
    return checkpoint_and_release_shuffles(links)


def _find_equivalent_nodes(members: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Find nodes in a component that have the same shared shingles and the same number of unique shingles.

    Equivalent nodes, such as pages from one template, have the same similarity to any other node.
    Returns per node: ``twin`` (the smallest node in its group), ``total`` (the group's document count)
    and ``inner_links`` (its number of links to the rest of the group).
    """
    shingle_words = rule.shingle_words
    shingles = members.select("node", "component", "n", "text").mapInArrow(
        lambda batches: minhash.hash_distinct_shingles(batches, shingle_words),
        "node long, component long, n long, shingles array<long>",
    )
    node_shingles = shingles.select(
        "node",
        "component",
        "n",
        explode("shingles").alias("shingle"),
        lit(0).alias("own"),
    )
    shingle_counts = node_shingles.groupBy("component", "shingle").agg(
        count("*").alias("own"), F.min("node").alias("node")
    )
    # A node's unique shingles appear twice and cancel under XOR, leaving a 128-bit digest of its shared ones.
    digest = [bit_xor("shingle"), bit_xor(xxhash64("shingle"))]
    profiles = (
        node_shingles.unionByName(
            shingle_counts.filter("own = 1"), allowMissingColumns=True
        )
        .groupBy("component", "node")
        .agg(
            F.max("n").alias("n"),
            concat_ws(":", "component", F.sum("own"), *digest).alias("profile"),
            ((count("*") - 2 * F.sum("own")) / count("*") >= rule.threshold).alias(
                "similar"
            ),
        )
    )
    profiles = checkpoint_and_release_shuffles(profiles)
    groups = profiles.groupBy("profile").agg(
        count("*").alias("n"), F.min("node").alias("twin"), F.sum("n")
    )
    groups = checkpoint_and_release_shuffles(
        groups.toDF("profile", "n", "twin", "total").filter("n > 1")
    )
    equivalent_nodes = skew_safe_join(
        profiles, groups.drop("n"), "profile", "node", sizes=groups
    )
    return checkpoint_and_release_shuffles(
        equivalent_nodes.selectExpr(
            "node", "twin", "total", "IF(similar, total - n, 0) AS inner_links"
        )
    )


def _find_similarity_edges(
    texts: DataFrame, nodes: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return spanning edges (``node``, ``root``), each with a partial count of the node's ``links``."""
    buckets, bucketed = _build_lsh_buckets(nodes, rule)
    components = _find_candidate_components(nodes, buckets, bucketed, rule)
    members = components.join(
        nodes.select("node", "n", "sketch", "first.row_key"), "node"
    )
    members = checkpoint_and_release_shuffles(
        members.join(texts.select("row_key", "text"), "row_key")
        .drop("row_key")
        .dropDuplicates(["node"])
    )
    blocked = _with_block_count(members, rule)
    if blocked.filter("blocks > 1").isEmpty():
        return _verified(blocked, rule)

    equivalent_nodes = _find_equivalent_nodes(blocked.filter("blocks > 1"), rule)
    representatives = members.join(equivalent_nodes, "node", "left").filter(
        "twin IS NULL OR twin = node"
    )
    representatives = _with_block_count(
        representatives.withColumn("n", coalesce("total", "n")), rule
    )
    links = _verified(
        _with_partners(representatives, bucketed),
        rule,
        f"coalesce(partners, {ALL_BLOCKS})",
    )
    outer_link_counts = checkpoint_and_release_shuffles(
        links.groupBy(col("node").alias("twin")).agg(
            F.sum("links").alias("outer_links")
        )
    )
    propagated_links = skew_safe_join(
        equivalent_nodes, outer_link_counts, "twin", "node", "left"
    ).fillna({"outer_links": 0})
    propagated_links = propagated_links.filter("inner_links + outer_links > 0")
    return checkpoint_and_release_shuffles(
        links.union(
            propagated_links.selectExpr(
                "node", "twin", "inner_links + IF(node = twin, 0, outer_links)"
            )
        )
    )


def _assign_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the cluster ``leader`` and the per-document ``n_links`` for each distinct ``content``."""
    linked_nodes = connected_components(links.select("node", "root")).join(
        nodes.select("node", "first"), "node"
    )
    linked_nodes = checkpoint_and_release_shuffles(
        linked_nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node"
        )
    )
    leaders = checkpoint_and_release_shuffles(
        linked_nodes.groupBy("component").agg(
            count("*").alias("n"), F.min("first").alias("leader")
        )
    )
    assignments = skew_safe_join(
        linked_nodes.drop("first"),
        leaders.drop("n"),
        "component",
        "node",
        sizes=leaders,
    )
    return nodes.join(assignments, "node", "left").selectExpr(
        "content",
        "n",
        "coalesce(leader, first) AS leader",
        "n - 1 + coalesce(links, 0) AS n_links",
    )


def near_copies(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Link documents that are near duplicates under ``rule`` and cluster them by connected component.

    1. Documents with identical shingles collapse into one node, so duplicates add no further cost.
    2. Nodes that share an LSH band are candidates. Their MinHash values are compared 32 at a time,
       and a pair is pruned as soon as it is unlikely to reach the threshold.
    3. Texts are joined in only for the remaining nodes, and the surviving pairs are verified on
       their actual shingles, so there are no false positives.

    Pairs are only materialised inside a task. A large bucket or cluster is split into tiles, each of
    which emits one count and one spanning edge per node. In a large cluster, nodes that differ only in
    their unique shingles share one representative, so pages from one template take linear work. So does
    a chain of revisions, since a text is shuffled only to tiles that contain one of its candidates.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in its cluster), ``n_links``
    (the number of other rows similar to it, including exact duplicates), ``kept`` (true for exactly one
    row per cluster, which has that id) and ``row_key``. Words are split on ASCII whitespace and
    lowercased. A text shorter than a shingle counts as one shingle, so it matches only the same words,
    and all null and blank texts form one cluster.
    """
    texts = docs.select(corpus.doc_id(), corpus.row_key(), corpus.text())
    signature_params = rule.shingle_words, rule.bands, rule.band_rows
    signatures = texts.mapInArrow(
        lambda batches: minhash.compute_signatures(batches, *signature_params),
        "doc_id long, row_key string, content binary, bands array<long>, sketch binary",
    )
    signatures = checkpoint_and_release_shuffles(
        signatures.withColumn("row", monotonically_increasing_id())
    )
    nodes = signatures.groupBy("content").agg(
        count("*").alias("n"),
        F.min(
            struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "row")
        ).alias("first"),
        any_value("bands").alias("bands"),
        any_value("sketch").alias("sketch"),
    )
    nodes = checkpoint_and_release_shuffles(nodes.withColumn("node", col("first.row")))
    clusters = checkpoint_and_release_shuffles(
        _assign_clusters(nodes, _find_similarity_edges(texts, nodes, rule))
    )
    doc_keys = signatures.select("doc_id", "row_key", "row", "content")
    return skew_safe_join(
        doc_keys, clusters.drop("n"), "content", "row", sizes=clusters
    ).selectExpr(
        "doc_id",
        "leader.doc_id AS class_id",
        "n_links",
        "row = leader.row AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`near_copies` cluster, preserving all columns."""
    return corpus.filter_kept_rows(docs, near_copies(docs, rule))
