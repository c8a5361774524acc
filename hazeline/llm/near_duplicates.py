"""Group near-duplicate documents using an inverted-index join on MinHash signatures.

Each distinct shingle set is a node, indexed by the (coordinate, value) pairs of its signature.
Two nodes that match on at least t of k coordinates must share one of their k - t + 1 rarest
postings (their prefixes), so prefix filtering only compares nodes that share a prefix posting.

Candidate pairs are never materialized as rows. Posting lists are partitioned into size-bounded
tiles, where a task counts collisions, verifies matches and returns one label per node. The first
pass compares each node with a pivot: the node on its posting lists with the highest typicality
(total length of its shared posting lists). This resolves a group of near duplicates in linear
time. The second pass covers every pair that shares a posting list but still has different labels,
so no candidate is missed.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.lineage import checkpoint
from hazeline.llm.frames import (
    KEY_BROADCAST_BYTES,
    Workspace,
    filter_by_row_keys,
    row_key,
    select_id_and_text,
)
from hazeline.llm.minhash import (
    SimilarityConfig,
    cluster_tile,
    compute_shingle_sets,
    compute_signatures,
)
from hazeline.llm.words import split_batches
from hazeline.llm.workers import with_memory_cleanup
from hazeline.operators import skew
from hazeline.operators.components import connected_components

# Approximate maximum bytes of texts and signatures per block; a tile holds one or two blocks.
# Smaller blocks are used when this size would exceed one task's share of the work.
BLOCK_BYTES = 4 << 20

join_lookup = partial(skew.join_lookup, broadcast_bytes=KEY_BROADCAST_BYTES)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The full text is split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the
    smallest id in the connected component, and the document with that id is kept. Null texts and
    texts without words never match. Each input row produces one output row, based on its own text
    even if its id is duplicated. A row with a null id can connect other rows, but never supplies
    a component id and is not kept. Other columns are ignored, and empty input returns no rows.
    """
    rows = _assign_representatives(docs, similarity, block_bytes)
    component = F.coalesce("leader.doc_id", "doc_id")
    is_kept = F.coalesce(F.col("doc_id") == component, F.lit(False))
    return rows.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id (nulls last) in each group.

    Texts without words are retained, but rows with the same id and text are reduced to one. Only
    the keys of dropped or duplicated rows are joined back to the documents, which avoids shuffling
    the documents when that key set is small.
    """
    rows = _assign_representatives(docs, similarity, BLOCK_BYTES)
    is_representative = F.expr("leader IS NULL OR leader.key = key").alias("leads")
    duplicate_keys = checkpoint(
        rows.groupBy("key", is_representative).count().filter("count > 1 OR NOT leads")
    )
    deduped = filter_by_row_keys(docs, duplicate_keys, "left_anti")
    repeated_keys = duplicate_keys.filter("leads")
    if not repeated_keys.isEmpty():
        deduped = deduped.unionByName(
            filter_by_row_keys(docs, repeated_keys, "left_semi").dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def _assign_representatives(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return each row's ``key`` and group representative (``leader``, null for singletons)."""
    texts = select_id_and_text(docs)
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.keep(_compute_sketches(texts, similarity))
        non_empty = sketches.filter("n_shingles > 0")
        sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key")
        digest_groups = workspace.keep(
            non_empty.groupBy("digest").agg(
                F.min("node").alias("node"),
                F.min(sort_key).alias("leader"),
                F.count("*").alias("copies"),
            )
        )
        duplicate_digests = digest_groups.filter("copies > 1").select(
            "digest", F.col("node").alias("first")
        )
        nodes = join_lookup(
            non_empty, duplicate_digests, ["digest"], "node", "left"
        ).filter("first IS NULL OR first = node")
        members = _find_candidate_nodes(nodes, texts, similarity, workspace)
        components = connected_components(
            _build_similarity_edges(members, similarity, block_bytes, workspace)
        )

        duplicate_groups = workspace.keep(
            digest_groups.join(components, "node", "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .select(
                "digest", "leader", F.coalesce("component", "node").alias("component")
            )
        )
        representatives = duplicate_groups.groupBy("component").agg(
            F.min("leader").alias("leader")
        )
        assignments = join_lookup(
            duplicate_groups.drop("leader"), representatives, ["component"], "digest"
        )
        rows = join_lookup(
            sketches, assignments.drop("component"), ["digest"], "node", "left"
        )
        return checkpoint(rows.select("doc_id", "key", "n_shingles", "leader"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, shingle set digest, MinHash signature and node id.

    Node ids are only stable once the result is materialized.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": list(
                        compute_signatures(shingle_sets, similarity.coordinates)
                    ),
                }
            )

    schema = (
        "doc_id LONG, key BINARY, n_shingles LONG, digest BINARY, signature ARRAY<LONG>"
    )
    sketches = texts.withColumn("key", row_key()).mapInArrow(
        with_memory_cleanup(sketch_batches), schema
    )
    return sketches.withColumn("node", F.monotonically_increasing_id())


def _find_candidate_nodes(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return nodes that share enough postings to possibly match, with their prefixes and texts."""
    posting = F.explode("signature").alias("posting")
    posting_lists = nodes.select("node", posting).groupBy("posting")
    list_lengths = posting_lists.agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    # Compute each shared list's length and each node's number of unshared postings in one pass.
    is_shared = F.col("n") > 1
    posting_counts = workspace.keep(
        list_lengths.groupBy(
            F.when(is_shared, F.col("posting")).alias("posting"),
            F.when(~is_shared, F.col("node")).alias("node"),
        ).agg(F.sum("n").alias("n"))
    )
    max_mismatches = similarity.coordinates - similarity.min_matches
    pruned_nodes = posting_counts.filter(
        F.col("node").isNotNull() & (F.col("n") > max_mismatches)
    )
    candidate_ids = nodes.select("node").join(pruned_nodes, "node", "left_anti")
    nodes = nodes.select("node", "key", "signature")
    nodes = workspace.keep(join_lookup(nodes, candidate_ids, ["node"], "key"))

    shared_lists = posting_counts.filter("posting IS NOT NULL").drop("node")
    postings = join_lookup(
        nodes.select("node", posting), shared_lists, ["posting"], "node"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "posting")))["posting"]
    prefix_length = F.greatest(
        F.count("*") - similarity.min_matches + 1, F.lit(0)
    ).cast("int")
    prefixes = postings.groupBy("node").agg(
        F.slice(rarest_first, 1, prefix_length).alias("prefix"),
        F.sum("n").alias("typicality"),
    )
    candidate_texts = filter_by_row_keys(texts, nodes, "left_semi").select(
        "key", "row.text"
    )
    size_bytes = F.octet_length("text") + 16 * similarity.coordinates
    members = nodes.join(prefixes, "node").join(
        candidate_texts.dropDuplicates(["key"]), "key"
    )
    return workspace.keep(members.withColumn("size", size_bytes).drop("key"))


def _build_similarity_edges(
    members: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Build edges ``(a, b)`` with the same connected components as the full similarity graph."""
    pivot = F.struct("typicality", "node").alias("pivot")
    postings = members.select(
        "node", "size", pivot, F.explode("prefix").alias("posting")
    )
    first_pass = workspace.keep(
        _link(_build_pivot_tiles(postings, block_bytes), members, similarity)
    )
    labels = first_pass.filter("NOT guest").select(
        "node", F.col("merged").alias("label")
    )
    labelled_postings = join_lookup(postings, labels, ["node"], "posting")
    second_pass = _link(
        _build_unresolved_tiles(labelled_postings, block_bytes), members, similarity
    )
    merges = first_pass.unionByName(second_pass).filter("label <> merged")
    return merges.selectExpr("label AS a", "merged AS b")


def _build_pivot_tiles(postings: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each node to one tile and replicate its pivot into that tile as a ``guest`` row."""
    pivots = postings.groupBy("posting").agg(F.max("pivot").alias("pivot"))
    candidate_pivots = join_lookup(postings.drop("pivot"), pivots, ["posting"], "node")
    assignments = checkpoint(
        candidate_pivots.groupBy("node", "size").agg(
            F.max("pivot")["node"].alias("hub")
        )
    )
    block_bytes = min(block_bytes, _work_per_task(assignments, F.col("size")) / 2)
    block_counts = assignments.groupBy("hub").agg(
        _count_blocks(F.lit(True), block_bytes).alias("blocks")
    )
    node_rows = join_lookup(assignments, block_counts, ["hub"], "node").select(
        "node",
        "hub",
        _assign_block(F.col("blocks")).alias("block"),
        F.lit(False).alias("guest"),
    )
    pivot_replicas = block_counts.selectExpr(
        "hub AS node",
        "hub",
        "explode(sequence(0, blocks - 1)) AS block",
        "true AS guest",
    )
    tile_id = F.xxhash64("hub", "block").alias("tile")
    return node_rows.union(pivot_replicas).select(
        tile_id, "node", F.col("node").alias("label"), "guest"
    )


def _build_unresolved_tiles(postings: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles covering every pair of nodes that share a posting list but have different labels.

    Posting lists are grouped by their pivot's label (``hub``). Nodes with other labels fill the
    first blocks, which are paired with every block. Blocks of nodes that already have the hub's
    label do not need to be paired with each other.
    """
    hubs = postings.groupBy("posting").agg(
        F.max_by("label", "pivot").alias("hub"),
        (F.min("label") < F.max("label")).alias("open"),
    )
    unresolved = join_lookup(
        postings, hubs.filter("open").drop("open"), ["posting"], "node"
    )
    assignments = checkpoint(
        unresolved.select("hub", "node", "label", "size").distinct()
    )
    is_outer = F.col("label") != F.col("hub")
    pair_costs = assignments.groupBy("hub").agg(
        (_sum_bytes_if(is_outer) * F.sum("size")).alias("area")
    )
    block_bytes = min(block_bytes, math.sqrt(_work_per_task(pair_costs, F.col("area"))))
    block_counts = assignments.groupBy("hub").agg(
        _count_blocks(is_outer, block_bytes).alias("outer"),
        _count_blocks(~is_outer, block_bytes).alias("inner"),
    )
    n_outer, n_inner = F.col("outer"), F.col("inner")
    block = F.when(is_outer, _assign_block(n_outer)).otherwise(
        n_outer + _assign_block(n_inner)
    )
    partners = F.sequence(
        F.lit(0), F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    block_pairs = join_lookup(assignments, block_counts, ["hub"], "node").select(
        "*", block.alias("block"), F.explode(partners).alias("partner")
    )
    # Every tile also compares rows within each block, so self-pair a block only if it is alone.
    required_pairs = block_pairs.filter(
        (F.col("block") != F.col("partner")) | (n_outer + n_inner == 1)
    )
    tile_id = F.xxhash64(
        "hub", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return required_pairs.select(
        tile_id.alias("tile"), "node", "label", F.lit(False).alias("guest")
    )


def _work_per_task(rows: DataFrame, cost: Column) -> float:
    """Return the total cost divided by the number of shuffle partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.agg(F.sum(cost)).first()[0] or 1) / num_partitions


def _sum_bytes_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("size")).otherwise(0)).cast("double")


def _count_blocks(condition: Column, block_bytes: float) -> Column:
    return F.least(
        F.ceil(_sum_bytes_if(condition) / block_bytes), F.count_if(condition)
    )


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _link(
    tiles: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster each tile and return its rows with their ``merged`` labels.

    A group containing a replicated pivot (``guest``) takes that pivot's label.
    """
    min_matches = similarity.min_matches

    def merge_labels(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("guest", "descending"), ("typicality", "descending")])
        merged = pa.array(cluster_tile(tile, similarity, min_matches))
        return tile.select(["node", "guest", "label"]).append_column("merged", merged)

    by_tile = tiles.join(members.drop("size"), "node").groupBy("tile")
    return by_tile.applyInArrow(
        merge_labels, "node LONG, guest BOOLEAN, label LONG, merged LONG"
    )
