"""Group near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

Documents with identical shingle sets are deduplicated first. Those that share an LSH band become
candidate pairs. Their sketches are compared batch by batch, and a pair is pruned once the posterior
rules out the threshold. The remaining pairs are verified on their full shingle sets.

Only connected components are needed, so pairs that are already connected are not compared. Each
bucket first compares its members with one pivot, which merges a cluster of near duplicates in
linear time. While a bucket still spans several groups, later passes sample increasingly many pivots
from outside its main group. For the same reason, all remaining pairs between one document and one
group are verified as a single candidate, stopping at the first confirmed match. Pairs are compared
within tasks, tile by tile, and no candidate is skipped because of its bucket's size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotworth.llm.components import connected_components
from lotworth.llm.frames import null_safe_join_key, make_struct
from lotworth.llm.groups import TileSide, build_pair_tiles, with_group_aggregates
from lotworth.llm.minhash import SIGNATURE_DDL, SKETCH_BYTES, MinHash
from lotworth.llm.words import to_utf8_bytes
from lotworth.sources.storage import ScratchFolder, stored

# Approximate size of each side of a tile, in sketches or in bytes of text.
_TILE_DOCS, _TILE_BYTES = 512, 1 << 20
# Approximate factor by which the pivot count grows on each pass.
_PIVOT_GROWTH = 4096


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    A text shorter than a shingle counts as one shingle. Null texts and texts without words match
    nothing. Rows that share an id belong to the same group. Rows with a null id are never compared;
    they are kept and have no group. Texts are never truncated, other columns are ignored, and
    empty input returns no rows.
    """

    @F.arrow_udf(SIGNATURE_DDL)
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return minhash.sign(texts)

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    with ScratchFolder(docs.sparkSession) as scratch:
        signatures = texts.select("node", compute_signatures("text").alias("signature"))
        signatures = scratch.store(signatures.select("node", "signature.*"))
        distinct_signatures = scratch.store(_dedup_shingle_sets(signatures))
        roots = connected_components(_copies(signatures), scratch)
        roots = _merge_similar_groups(
            distinct_signatures, roots, texts, minhash, scratch
        )
        component_id = F.coalesce("root", "node")
        groups = signatures.join(roots, "node", "left").select(
            F.col("node").alias("doc_id"),
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("node")).alias("kept"),
        )
        return stored(groups)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one unchanged row per group, choosing the smallest id and then the smallest text.

    Rows with a null id are deduplicated by exact text only.
    """
    duplicates = near_duplicate_groups(docs, minhash).filter(~F.col("kept"))
    keyed_docs = docs.select(
        null_safe_join_key(docs).alias("doc_id"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    ranked = keyed_docs.join(duplicates, "doc_id", "left_anti").withColumn(
        "turn", row_number
    )
    return ranked.filter(F.col("turn") == 1).select("row.*")


def _filter_linkable_docs(signatures: DataFrame) -> DataFrame:
    return signatures.filter(F.isnotnull("node") & (F.col("n_shingles") > 0))


def _dedup_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one signature per distinct shingle set, keeping the smallest id."""
    signature_cols = [F.any_value(name).alias(name) for name in ("bands", "sketch")]
    return (
        _filter_linkable_docs(signatures)
        .groupBy("digest")
        .agg(F.min("node").alias("node"), *signature_cols)
    )


def _copies(signatures: DataFrame) -> DataFrame:
    """Return an edge from each node with a duplicated shingle set to that set's smallest node."""
    aggregates = {"first": F.min("node"), "size": F.count("*")}
    duplicates = with_group_aggregates(
        _filter_linkable_docs(signatures),
        "digest",
        aggregates,
        "node",
        F.col("size") > 1,
    )
    return duplicates.select("node", "first")


def _merge_similar_groups(
    signatures: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    scratch: ScratchFolder,
) -> DataFrame:
    """Merge the groups in ``roots`` that are connected by a verified near-duplicate match."""
    members = scratch.store(_bucket_members(signatures))
    texts = texts.join(members.select("node").distinct(), "node")
    texts = scratch.store(texts.withColumn("bytes", F.octet_length("text")))
    n_pivots = 0
    while not (
        members := scratch.store(_find_unresolved_buckets(members, roots, n_pivots))
    ).isEmpty():
        sides = scratch.store(
            _build_comparison_sides(
                _generate_candidates(members, minhash), roots, texts
            )
        )
        edges = _verify_candidates(sides, texts, minhash)
        roots = scratch.store(
            _update_roots(roots, connected_components(edges, scratch))
        )
        members = members.filter(~F.col("is_pivot")).select("bucket", "node", "sketch")
        n_pivots = max(n_pivots, 1) * _PIVOT_GROWTH
    return roots


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with two or more nodes, deduplicating identical buckets."""
    aggregates = {"size": F.count("*"), "bucket": F.bit_xor(F.xxhash64("node"))}
    bands = signatures.select("node", F.explode("bands").alias("band"))
    shared_bands = with_group_aggregates(
        bands, "band", aggregates, "node", F.col("size") > 1
    )
    return (
        shared_bands.select("bucket", "node")
        .distinct()
        .join(signatures.select("node", "sketch"), "node")
    )


def _find_unresolved_buckets(
    members: DataFrame, roots: DataFrame, pivots: int
) -> DataFrame:
    """Return the members of buckets that span multiple groups, with their pivots flagged.

    The pivots are the smallest node plus roughly ``pivots`` sampled members. The median root
    identifies the majority group, if there is one. Its members need not be pivots, because they
    are compared with every other member once that member becomes a pivot.
    """
    node = F.col("node")
    root = F.col("root")
    size = F.col("size")
    labelled = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce(root, node)
    )
    aggregates = {
        "size": F.count("*"),
        "first": F.min(node),
        "main": F.percentile_approx(root, 0.5, 100),
        "mixed": F.min(root) != F.max(root),
    }
    is_main = root == F.col("main")
    is_sampled = F.pmod(F.xxhash64(node), size) < pivots
    return with_group_aggregates(
        labelled, "bucket", aggregates, node, F.col("mixed")
    ).select(
        *labelled.columns,
        size,
        is_main.alias("is_main"),
        ((node == F.col("first")) | (is_sampled & ~is_main)).alias("is_pivot"),
    )


def _generate_candidates(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each ``node`` and its ``root`` with a ``target`` group it may match after pruning."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = [np.empty((3, 0), np.int64)]
            for left, right in zip(batch["left"], batch["right"]):
                candidates.append(_prune_tile(left.values, right.values, minhash))
            yield pa.record_batch(
                list(np.hstack(candidates)), ["node", "root", "target"]
            )

    with_pivot_counts = with_group_aggregates(
        members, "bucket", {"pivots": F.count_if("is_pivot")}, "node"
    )
    left = TileSide(F.col("is_pivot"), F.ceil(F.col("pivots") / _TILE_DOCS))
    right = TileSide(F.lit(True), F.ceil(F.col("size") / _TILE_DOCS))
    entry = F.struct("node", "root", "is_main", "is_pivot", "sketch")
    tiles = build_pair_tiles(with_pivot_counts, "bucket", entry, "node", left, right)
    return tiles.mapInArrow(prune, "node long, root long, target long")


def _prune_tile(
    pivots: pa.StructArray, members: pa.StructArray, minhash: MinHash
) -> np.ndarray:
    fields = pa.concat_arrays([pivots, members]).flatten()
    nodes, roots, is_main, is_pivot, sketches = (
        f.to_numpy(zero_copy_only=False) for f in fields
    )
    sketches = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, SKETCH_BYTES)
    n = len(pivots)
    # Pivots are also members, so each pivot pair appears twice. Compare only from the smaller node.
    should_compare = ~is_pivot[n:] | (nodes[:n, None] < nodes[n:])
    left, right = np.nonzero((roots[:n, None] != roots[n:]) & should_compare)
    a, b = minhash.survivors(sketches, left, right + n)
    # Make the main group the target so an outside document yields one candidate, not one per member.
    a_is_source = is_main[b] | (~is_main[a] & (roots[b] < roots[a]))
    sources, targets = np.where(a_is_source, [a, b], [b, a])
    groups, group_indices = np.unique(roots, return_inverse=True)
    source_indices, target_group_indices = np.divmod(
        np.unique(sources * len(groups) + group_indices[targets]), len(groups)
    )
    return np.array(
        [nodes[source_indices], roots[source_indices], groups[target_group_indices]]
    )


def _build_comparison_sides(
    candidates: DataFrame, roots: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each ``target`` group's candidates and members (null ``root``), with byte sizes."""
    target = F.col("target")
    endpoints = F.array(
        F.struct("node", "root"), make_struct(node=target, root=F.lit(None))
    )
    endpoint_rows = candidates.select(target, F.inline(endpoints)).distinct()
    sides = endpoint_rows.unionByName(
        roots.toDF("node", "target"), allowMissingColumns=True
    )
    return sides.join(texts.groupBy("node").agg(F.sum("bytes").alias("bytes")), "node")


def _verify_candidates(
    sides: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``target`` and ``root`` of candidates confirmed on their full shingle sets."""

    @F.arrow_udf("array<long>")
    def find_matching_roots(candidates: pa.Array, members: pa.Array) -> pa.Array:
        matched_roots = []
        for left, right in zip(candidates, members):
            has_match = minhash.link_to_any(
                *(to_utf8_bytes(s.values.field("text")) for s in (left, right))
            )
            matched_roots.append(left.values.field("root").to_numpy()[has_match])
        return pa.array(matched_roots, pa.list_(pa.int64()))

    conditions = {"challengers": F.isnotnull("root"), "members": F.isnull("root")}
    aggregates = {
        name: F.sum(F.when(condition, F.col("bytes")))
        for name, condition in conditions.items()
    }
    with_sizes = with_group_aggregates(
        sides, "target", aggregates, "node", F.isnotnull("challengers")
    )
    left, right = (
        TileSide(condition, F.ceil(F.col(name) / _TILE_BYTES))
        for name, condition in conditions.items()
    )
    entries = with_sizes.join(texts.select("node", "text"), "node")
    tiles = build_pair_tiles(
        entries, "target", F.struct("root", "text"), "node", left, right
    )
    matches = tiles.select(
        "target", find_matching_roots("left", "right").alias("roots")
    )
    return matches.select("target", F.explode("roots").alias("root"))


def _update_roots(roots: DataFrame, merged_roots: DataFrame) -> DataFrame:
    """Relabel the groups that were merged into a group with a smaller root."""
    updates = merged_roots.selectExpr("node", "node AS root", "root AS destination")
    combined = roots.unionByName(updates, allowMissingColumns=True)
    aggregates = {"new_root": F.min("destination")}
    updated = with_group_aggregates(
        combined, "root", aggregates, "node", F.isnotnull("new_root"), "left"
    )
    return updated.select("node", F.coalesce("new_root", "root").alias("root"))
