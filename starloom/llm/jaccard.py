"""Cluster near-duplicate documents with an exact, vertically partitioned Jaccard similarity join on word shingles.

The global shingle ordering is partitioned into fragments of equal weight, which splits each document's set into
segments (Rong et al., 2017). Each pair's overlap is computed per fragment and then summed, so no task needs an
entire set and no segment is replicated.

Prefix and positional filtering prune the candidates: two sets can match only if their rarest shared shingle occurs
early enough in both to allow the required overlap (Xiao et al., 2008). Candidate pairs are verified in two passes,
which keeps the cost linear for large clusters of near duplicates:

1. Compare each set with at most two hubs, the sets that rank first in the posting lists of its shingles.
2. Compare the remaining pairs, skipping those connected by the first pass since they cannot change any component.

Shingles are compared by 56-bit hashes. Barring collisions, the result is exact for any ordering and partitioning.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    to_list_array,
    expand_counts,
    map_texts,
    offsets,
    broadcast_model,
)
from starloom.llm.corpus import select_by_row_key, row_key, select_texts
from starloom.llm.shingles import LEVEL_BITS, build_frequency_order
from starloom.llm.workspace import Workspace
from starloom.operators.components import connected_components
from starloom.operators.joins import find_hot_keys, look_up, salted_join

# Each pair holds four numbers. Above this count, pairs are joined to their segments with a shuffle join.
MAX_BROADCAST_PAIRS = 500_000


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity join settings. Two shingle sets match if their intersection is at least `percent` of their union.

    `words` is the shingle length. The other settings only affect performance. Increase sketch_bits to distinguish
    rare shingles from common ones in a larger corpus.
    """

    words: int = 5
    percent: int = 80
    fragments: int = 8
    sketch_bits: int = 23

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.fragments <= 1 << LEVEL_BITS
        ):
            raise ValueError(
                f"need at least one word, 1 to 100 percent and 1 to {1 << LEVEL_BITS} fragments"
            )

    def links(self, overlap: Column, other_size_col: str = "other_size") -> Column:
        return (100 + self.percent) * overlap >= self.percent * (
            F.col("size") + F.col(other_size_col)
        )

    def may_link(self) -> Column:
        """Check whether two sets could meet the threshold, assuming this is their first shared shingle."""
        return self.links(F.least("room", "other_room"))


def near_duplicate_groups(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the smallest id in the connected component) for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle length forms a single
    shingle. Null or blank texts have no shingles and never match. A row with a null id is matched normally but never
    supplies the component_id. Rows are matched by text, never by a shared id.
    """
    return _assign_components(docs, join).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id per component. Blank texts are kept, and identical rows are deduplicated."""
    return select_by_row_key(
        docs,
        _assign_components(docs, join)
        .select(F.col("first_row").alias("row_key"))
        .distinct(),
    )


def _assign_components(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    spark = docs.sparkSession
    docs = select_texts(docs)
    order = broadcast_model(
        spark, build_frequency_order(docs, join.words, join.sketch_bits)
    )
    with Workspace(spark, "jaccard") as workspace:
        doc_sets = workspace.store(_summarize_shingle_sets(docs, order, join))
        nodes = workspace.store(_deduplicate_sets(doc_sets))
        postings = _build_shared_postings(nodes, join, workspace)
        candidate_keys = nodes.join(postings.select("node").distinct(), "node").select(
            "node", "first.row_key"
        )
        candidates = workspace.store(
            select_by_row_key(docs, candidate_keys).select("node", "text")
        )

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            pairs = workspace.store(pairs)
            can_broadcast = pairs.count() <= MAX_BROADCAST_PAIRS
            paired = candidates.join(
                (
                    F.broadcast(_get_pair_endpoints(pairs))
                    if can_broadcast
                    else _get_pair_endpoints(pairs)
                ),
                "node",
            )
            return _linked(
                pairs,
                workspace.store(_build_shingle_segments(paired, order, join)),
                join,
                can_broadcast,
            )

        hub_components = connected_components(
            workspace.store(verify_pairs(_generate_hub_pairs(postings, join)))
        )
        remaining_pairs = _generate_cross_component_pairs(
            workspace.store(_with_root(postings, hub_components)), join
        )
        roots = connected_components(
            hub_components.union(verify_pairs(remaining_pairs))
        )
        return workspace.result(
            _with_component_id(
                doc_sets, workspace.store(_with_root(nodes.drop("prefix"), roots))
            )
        )


def _summarize_shingle_sets(
    docs: DataFrame, order: Broadcast, join: JaccardJoin
) -> DataFrame:
    """Compute each row's shingle set size, 128-bit set key, and the prefix that any matching set must overlap."""

    def summarize_batch(batch: pa.Array) -> list:
        shingles, bounds = order.value.sets(batch)
        sizes = np.diff(bounds)
        keys = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(bounds.tolist())
        ]
        prefix_sizes = np.minimum(sizes * (100 - join.percent) // 100 + 1, sizes)
        row_indices, positions = expand_counts(prefix_sizes)
        return [
            sizes,
            keys,
            to_list_array(
                shingles[bounds[row_indices] + positions], offsets(prefix_sizes)
            ),
        ]

    summary_schema = "size long, set_key binary, prefix array<long>"
    return map_texts(
        docs.withColumn("row_key", row_key()), summarize_batch, summary_schema
    )


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Create one node per distinct shingle set. Node ids are stable only after the result is materialized."""
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    )
    grouped = doc_sets.filter(F.col("size") > 0).groupBy("set_key", "size")
    nodes = grouped.agg(first_row.alias("first"), F.any_value("prefix").alias("prefix"))
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _build_shared_postings(
    nodes: DataFrame, join: JaccardJoin, workspace: Workspace
) -> DataFrame:
    """Build postings for the shared prefix shingles that could produce a match.

    `room` is the number of shingles remaining in the set, including the current one.
    """
    postings = nodes.select(
        "node", "size", F.posexplode("prefix").alias("place", "gram")
    ).select("gram", "node", "size", (F.col("size") - F.col("place")).alias("room"))
    shingle_stats = postings.groupBy("gram").agg(
        F.count("*").alias("sets"), F.min("size").alias("least_size")
    )
    shared_shingles = workspace.store(
        shingle_stats.filter(F.col("sets") > 1).drop("sets")
    )
    candidates = look_up(postings, shared_shingles, ["gram"], "inner").filter(
        join.links(F.col("room"), "least_size")
    )
    return workspace.store(candidates.drop("least_size"))


def _get_pair_endpoints(pairs: DataFrame) -> DataFrame:
    """Return the distinct nodes in the pairs, with flags for the sides on which they appear."""
    endpoints = pairs.select(
        F.posexplode(F.array("node", "other_node")).alias("side", "node")
    )
    return endpoints.groupBy("node").agg(
        (F.min("side") == 0).alias("is_one"), (F.max("side") == 1).alias("is_other")
    )


def _build_shingle_segments(
    docs: DataFrame, order: Broadcast, join: JaccardJoin
) -> DataFrame:
    def segment_batch(batch: pa.Array) -> list:
        shingles, bounds = order.value.sets(batch)
        fragment_ids = (shingles >> 63 - LEVEL_BITS) * join.fragments >> LEVEL_BITS
        segment_ids = expand_counts(np.diff(bounds))[0] * join.fragments + fragment_ids
        segments = to_list_array(
            shingles,
            offsets(np.bincount(segment_ids, minlength=len(batch) * join.fragments)),
        )
        return [to_list_array(segments, np.arange(len(bounds)) * join.fragments)]

    segmented = map_texts(docs, segment_batch, "segments array<array<long>>")
    segments = segmented.select(
        "node",
        "is_one",
        "is_other",
        F.posexplode("segments").alias("fragment", "grams"),
    )
    return segments.filter(F.size("grams") > 0)


def _add_other_prefix(df: DataFrame, *excluded_cols: str) -> DataFrame:
    return df.toDF(
        *(name if name in excluded_cols else f"other_{name}" for name in df.columns)
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate unordered pairs, placing the larger node id first."""
    sides = F.struct("node", "size"), F.struct(
        F.col("other_node").alias("node"), F.col("other_size").alias("size")
    )
    ordered = pairs.select(
        F.greatest(*sides).alias("one"), F.least(*sides).alias("other")
    )
    return (
        ordered.select("one.*", "other.*")
        .toDF("node", "size", "other_node", "other_size")
        .distinct()
    )


def _generate_hub_pairs(postings: DataFrame, join: JaccardJoin) -> DataFrame:
    """Pair each set with its most frequent hub and with the hub of its longest posting list.

    A posting list's hub is the set with the fewest rarer shingles. Among near duplicates, this is the least edited one.
    """
    hub = F.min(
        F.struct((F.col("size") - F.col("room")).alias("place"), "node", "size", "room")
    )
    hubs = (
        postings.groupBy("gram")
        .agg(hub.alias("hub"), F.count("*").alias("sets"))
        .select("gram", "sets", "hub.*")
    )
    candidate_hub = F.struct("other_node", "other_size")
    selected_hubs = (
        look_up(postings, _add_other_prefix(hubs, "gram", "sets"), ["gram"], "inner")
        .filter((F.col("node") != F.col("other_node")) & join.may_link())
        .groupBy("node", "size", "other_node", "other_size")
        .agg(F.count("*").alias("lists"), F.max("sets").alias("sets"))
        .groupBy("node", "size")
        .agg(
            F.array(
                F.max_by(candidate_hub, "lists"), F.max_by(candidate_hub, "sets")
            ).alias("hubs")
        )
    )
    return _deduplicate_pairs(selected_hubs.select("node", "size", F.inline("hubs")))


def _generate_cross_component_pairs(
    postings: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Generate all candidate pairs with different roots.

    Each posting list is probed only by the sets outside its largest component.
    """
    root_counts = postings.groupBy("gram", "root").count()
    largest = root_counts.groupBy("gram").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    probes = look_up(postings, largest, ["gram"], "inner").filter(
        F.col("root") != F.col("largest")
    )
    should_compare = (F.col("other_root") == F.col("largest")) | (
        F.col("other_root") < F.col("root")
    )
    others = _add_other_prefix(postings, "gram")
    hot_keys = find_hot_keys(postings, others, ["gram"], unique_right=True)
    pairs = salted_join(
        others,
        probes,
        ["gram"],
        "inner",
        hot=hot_keys,
        condition=should_compare & join.may_link(),
    )
    return _deduplicate_pairs(pairs)


def _linked(
    pairs: DataFrame, segments: DataFrame, join: JaccardJoin, are_few: bool
) -> DataFrame:
    """Sum each pair's overlap across fragments and return the pairs that meet the threshold as (node, parent) edges."""
    by_fragment = pairs.withColumn(
        "fragment", F.explode(F.sequence(F.lit(0), F.lit(join.fragments - 1)))
    )
    left, right = (
        segments.filter(side).select("node", "fragment", "grams")
        for side in ("is_one", "is_other")
    )
    if are_few:
        with_left = left.join(F.broadcast(pairs), "node")
    else:
        with_left = look_up(by_fragment, left, ["node", "fragment"], "inner")
    return (
        look_up(
            with_left,
            _add_other_prefix(right, "fragment"),
            ["other_node", "fragment"],
            "inner",
            like_rows=by_fragment,
        )
        .groupBy(*pairs.columns)
        .agg(F.sum(F.size(F.array_intersect("grams", "other_grams"))).alias("overlap"))
        .filter(join.links(F.col("overlap")))
        .select("node", F.col("other_node").alias("parent"))
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "node", "left")
        .withColumn("root", F.coalesce("parent", "node"))
        .drop("parent")
    )


def _with_component_id(doc_sets: DataFrame, nodes: DataFrame) -> DataFrame:
    representatives = nodes.groupBy("root").agg(F.min("first").alias("first"))
    representative_by_set = look_up(
        nodes.select("set_key", "root"), representatives, ["root"], "inner"
    ).drop("root")
    return look_up(doc_sets.drop("prefix"), representative_by_set, ["set_key"]).select(
        "doc_id",
        "size",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("first.row_key", "row_key").alias("first_row"),
    )
