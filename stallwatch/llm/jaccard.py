"""Exact near-duplicate clustering using a grouped prefix join on word shingles (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Sets with the
same prefix and size form a group and pass or fail every filter together, so the filters run on pairs of groups, and
only the remaining candidate pairs are expanded to their members and verified.

1. Identical sets are deduplicated into one node. Sets whose prefix shingles occur in no other set are pruned.
2. The rest are ordered by shingle frequency and grouped. Each group is assigned a leader that shares a prefix
   shingle with it, and the sets with the same leader (a family) are split into partitions of bounded size (packs).
3. Each pack and its leader are self-joined in one task (a tile), which emits only a spanning forest. This connects
   any number of near-duplicates of one text in linear time.
4. Two packs are joined only if they may still contain an edge between different components, so no match is missed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log2,
    max_by,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stallwatch.llm.balancing import (
    stage_shuffle_output,
    prepare_lookup_table,
    count_skew_splits,
    filter_by_ids,
    with_parts,
)
from stallwatch.llm.components import (
    find_component_roots,
    label_components,
    with_component_ids,
)
from stallwatch.llm.shingles import pairwise_intersection_sizes, build_shingle_sets
from stallwatch.workspace import checkpoint, staged, staging_scope

# Number of shingles per set used in the initial screening pass, as a multiple of the prefix length.
_SCREENED_PREFIXES = 1.5

# When sizing packs, every this many shingles count as one additional set.
_SHINGLES_PER_PLACE = 2048


class JaccardJoinConfig(NamedTuple):
    """Join settings: shingle `width` in words, minimum Jaccard similarity in `percent`, and `pack_size` sets per task."""

    width: int = 5
    percent: int = 80
    pack_size: int = 256

    def suffix_length(self, size: Column) -> Column:
        """Return the number of shingles after the prefix: one less than the minimum overlap required for a match."""
        return call_function("div", size * self.percent - 1, lit(100))


def _find_candidate_docs(screened: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return one `doc_id` for each set that may match a different set.

    A set with too many private shingles (those in no other set) cannot reach the threshold. For most sets, a subset
    of their shingles is enough to prove this; all other sets remain candidates.
    """
    by_shingle = screened.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    private_counts = (
        by_shingle.agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .filter(col("node") == col("last"))
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    sets = (
        screened.filter(col("size") > 0)
        .groupBy("node", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    max_overlap = col("size") - coalesce("private", lit(0))
    return (
        sets.join(private_counts, "node", "left")
        .filter(max_overlap > join.suffix_length(col("size")))
        .select("doc_id")
    )


def _order_shingles_by_frequency(sets: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return each set's `node`, `size`, `shared` shingles in ascending frequency order, `prefix` and `group`.

    Shingles unique to one set would sort first and match nothing, so they only shorten the prefix. For shared
    shingles, the log frequency replaces the top byte of the hash, so a numeric sort orders them by frequency.
    """
    occurrences = sets.select("node", "size", explode("shingles").alias("shingle"))
    counts = occurrences.groupBy("shingle").count().filter(col("count") > 1)
    frequencies = stage_shuffle_output(
        counts.select("shingle", (3 * log2("count")).cast("long").alias("frequency"))
    )
    sort_key = shiftleft("frequency", 56).bitwiseOR(shiftrightunsigned("shingle", 8))
    ordered = (
        occurrences.join(frequencies.hint("shuffle_hash"), "shingle")
        .groupBy("node", "size")
        .agg(sort_array(collect_list(sort_key)).alias("shared"))
    )
    prefix_length = (F.size("shared") - join.suffix_length(col("size"))).cast("int")
    return (
        ordered.withColumn("shared", array_distinct("shared"))
        .filter(prefix_length > 0)
        .withColumn("prefix", F.slice("shared", 1, prefix_length))
        .withColumn("group", xxhash64("size", "prefix"))
    )


def _select_group_leaders(ordered: DataFrame) -> DataFrame:
    """Select a `leader` for each `group`.

    Of the sets that share a prefix shingle with the group, the leader has the lowest fraction of private shingles.
    """
    rank = struct((1 - F.size("prefix") / col("size")).alias("privacy"), "node")
    groups = ordered.groupBy("group", "prefix").agg(F.min(rank).alias("rank"))
    postings = stage_shuffle_output(
        groups.select("group", "rank.*", explode("prefix").alias("shingle"))
    )
    shingle_leaders = prepare_lookup_table(
        postings.groupBy("shingle").agg(F.min(struct("privacy", "node")).alias("best"))
    )
    return (
        postings.join(shingle_leaders, "shingle")
        .groupBy("group")
        .agg(F.min("best")["node"].alias("leader"))
    )


def _assign_packs(
    members: DataFrame, family_key: Column, join: JaccardJoinConfig
) -> DataFrame:
    """Add a `pack` column that splits each family into partitions of about `pack_size` sets, or fewer large sets."""
    members = members.withColumn("family", family_key)
    split_counts = count_skew_splits(
        members, "family", 1 + col("size") / _SHINGLES_PER_PLACE, join.pack_size
    )
    return with_parts(members, split_counts, "family", "node").withColumn(
        "pack", xxhash64("family", "part")
    )


def _build_family_tiles(members: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return (`tile`, `node`) rows for each pack's members and their leader."""
    pack_members = _assign_packs(members, col("leader"), join)
    return pack_members.select(
        col("pack").alias("tile"), explode(array("node", "leader")).alias("node")
    ).distinct()


def _build_cross_component_tiles(
    members: DataFrame, roots: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return (`tile`, `node`) rows for each pair of packs that may connect different components of `roots`."""
    roots = prepare_lookup_table(roots)
    labelled_members = members.join(roots, "node", "left").join(
        roots.toDF("leader", "leader_root"), "leader", "left"
    )
    labelled_members = labelled_members.withColumn("root", coalesce("root", "node"))
    # Partition sets in their leader's component separately from the rest, so their packs need not be compared again.
    in_leader_component = col("root") == coalesce("leader_root", "leader")
    pack_members = stage_shuffle_output(
        _assign_packs(labelled_members, xxhash64("leader", in_leader_component), join)
    )

    groups = pack_members.select("pack", "root", "size", "prefix").distinct()
    # Positional filter: two sets can only overlap from their first common shingle onwards. This gives an upper bound,
    # `reach`, on the size of a matching set.
    n_shared = (F.size("prefix") + join.suffix_length(col("size"))).alias("shared")
    max_match_size = (col("shared") - col("place")) * (
        100 + join.percent
    ) / join.percent - col("size")
    postings = stage_shuffle_output(
        groups.select(
            "pack",
            "root",
            "size",
            n_shared,
            posexplode("prefix").alias("place", "shingle"),
        )
        .groupBy("shingle", "pack")
        .agg(
            F.min("size").alias("size"),
            F.max(max_match_size).alias("reach"),
            count("*").alias("groups"),
            when(F.min("root") == F.max("root"), F.min("root")).alias("root"),
        )
    )
    # Packs within a shingle's main component are already connected, so each pair must include a pack outside it.
    main_roots = prepare_lookup_table(
        postings.groupBy("shingle").agg(max_by("root", "groups").alias("main_root"))
    )
    non_main_postings = postings.join(main_roots, "shingle").filter(
        ~coalesce(col("root") == col("main_root"), lit(False))
    )
    pairs = (
        non_main_postings.alias("a")
        .join(postings.alias("b"), "shingle")
        .filter(
            "a.size <= b.reach AND b.size <= a.reach AND coalesce(a.root != b.root, true)"
        )
        .select(sort_array(array_distinct(array("a.pack", "b.pack"))).alias("packs"))
        .distinct()
    )
    tiles = stage_shuffle_output(
        pairs.select(xxhash64("packs").alias("tile"), explode("packs").alias("pack"))
    )
    return tiles.join(pack_members, "pack").select("tile", "node")


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Filter a tile's group pairs, verify their members, and map each to the smallest node in its component."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    shared = tile["shared"].to_numpy()

    def meets_threshold(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 100 * overlap >= percent * (np.add.outer(sizes, sizes) - overlap)

    _, first_rows, group_indices = np.unique(
        tile["group"].to_numpy(), return_index=True, return_inverse=True
    )
    lengths = np.array([len(shingles) for shingles in shared[first_rows]])
    suffix_lengths = (sizes[first_rows] * percent - 1) // 100
    prefix_overlap = pairwise_intersection_sizes(
        [
            shingles[:length]
            for shingles, length in zip(shared[first_rows], lengths - suffix_lengths)
        ]
    )
    # Any other shared shingle lies in the suffix of the set whose prefix ends first.
    max_overlap = np.minimum(
        prefix_overlap + np.maximum.outer(suffix_lengths, suffix_lengths),
        np.minimum.outer(lengths, lengths),
    )
    candidates = (
        (prefix_overlap > 0) & meets_threshold(max_overlap, sizes[first_rows])
    )[np.ix_(group_indices, group_indices)]
    np.fill_diagonal(candidates, False)

    candidate_rows = np.flatnonzero(candidates.any(axis=1))
    adjacency = candidates[np.ix_(candidate_rows, candidate_rows)] & meets_threshold(
        pairwise_intersection_sizes(shared[candidate_rows]), sizes[candidate_rows]
    )
    return pa.table(
        {
            "node": nodes[candidate_rows],
            "root": nodes[candidate_rows][label_components(adjacency)],
        }
    )


def _links(tiles: DataFrame, ordered: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    percent = join.percent
    tile_members = ordered.select("node", "size", "group", "shared").join(
        prepare_lookup_table(tiles), "node"
    )
    return tile_members.groupBy("tile").applyInArrow(
        lambda tile: _join_tile(tile, percent), "node long, root long"
    )


def cluster_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the cluster's smallest id) per document (`doc_id`, `text`).

    Each document is represented by its distinct shingles of `join.width` words, with ASCII letters lowercased; a
    shorter text forms a single shingle. Clusters are exact for any `pack_size`, barring 64-bit hash collisions.

    Null or blank texts have empty sets and match nothing, not even each other. Long texts are not truncated. The
    threshold is inclusive. Duplicate rows each produce an output row in the same cluster, and a null id is never the
    smallest. Other columns are ignored, regardless of name. Empty input yields an empty result.
    """
    if join.width < 1 or not 0 < join.percent <= 100 or join.pack_size < 1:
        raise ValueError(
            "width and pack_size must be positive, and percent between 1 and 100."
        )
    with staging_scope(docs.sparkSession):
        screened = staged(
            build_shingle_sets(
                docs, join.width, _SCREENED_PREFIXES * (101 - join.percent) / 100
            )
        )
        candidate_docs = filter_by_ids(
            docs.select("doc_id", "text"), _find_candidate_docs(screened, join)
        )
        ordered = stage_shuffle_output(
            _order_shingles_by_frequency(
                staged(build_shingle_sets(candidate_docs, join.width)), join
            )
        )
        members = ordered.drop("shared").join(
            prepare_lookup_table(_select_group_leaders(ordered)), "group"
        )

        roots = find_component_roots(
            _links(_build_family_tiles(members, join), ordered, join)
        )
        roots = find_component_roots(
            roots.union(
                _links(
                    _build_cross_component_tiles(members, roots, join), ordered, join
                )
            )
        )
        clusters = with_component_ids(screened.drop("shingles"), roots, "doc_id")
        return checkpoint(
            clusters.select("doc_id", col("size").alias("n_shingles"), "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns, deduplicated by `doc_id`."""
    clusters = cluster_near_duplicates(docs, join)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    ids = clusters.groupBy("doc_id").agg(
        bool_or(is_canonical).alias("stays"), count("*").alias("rows")
    )
    ids = stage_shuffle_output(ids.filter(~col("stays") | (col("rows") > 1)))
    canonical_docs = filter_by_ids(
        docs, ids.filter(~col("stays")).select("doc_id"), present=False
    )
    return (
        canonical_docs
        if ids.filter("stays").isEmpty()
        else canonical_docs.dropDuplicates(["doc_id"])
    )
