"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Identical sets are deduplicated. A set is pruned if it has too many exclusive shingles (found in no other set)
   to reach the threshold with any other. This bound shrinks the index without causing false negatives.
2. ``pigeonhole`` indexes the sets and finds, for each one, the posting lists that must contain all its matches.
3. Candidates are verified exactly, without materializing pairs, which would be too numerous in a large cluster.
   Sets connected through their lowest-id candidates are verified in blocks of bounded size, which connects most
   of each cluster. Each set then probes only the blocks where it has a candidate in a larger component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.llm.arrays import flatten_list_array, lengths_to_offsets
from shelfscore.llm.pigeonhole import Candidates, find_candidates
from shelfscore.llm.shingles import build_shingle_sets
from shelfscore.llm.steps import STEP_SETTINGS, store
from shelfscore.operators.components import connected_components
from shelfscore.operators.frames import union_all
from shelfscore.runtime.scratch import delete_materialized
from shelfscore.runtime.session import with_settings
from shelfscore.runtime.sizing import spread

# Approximate size of a verification task: shingles on the build side, and sets on the probe side.
SHINGLES_PER_BLOCK = 40_000
GUESTS_PER_TASK = 1_000

# Exclusive shingles are counted over this multiple of the smallest hash range fraction that could prune a set.
SHINGLE_SAMPLE_MARGIN = 1.6
# That count is the join's largest shuffle, so it runs in parts to keep only one part on disk at a time.
SHINGLE_SAMPLE_PARTS = 2


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit hash.
    Returns (doc_id, n_shingles, component_id), where component_id is the lowest doc_id in the connected component.

    A text with fewer than ``width`` words is a single shingle. Null or blank text has no shingles and matches
    nothing, and long texts are not truncated. The threshold is inclusive. The output has one row per doc_id:
    for duplicate ids the largest set is used, and rows with a null doc_id are dropped. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    members, distinct_sets = _deduplicate_shingle_sets(texts, width, ratio)
    can_match = ratio.denominator * (
        F.col("size") - F.col("n_private")
    ) >= ratio.numerator * F.col("size")
    eligible_docs = distinct_sets.filter(can_match).selectExpr(
        "set_id AS doc_id", "fingerprint"
    )
    full_sets = build_shingle_sets(
        spread(texts.join(eligible_docs, "doc_id", "semi")), width
    )
    sets = store(
        full_sets.join(eligible_docs, ["doc_id", "fingerprint"], "semi")
        .dropDuplicates(["doc_id", "fingerprint"])
        .selectExpr("doc_id AS set_id", "size", "shingles"),
        "sets",
    )
    components = _cluster_sets(sets, ratio)
    delete_materialized(distinct_sets, sets)
    doc_components = members.join(components, "set_id", "left")
    groups = store(
        doc_components.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, set_id) AS component_id",
        ),
        "groups",
    )
    delete_materialized(members, components)
    return groups


def deduplicate_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop rows of ``docs`` that are near duplicates of a lower doc_id, preserving all columns.

    Rows with the same doc_id and text are deduplicated; if their other columns differ, the row whose JSON sorts
    first is kept. Rows with a null doc_id are not clustered and are all kept. Empty input produces empty output.
    """
    groups = find_near_duplicate_groups(docs, width, threshold)
    near_duplicate_ids = groups.filter("doc_id <> component_id").select("doc_id")
    repeated_ids = (
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    repeated_ids = store(
        repeated_ids.join(near_duplicate_ids, "doc_id", "anti"), "repeated-ids"
    )
    excluded_ids = store(near_duplicate_ids.union(repeated_ids), "copies")
    delete_materialized(groups)

    # Compare full texts only for rows that share a doc_id.
    rows = docs.select("doc_id", F.struct("*").alias("document"))
    by_id_and_text = rows.join(repeated_ids, "doc_id", "semi").groupBy(
        "doc_id", "document.text"
    )
    deduplicated = by_id_and_text.agg(
        F.min_by("document", F.to_json("document")).alias("document")
    ).select("document.*")
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "anti"
    ).union(deduplicated)


def _deduplicate_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, size, set_id) per document and (fingerprint, set_id, size, n_private) per distinct set.

    ``n_private`` is a lower bound on the number of shingles exclusive to the set.
    """
    sampled_sets = store(
        build_shingle_sets(
            spread(texts), width, SHINGLE_SAMPLE_MARGIN * (1 - threshold)
        ),
        "census",
    )
    set_hash = F.xxhash64("fingerprint").alias("tag")
    exploded = sampled_sets.select(set_hash, "shingles").select(
        "tag", F.explode("shingles").alias("shingle")
    )
    shingle_part = F.pmod("shingle", F.lit(SHINGLE_SAMPLE_PARTS))
    partial_counts = [
        store(
            _count_exclusive_shingles(exploded.filter(shingle_part == part)), "private"
        )
        for part in range(SHINGLE_SAMPLE_PARTS)
    ]
    exclusive_counts = (
        union_all(partial_counts).groupBy("tag").agg(F.sum("count").alias("n_private"))
    )
    largest_sets = sampled_sets.groupBy("doc_id").agg(
        F.max(F.struct("size", "fingerprint")).alias("largest")
    )
    documents = largest_sets.select("doc_id", "largest.*")
    # Discard the count on a hash collision, since it is not a valid bound for either set.
    valid_count = F.when(
        F.count("*").over(Window.partitionBy("tag")) == 1, F.col("n_private")
    )
    distinct_sets = store(
        documents.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min("doc_id").alias("set_id"), set_hash)
        .join(exclusive_counts, "tag", "left")
        .select(
            "fingerprint",
            "set_id",
            "size",
            F.coalesce(valid_count, F.lit(0)).alias("n_private"),
        ),
        "distinct-sets",
    )
    members = documents.join(
        distinct_sets.select("fingerprint", "set_id"), "fingerprint", "left"
    )
    members = store(
        members.selectExpr("doc_id", "size", "coalesce(set_id, doc_id) AS set_id"),
        "members",
    )
    delete_materialized(sampled_sets, *partial_counts)
    return members, distinct_sets


def _count_exclusive_shingles(tagged_shingles: DataFrame) -> DataFrame:
    """Given (tag, shingle) rows, return the ``count`` of shingles exclusive to each tag."""
    tag_bounds = tagged_shingles.groupBy("shingle").agg(
        F.min("tag").alias("tag"), F.max("tag").alias("other_tag")
    )
    return tag_bounds.filter("tag = other_tag").groupBy("tag").count()


def _cluster_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a materialized table with (set_id, component) for the ``sets`` that have a candidate."""
    candidates = find_candidates(sets, threshold)
    assignments = _assign_blocks(sets, candidates.probes)

    # Compare the sets in each block with each other and with their lowest-id candidates.
    build_side = assignments.selectExpr(
        "set_id", "set_id AS component", "block", "true AS is_host"
    )
    probe_side = assignments.filter("lowest <> set_id").selectExpr(
        "lowest", "lowest", "block", "false"
    )
    tasks = (
        build_side.union(probe_side)
        .groupBy("set_id", "component", "block")
        .agg(F.bool_or("is_host").alias("is_host"))
    )
    initial_components = _merge(
        assignments.withColumn("component", F.col("set_id")),
        tasks,
        sets,
        threshold,
        hosts_meet=True,
    )

    pending = _find_pending_candidates(candidates, initial_components)
    final_components = _merge(
        initial_components,
        _build_verification_tasks(pending, initial_components),
        sets,
        threshold,
        hosts_meet=False,
    )
    delete_materialized(*candidates, assignments, initial_components, pending)
    return final_components


def _find_components(edges: DataFrame) -> DataFrame:
    with with_settings(edges.sparkSession, STEP_SETTINGS):
        return connected_components(edges)


def _salted_key(key_column: str, parts: str) -> Column:
    return F.xxhash64(key_column, F.pmod(F.xxhash64("set_id"), parts))


def _assign_blocks(sets: DataFrame, probes: DataFrame) -> DataFrame:
    """Return (set_id, lowest, block) for sets with a candidate; the rest cannot match in either direction.

    Sets connected through their lowest-id candidates share a root (``home``). Large groups are salted across
    multiple blocks.
    """
    min_candidates = store(
        probes.groupBy("set_id").agg(F.min(F.least("first", "set_id")).alias("lowest")),
        "lowest",
    )
    roots = _find_components(min_candidates.toDF("a", "b")).toDF("set_id", "home")
    sets_with_root = sets.join(min_candidates, "set_id").join(roots, "set_id", "left")
    sets_with_root = store(
        sets_with_root.selectExpr(
            "set_id", "size", "lowest", "coalesce(home, set_id) AS home"
        ),
        "homes",
    )
    block_counts = store(
        sets_with_root.groupBy("home").agg(
            F.ceil(F.sum("size") / SHINGLES_PER_BLOCK).alias("blocks")
        ),
        "widths",
    )
    assignments = sets_with_root.join(block_counts, "home").select(
        "set_id", "lowest", _salted_key("home", "blocks").alias("block")
    )
    assignments = store(assignments, "blocks")
    delete_materialized(min_candidates, sets_with_root, block_counts)
    return assignments


def _find_pending_candidates(
    candidates: Candidates, assignments: DataFrame
) -> DataFrame:
    """Return (set_id, component, block) for each set and each other block where it has a higher-ranked candidate.

    Components are ranked by size. A match can be found from either side, so only the lower-ranked set needs to
    probe, which avoids shuffling the members of a large cluster to other blocks.
    """
    rank = F.expr(
        "CAST(count(*) AS decimal(17, 0)) * 18446744073709551616BD - component"
    ).alias("rank")
    ranks = store(assignments.groupBy("component").agg(rank), "ranks")
    ranked_sets = store(assignments.join(ranks, "component"), "ranked")
    block_ranks = candidates.index.join(ranked_sets, "set_id").groupBy(
        "list", F.col("block").alias("visited")
    )
    block_ranks = store(block_ranks.agg(F.max("rank").alias("highest")), "held-lists")
    list_ranks = store(
        block_ranks.groupBy("list").agg(F.max("highest").alias("top")), "tops"
    )
    outranked_probes = store(
        candidates.probes.join(ranked_sets, "set_id")
        .join(list_ranks, "list")
        .filter("rank < top"),
        "outranked",
    )
    pending = outranked_probes.join(block_ranks, "list").filter(
        "rank < highest AND block <> visited"
    )
    pending = store(
        pending.selectExpr("set_id", "component", "visited AS block").distinct(),
        "visits",
    )
    delete_materialized(ranks, ranked_sets, block_ranks, list_ranks, outranked_probes)
    return pending


def _build_verification_tasks(pending: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assign build and probe rows to tasks, salting blocks with many probes and replicating their build side."""
    task_counts = store(
        pending.groupBy("block").agg(
            F.ceil(F.count("*") / GUESTS_PER_TASK).alias("sittings")
        ),
        "demand",
    )
    probe_side = pending.join(task_counts, "block").select(
        "set_id", "component", _salted_key("block", "sittings"), F.lit(False)
    )
    build_side = assignments.join(task_counts, "block").withColumn(
        "sitting", F.expr("explode(sequence(0L, sittings - 1))")
    )
    salted_block = F.xxhash64("block", "sitting").alias("block")
    return build_side.select(
        "set_id", "component", salted_block, F.lit(True).alias("is_host")
    ).union(probe_side)


def _merge(
    assignments: DataFrame,
    tasks: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    hosts_meet: bool,
) -> DataFrame:
    """Verify the (set_id, component, block, is_host) rows in ``tasks`` and update the components in ``assignments``.

    ``is_host`` marks build-side rows. If ``hosts_meet`` is true, these are also compared with each other.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, records in groupby(_iter_set_records(batches), attrgetter("block")):
            edges += _verify_block(records, threshold, hosts_meet)
            if len(edges) > 10_000:
                yield _to_edge_batch(edges)
                edges = []
        yield _to_edge_batch(edges)

    sorted_tasks = (
        tasks.join(sets, "set_id")
        .repartition("block")
        .sortWithinPartitions("block", F.desc("is_host"))
    )
    roots = _find_components(
        sorted_tasks.select(*_SetRecord._fields).mapInArrow(
            verify_partition, "a long, b long"
        )
    )
    merged = assignments.join(roots, F.col("component") == F.col("node"), "left")
    return store(
        merged.selectExpr("set_id", "coalesce(root, component) AS component", "block"),
        "components",
    )


class _SetRecord(NamedTuple):
    block: int
    is_host: bool
    component: int
    shingles: np.ndarray


def _iter_set_records(batches: Iterable[pa.RecordBatch]) -> Iterator[_SetRecord]:
    for batch in batches:
        shingles, sizes = flatten_list_array(batch["shingles"])
        scalars = [batch[name].to_pylist() for name in _SetRecord._fields[:-1]]
        yield from map(_SetRecord, *scalars, np.split(shingles, np.cumsum(sizes)[:-1]))


def _to_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _verify_block(
    records: Iterable[_SetRecord], threshold: Fraction, hosts_meet: bool
) -> Iterator[tuple[int, int]]:
    """Yield the edges for one block. Build-side records must come first, and only they are held in memory."""
    for is_build_side, side_records in groupby(records, attrgetter("is_host")):
        if is_build_side:
            side_records = list(side_records)
            index = _BlockIndex(side_records, threshold)
        if hosts_meet or not is_build_side:
            for record in side_records:
                yield from index.links_of(record)


class _BlockIndex:
    """Computes a probe set's exact overlap with each build-side set and tracks their connected components."""

    def __init__(self, build_records: list[_SetRecord], threshold: Fraction):
        self.num, self.den = threshold.as_integer_ratio()
        self.components = np.array([record.component for record in build_records])
        self.sizes = np.array([len(record.shingles) for record in build_records])
        self.starts = lengths_to_offsets(self.sizes)[:-1]
        self.universe, self.codes = np.unique(
            np.concatenate([record.shingles for record in build_records]),
            return_inverse=True,
        )

    def links_of(self, probe: _SetRecord) -> list[tuple[int, int]]:
        positions = np.searchsorted(self.universe, probe.shingles) % len(self.universe)
        is_shared = np.zeros(len(self.universe), np.int64)
        is_shared[positions[self.universe[positions] == probe.shingles]] = 1
        overlaps = np.add.reduceat(is_shared[self.codes], self.starts)
        is_similar = self.den * overlaps >= self.num * (
            self.sizes + len(probe.shingles) - overlaps
        )
        root, *others = sorted({probe.component, *self.components[is_similar].tolist()})
        for component in others:
            self.components[self.components == component] = root
        return [(root, component) for component in others]
