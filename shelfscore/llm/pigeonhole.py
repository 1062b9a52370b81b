"""Partition-based candidate generation for a Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most H tokens, where H is derived from their sizes. Tokens are hashed into a fixed
number of segments per size band. Each set is indexed by its subset in every segment and by the 1-deletion
neighbours of those subsets (the subset with one token removed). A probing set then allocates H + 1 steps across
its segments. The first step on a segment finds the sets that match it exactly, and the second finds those that
differ by one token. A set that matches no probe differs in more than H tokens, so any allocation finds every
similar pair. Steps are allocated to the shortest posting lists, which avoids empty segments and boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.llm.arrays import (
    flatten_list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    split_batch,
)
from shelfscore.llm.steps import store
from shelfscore.runtime.scratch import delete_materialized

# Segments per step of the largest set that can probe a band. Must be at least 0.5. Higher values give
# the allocation more choice, but make the subsets smaller and therefore less selective.
SEGMENTS_PER_STEP = 0.7

TOKENS_PER_SLICE = 200_000


class Candidates(NamedTuple):
    """Two materialized tables with join key ``list``. In any similar pair, each set probes a list containing the other.

    ``probes`` has (list, set_id, first), where ``first`` is the lowest set ID in the posting list. ``index`` has
    (list, set_id) for the probed lists.
    """

    index: DataFrame
    probes: DataFrame


def find_candidates(sets: DataFrame, threshold: Fraction) -> Candidates:
    """Index the non-empty (set_id, size, shingles) sets and select the posting lists each one must probe."""
    banded = _assign_size_bands(sets, threshold)
    subsets = store(_compute_signatures(banded, less_one=False), "subsets")
    # 1-deletion neighbours are only matched against whole subsets, so drop those without a match early.
    signatures = store(subsets.select("signature").distinct(), "signatures")
    neighbours = store(
        _compute_signatures(banded, less_one=True).join(
            signatures, "signature", "semi"
        ),
        "neighbours",
    )

    entries = subsets.withColumn("is_whole", F.lit(True)).unionByName(
        neighbours.withColumn("is_whole", F.lit(False))
    )
    indexed = entries.filter("is_own_band")
    is_whole = F.col("is_whole")
    list_stats = indexed.groupBy("signature").agg(
        F.count_if(is_whole).alias("n_whole"),
        F.count_if(~is_whole).alias("n_less_one"),
        F.min(F.when(is_whole, F.col("set_id"))).alias("first_whole"),
        F.min(F.when(~is_whole, F.col("set_id"))).alias("first_less_one"),
    )
    list_stats = store(list_stats, "lists")
    probes = store(
        _select_cheapest_probes(entries.join(list_stats, "signature", "left")), "probes"
    )
    index = indexed.selectExpr("if(is_whole, signature, ~signature) AS list", "set_id")
    probed_lists = store(probes.select("list").distinct(), "probed-lists")
    index = store(index.join(probed_lists, "list", "semi"), "index")
    delete_materialized(subsets, signatures, neighbours, list_stats, probed_lists)
    return Candidates(index, probes)


def _assign_size_bands(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each set into one row per size band that could contain a match. Band b covers the b-bit sizes."""
    num, den = threshold.as_integer_ratio()
    min_match_size = f"(size * {num} + {den} - 1) DIV {den}"
    max_match_size = f"size * {den} DIV {num}"
    bands = F.expr(
        f"sequence(length(bin({min_match_size})), length(bin({max_match_size})))"
    )
    band_max_size = "(shiftleft(1L, band) - 1)"
    return sets.withColumn("band", F.explode(bands)).selectExpr(
        "set_id",
        "band",
        "band = length(bin(size)) AS is_own_band",
        f"{den - num} * (size + least({max_match_size}, {band_max_size})) DIV {den + num} + 1 AS steps",
        f"ceil({SEGMENTS_PER_STEP}D * ({den - num} * {band_max_size} DIV {num} + 1)) AS segments",
        "shingles",
    )


def _compute_signatures(banded: DataFrame, less_one: bool) -> DataFrame:
    """Hash each set's subset in every segment or, if ``less_one`` is set, the subsets' 1-deletion neighbours.

    The signature is a sum of token hashes, so removing a token takes a single subtraction.
    """
    passthrough_cols = ["set_id", "band", "is_own_band", "steps"]

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, sizes = flatten_list_array(batch["shingles"])
        segments = batch["segments"].to_numpy()
        slot_row = lengths_to_run_ids(segments)
        first_slot = lengths_to_offsets(segments)[:-1]
        slot_segment = np.arange(len(slot_row)) - first_slot[slot_row]
        signatures = splitmix64(
            (slot_segment << 8 | batch["band"].to_numpy()[slot_row]).view(np.uint64)
        )
        slots = np.repeat(first_slot, sizes) + tokens % np.repeat(segments, sizes)
        token_hashes = splitmix64(tokens.view(np.uint64))
        np.add.at(signatures, slots, token_hashes)
        if less_one:
            slot_row = slot_row[slots]
            slot_segment = slot_segment[slots]
            signatures = signatures[slots] - token_hashes
        result = (
            batch.select(passthrough_cols)
            .take(slot_row)
            .append_column("segment", pa.array(slot_segment))
        )
        return result.append_column("signature", pa.array(signatures.view(np.int64)))

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                hash_batch,
                split_batch(
                    batch,
                    batch["shingles"].value_lengths().to_numpy(),
                    TOKENS_PER_SLICE,
                ),
            )

    schema = "set_id long, band int, is_own_band boolean, steps long, segment long, signature long"
    return banded.mapInArrow(hash_partition, schema)


def _select_cheapest_probes(entries: DataFrame) -> DataFrame:
    """Select each set's lowest-cost steps. Costs are cumulative, so step 2 is never selected without step 1.

    Step 1 looks up the whole subset among the whole subsets. Step 2 looks it up among the 1-deletion
    neighbours, and looks up its own 1-deletion neighbours among the whole subsets.
    """
    whole_lookup = "if(is_whole, 1, 2), signature, first_whole, coalesce(n_whole - int(is_whole AND is_own_band), 0)"
    deletion_lookup = (
        "2, ~signature, first_less_one, if(is_whole, coalesce(n_less_one, 0), NULL)"
    )
    lookups = entries.repartition("set_id", "band").selectExpr(
        "set_id",
        "band",
        "steps",
        "segment",
        f"stack(2, {whole_lookup}, {deletion_lookup}) AS (step, list, first, cost)",
    )
    band_window = Window.partitionBy("set_id", "band")
    segment_window = Window.partitionBy("set_id", "band", "segment")
    return (
        lookups.filter("cost IS NOT NULL")
        .withColumn("price", F.sum("cost").over(segment_window.orderBy("step")))
        .withColumn(
            "choice",
            F.dense_rank().over(band_window.orderBy("price", "step", "segment")),
        )
        .filter("choice <= steps AND cost > 0")
        .select("list", "set_id", "first")
    )
