"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

All documents in a source share one sampling rate, which is rarely an integer. Rounding each document
independently would miss the source's target by a random amount. Instead, fractional parts are rounded in pairs:
mass (in words) is randomly transferred between them until one is 0 or 1, preserving each expectation and the sum.
Each group's residual fraction is passed up a reduction tree, so no single task has to process a large source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.llm.columns import word_count
from shelfscore.llm.steps import store
from shelfscore.runtime.scratch import delete_materialized
from shelfscore.runtime.sizing import spread

# Average number of fractions combined at each node of the reduction tree.
FAN_IN = 128


def repeating_weights(pattern: Sequence[float]) -> Callable[[Column], Column]:
    """Return a weight function that cycles through ``pattern`` over sources in code-point order, nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit(list(pattern))[source_index % len(pattern)]

    return get_weight


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[Column], Column],
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``share`` times the corpus word count.

    ``weight_fn`` maps the source column to a weight; null and negative weights are treated as 0. Targets are capped
    at ``max_copies`` times the source's word count, and the excess is redistributed by weight. Each source ends up
    within half a document of its target, because the residual fraction at its root is rounded to the nearest integer.
    Random draws are hashes of ids and ``seed``, so results are deterministic across reruns and task retries.

    Returns (doc_id, source, size, source_size, target, copies) for every row; other columns are ignored.
    Null is treated as a regular source. Null or blank texts have size 0 and no copies; long texts are not truncated.
    Duplicate rows and rows with a null doc_id count as separate documents. Empty input produces empty output.
    """
    word_counts = spread(docs.select("doc_id", "source", "text")).select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    doc_sizes = store(word_counts, "sizes")
    targets = store(
        _compute_source_targets(doc_sizes, weight_fn, share, max_copies), "targets"
    )
    rate = F.when(
        F.col("size") > 0,
        F.least(F.col("target") / F.col("source_size"), F.lit(max_copies)),
    ).otherwise(0)
    doc_rates = doc_sizes.join(
        targets, F.col("source").eqNullSafe(F.col("name"))
    ).withColumn("rate", rate)

    levels = _build_reduction_tree(
        doc_rates, targets.agg(F.max("n_documents")).first()[0] or 0, seed
    )
    rounded_up = reduce(
        DataFrame.union,
        [level.select(F.explode("rounded_up").alias("row")) for level in levels],
        levels[-1].filter("2 * open.mass >= open.size").select("open.row"),
    )
    copies = F.floor("rate") + F.coalesce("extra", F.lit(0))
    mixed = doc_rates.join(
        rounded_up.withColumn("extra", F.lit(1)), "row", "left"
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )
    result = store(mixed, "mix")
    delete_materialized(doc_sizes, targets, *levels)
    return result


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count in ``mix``, numbering the copies from 1 in ``copy``.

    An existing ``copy`` column is replaced. Rows that share a doc_id all use its rounded mean copy count,
    and rows with a null doc_id are dropped.
    """
    counts = (
        mix.groupBy("doc_id")
        .agg(F.round(F.avg("copies")).cast("int").alias("copies"))
        .filter("copies > 0")
    )
    joined = (
        docs.drop("copy")
        .select("doc_id", F.struct("*").alias("document"))
        .join(counts, "doc_id")
    )
    return joined.select(
        "document.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weight_fn: Callable[[Column], Column],
    share: float,
    max_copies: int,
) -> DataFrame:
    """Compute each source's target by water-filling: min(ceiling, level * weight) at the level that uses the budget.

    Sources saturate in order of ceiling / weight. Assuming that only a prefix of them is saturated gives a
    lower bound on the level, and the largest such bound is the exact level. The window sorts in a single task,
    but its input is already aggregated to one row per source.
    """
    sources = (
        doc_sizes.groupBy(F.col("source").alias("name"))
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
        .withColumn(
            "weight", F.greatest(weight_fn(F.col("name")).cast("double"), F.lit(0.0))
        )
        .withColumn("ceiling", F.col("source_size").cast("double") * max_copies)
    )
    saturation_order = Window.orderBy(
        F.try_divide("ceiling", "weight").asc_nulls_last(), "name"
    )
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_words = (
        share * F.sum("source_size").over(all_rows)
        - F.sum("ceiling").over(cumulative)
        + F.col("ceiling")
    )
    remaining_weight = (
        F.sum("weight").over(all_rows)
        - F.sum("weight").over(cumulative)
        + F.col("weight")
    )
    level = F.coalesce(F.max("bound").over(all_rows), F.lit(0.0))
    return sources.withColumn(
        "bound", F.try_divide(remaining_words, remaining_weight)
    ).select(
        "name",
        "source_size",
        "n_documents",
        F.least("ceiling", level * F.col("weight")).alias("target"),
    )


def _build_reduction_tree(
    doc_rates: DataFrame, max_source_docs: int, seed: int
) -> list[DataFrame]:
    """Materialize the tree levels, leaves first. Each node holds ``rounded_up`` row ids and one residual, ``open``."""
    mass = (F.col("rate") - F.floor("rate")) * F.col("size")
    leaf_id = F.pmod(
        F.xxhash64(F.lit(seed), F.coalesce("doc_id", "row")),
        F.ceil(F.col("n_documents") / FAN_IN),
    )
    fractions = doc_rates.filter(mass > 0).select(
        "source",
        leaf_id.alias("node"),
        F.struct("size", "doc_id", "row", mass.alias("mass")).alias("open"),
    )
    levels = []
    while True:
        nodes = fractions.groupBy("source", "node").agg(
            F.sort_array(F.collect_list("open"), False).alias("met")
        )
        rounded = nodes.withColumn(
            "outcome", _round_fractions(F.col("met"), F.lit(f"{seed}:{len(levels)}"))
        )
        levels.append(store(rounded.select("source", "node", "outcome.*"), "pivots"))
        if FAN_IN ** len(levels) >= max_source_docs:
            return levels
        fractions = levels[-1].selectExpr(
            "source", f"node DIV {FAN_IN} AS node", "open"
        )


def _round_fractions(fractions: Column, salt: Column) -> Column:
    """Round fractions pairwise, largest documents first so that the residual tends to be a small document."""

    def round_pair(state: Column, second: Column) -> Column:
        first = state["open"]
        total = first["mass"] + second["mass"]

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            capped = _rounding_state(
                F.array_append(state["rounded_up"], receiver["row"]),
                donor,
                total - receiver["size"],
            )
            return F.when(total >= receiver["size"], capped).otherwise(
                _rounding_state(state["rounded_up"], receiver, total)
            )

        # Move the first mass to its upper or lower bound, with the probability that preserves its expected value.
        upper = F.least(first["size"], total)
        lower = F.greatest(total - second["size"], F.lit(0.0))
        uniform = F.shiftrightunsigned(
            F.xxhash64(salt, first["doc_id"], second["doc_id"], total), 11
        ) / float(1 << 53)
        first_receives = uniform * (upper - lower) < first["mass"] - lower
        return F.when(first_receives, transfer_mass(first, second)).otherwise(
            transfer_mass(second, first)
        )

    initial_state = _rounding_state(
        F.array().cast("array<bigint>"), fractions[0], fractions[0]["mass"]
    )
    return F.aggregate(
        F.slice(fractions, 2, F.size(fractions)), initial_state, round_pair
    )


def _rounding_state(rounded_up: Column, residual: Column, mass: Column) -> Column:
    return F.struct(
        rounded_up.alias("rounded_up"), residual.withField("mass", mass).alias("open")
    )
