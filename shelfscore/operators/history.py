"""Point-in-time (as-of) join between a search log and the catalog.

Each attribute value has a validity interval. Joining on product alone would multiply a hot product's searches
by its entire history, so time is bucketed into periods. A search joins only to the edits in its own period and to
the state carried forward from earlier periods: the values still in effect and the number of prior edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.functions.text import match_score, words
from shelfscore.operators.catalog import BRAND_ATTRIBUTE, concat_distinct
from shelfscore.operators.changes import ATTRIBUTE_KEY
from shelfscore.operators.frames import union_all, with_columns_computed_once
from shelfscore.operators.joins import skew_join
from shelfscore.runtime.scratch import materialize


def match_as_of(
    results: DataFrame,
    attributes: DataFrame,
    edits: DataFrame,
    period_seconds: int = 86_400,
) -> DataFrame:
    """Return (search_id, slot, n_edits, brand, brand_match, attribute_match) as of ``searched_at``.

    Log rows and edits are deduplicated. For edits with the same timestamp, the highest change_id takes precedence.
    """

    def to_period(timestamp_col: str) -> Column:
        return F.floor(F.unix_seconds(timestamp_col) / period_seconds).alias("period")

    join_keys = ["product_uid", "period"]
    impressions = results.select(
        "search_id",
        "slot",
        "product_uid",
        "search_term",
        "searched_at",
        to_period("searched_at"),
    )
    search_log = materialize(impressions.distinct(), "searches")
    edits = edits.drop("received_at").withColumn("period", to_period("changed_at"))
    intervals = materialize(
        _build_validity_intervals(materialize(edits.distinct(), "edits")), "spans"
    )

    first_edits = intervals.groupBy(*ATTRIBUTE_KEY).agg(F.min("since").alias("until"))
    carryover_candidates = union_all(
        [
            skew_join(
                attributes.dropna().distinct(),
                first_edits,
                ATTRIBUTE_KEY,
                left_keys=attributes.dropna(),
            ),
            intervals.filter(
                F.isnotnull("value") & ~to_period("until").eqNullSafe(F.col("period"))
            ),
            intervals.groupBy(*join_keys).agg(F.count("*").alias("edits")),
        ]
    ).withColumnRenamed("period", "origin")
    period_start_state = (
        skew_join(
            search_log.select(*join_keys).distinct(),
            carryover_candidates,
            "product_uid",
            "inner",
        )
        .filter("origin IS NULL OR origin < period")
        .filter(F.isnull("until") | (to_period("until") >= F.col("period")))
        .groupBy(*join_keys, "name", "value", "until")
        .agg(F.sum("edits").alias("edits"))
    )
    history = union_all([period_start_state, intervals.withColumn("edits", F.lit(1))])
    joined = skew_join(
        search_log.withColumn("query", words("search_term")),
        history,
        join_keys,
        left_keys=search_log,
    )

    has_started = F.expr("since IS NULL OR since <= searched_at")
    effective_value = F.when(
        has_started & F.expr("until IS NULL OR searched_at < until"), F.col("value")
    )
    is_brand = F.col("name") == BRAND_ATTRIBUTE
    totals = (
        with_columns_computed_once(
            joined, score=match_score("query", words(effective_value))
        )
        .groupBy("search_id", "slot")
        .agg(
            F.sum(F.when(has_started, F.col("edits"))).alias("n_edits"),
            concat_distinct(F.when(is_brand, effective_value)).alias("brand"),
            F.sum(F.when(is_brand, F.col("score"))).cast("int").alias("brand_match"),
            F.sum("score").alias("attribute_match"),
        )
    )
    return totals.fillna(0)


def _build_validity_intervals(edits: DataFrame) -> DataFrame:
    """Return each edit's value (null for a removal), valid ``since`` the edit and ``until`` the attribute's next edit.

    Edits are sorted within each period and periods are sorted separately, so no task sorts a full history.
    """
    within_period = Window.partitionBy(*ATTRIBUTE_KEY, "period").orderBy(
        "changed_at", "change_id"
    )
    periods = edits.groupBy(*ATTRIBUTE_KEY, "period").agg(
        F.min("changed_at").alias("first_edit")
    )
    across_periods = Window.partitionBy(*ATTRIBUTE_KEY).orderBy("period")
    periods_with_next = periods.withColumn(
        "next", F.lead("first_edit").over(across_periods)
    )
    return edits.join(periods_with_next, [*ATTRIBUTE_KEY, "period"]).select(
        *ATTRIBUTE_KEY,
        "period",
        F.when(~F.col("removed"), F.col("value")).alias("value"),
        F.col("changed_at").alias("since"),
        F.coalesce(F.lead("changed_at").over(within_period), "next").alias("until"),
    )
