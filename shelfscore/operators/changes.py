"""Apply edits to product attributes, handling late, duplicate and out-of-order edits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.operators.catalog import BRAND_ATTRIBUTE, build_brand_lookup
from shelfscore.operators.joins import skew_join

ATTRIBUTE_KEY = ["product_uid", "name"]


def add_empty_edit_columns(df: DataFrame) -> DataFrame:
    """Add the change-tracking columns with defaults for rows that have never been edited."""
    return df.selectExpr(
        "*",
        "bigint(NULL) AS change_id",
        "timestamp(NULL) AS changed_at",
        "false AS removed",
    )


def get_latest_edits(
    edits: DataFrame, keys: Sequence[str] = ATTRIBUTE_KEY
) -> DataFrame:
    """Return the latest edit per key by changed_at, then by highest change_id. Supports streaming DataFrames."""
    latest_edit = F.max(F.struct("changed_at", "change_id", "removed", "value")).alias(
        "edit"
    )
    return edits.groupBy(*keys).agg(latest_edit).select(*keys, "edit.*")


def filter_unapplied_edits(edits: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return the latest edit per key, unless ``attributes`` already has the same or a newer (changed_at, change_id)."""
    version = F.struct("changed_at", "change_id")
    applied_versions_df = attributes.filter(F.isnotnull("change_id")).select(
        *ATTRIBUTE_KEY, version.alias("applied")
    )
    joined_df = get_latest_edits(edits).join(applied_versions_df, ATTRIBUTE_KEY, "left")
    return joined_df.filter(F.isnull("applied") | (version > F.col("applied"))).drop(
        "applied"
    )


def find_brand_changes(
    attributes: DataFrame, applied_brands: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return (product_uid, old_brand, new_brand) for products whose brand the edits change; '' means no brand.

    The old brand comes from ``attributes``, unless an earlier refresh recorded a (product_uid, brand)
    in ``applied_brands``. An edit replaces all rows of its attribute, so the new brand is the edit's value,
    and only the edited products need to be checked.
    """
    is_brand = F.col("name") == BRAND_ATTRIBUTE
    brand_edits_df = edits.filter(is_brand)
    affected_attributes_df = skew_join(
        attributes.filter(is_brand), brand_edits_df, "product_uid", "semi"
    )
    return (
        get_latest_edits(brand_edits_df, ["product_uid"])
        .join(build_brand_lookup(affected_attributes_df), "product_uid", "left")
        .join(
            applied_brands.withColumnRenamed("brand", "applied"), "product_uid", "left"
        )
        .selectExpr(
            "product_uid",
            "coalesce(applied, brand, '') AS old_brand",
            "if(removed, '', coalesce(value, '')) AS new_brand",
        )
        .filter("old_brand <> new_brand")
    )
