"""Data quality rules for the input tables, and detection of rows that violate them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.ratings import LOWEST_GRADE, TOP_GRADE
from shelfscore.operators.catalog import BRAND_ATTRIBUTE
from shelfscore.operators.joins import skew_join


@dataclass(frozen=True)
class TableRules:
    """Validation rules for one table.

    ``faults`` maps each rule name to a SQL predicate that is true for violating rows. A predicate may reference
    ``repeated``, which is true when another row has the same non-null ``repeat_key`` and both rows satisfy
    ``repeats_among``.
    """

    faults: dict[str, str]
    repeat_key: tuple[str, ...]
    repeats_among: str = "true"

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return (rule, row) for each rule violation, with the full row serialized as JSON."""
        key_counts = df.filter(self.repeats_among).groupBy(*self.repeat_key).count()
        duplicate_keys = key_counts.filter("count > 1").selectExpr(
            *self.repeat_key, "true AS repeated"
        )
        failed_rules = F.array_compact(
            F.array(*[F.when(F.expr(expr), rule) for rule, expr in self.faults.items()])
        )
        violations = skew_join(df, duplicate_keys, self.repeat_key).withColumn(
            "rule", F.explode(failed_rules)
        )
        return violations.select(
            "rule",
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(
                "row"
            ),
        )


def _is_blank(col_name: str) -> str:
    return rf"{col_name} IS NULL OR {col_name} NOT RLIKE r'\S'"


_PAIR_KEY = ("product_uid", "search_term")
_PAIR_VIOLATIONS = {
    "null_product": "product_uid IS NULL",
    "blank_title": _is_blank("product_title"),
    "blank_query": _is_blank("search_term"),
    "repeated_pair": "repeated",
}

INPUT_RULES = {
    "rated_pairs": TableRules(
        {
            **_PAIR_VIOLATIONS,
            "bad_rating": f"relevance IS NULL OR relevance NOT BETWEEN {LOWEST_GRADE} AND {TOP_GRADE}",
        },
        repeat_key=_PAIR_KEY,
    ),
    "unrated_pairs": TableRules(_PAIR_VIOLATIONS, repeat_key=_PAIR_KEY),
    "product_descriptions": TableRules(
        {
            "blank_description": _is_blank("product_description"),
            "repeated_product": "repeated",
        },
        repeat_key=("product_uid",),
    ),
    "product_attributes": TableRules(
        {
            "null_row": "product_uid IS NULL AND coalesce(name, value) IS NULL",
            "null_product": "product_uid IS NULL AND coalesce(name, value) IS NOT NULL",
            "repeated_brand": "repeated",
        },
        repeat_key=("product_uid", "name"),
        repeats_among=f"name = '{BRAND_ATTRIBUTE}'",
    ),
}
