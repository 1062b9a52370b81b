"""Data quality checks and profiling for the input tables and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.text import normalize, words
from shelfscore.operators.distributions import compare_sources, describe_features
from shelfscore.operators.features import FEATURES, MATCH_FEATURES
from shelfscore.operators.frames import preview, stack, with_query
from shelfscore.operators.joins import skew_join
from shelfscore.operators.sketches import quantile_cuts
from shelfscore.operators.validation import INPUT_RULES
from shelfscore.plans.features import clean_pair_features, model_features
from shelfscore.runtime import files
from shelfscore.runtime.scratch import output_folder
from shelfscore.sources.outputs import write_table
from shelfscore.sources.tables import Tables


def preview_pairs(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the first ``n`` rows by id from each pair table, along with the table's total row count."""
    tables = Tables(spark, data_dir)
    return stack(
        "source",
        {
            "rated": preview(tables.rated, n, "id"),
            "unrated": preview(tables.unrated, n, "id"),
        },
    )


def validate_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the four input tables and return the violation count for each table and rule.

    Rows that would break or distort scoring are written to ``offending_rows``. A missing column or
    wrong data type raises ``SchemaError`` before anything is written.
    """
    tables = Tables(spark, data_dir)
    inputs = {name: tables.read(name) for name in INPUT_RULES}
    violations = write_table(
        stack(
            "table_name",
            {
                name: rules.offenders(inputs[name])
                for name, rules in INPUT_RULES.items()
            },
        ),
        files.join(output_folder(spark, output_dir), "offending_rows"),
    )
    checks = {
        name: inputs[name].select(
            F.explode(F.lit(list(rules.faults))).alias("rule"),
            F.count("*").alias("n_rows"),
        )
        for name, rules in INPUT_RULES.items()
    }
    violation_counts = violations.groupBy("table_name", "rule").agg(
        F.count("*").alias("n_bad")
    )
    return (
        stack("table_name", checks)
        .join(violation_counts, ["table_name", "rule"], "left")
        .fillna(0)
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and label correlation for each of the eight features on rated pairs."""
    tables = Tables(spark, data_dir)
    return describe_features(model_features(tables, tables.judged), FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between rated and unrated pairs for each word-match feature."""
    return compare_sources(clean_pair_features(spark, data_dir), MATCH_FEATURES)


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unrated pairs by whether their query, product and query words appear in the rated pairs."""
    tables = Tables(spark, data_dir)
    rated = tables.rated
    unrated = tables.unrated.select("search_term", "product_uid")
    rated_texts = rated.select(
        F.explode(F.array("search_term", "product_title")).alias("text")
    ).distinct()
    known_words = rated_texts.select(
        F.explode(words("text")).alias("word"), F.lit(True).alias("known")
    ).distinct()
    rated_terms = rated.select("search_term").distinct()
    known_queries = (
        with_query(rated_terms).selectExpr("query", "true AS query_seen").distinct()
    )
    known_products = rated.selectExpr("product_uid", "true AS product_seen").distinct()

    term_words = (
        unrated.select("search_term")
        .distinct()
        .withColumn("word", F.explode(words("search_term")))
    )
    terms = (
        skew_join(term_words, known_words, "word")
        .groupBy("search_term")
        .agg(F.count("*").alias("n_words"), F.count("known").alias("n_known"))
        .withColumn("query", normalize("search_term"))
        .join(known_queries, "query", "left")
        .drop("query")
    )
    flagged = skew_join(
        skew_join(unrated, known_products, "product_uid"),
        terms,
        "search_term",
        left_keys=unrated,
    )
    return (
        flagged.fillna(
            {"query_seen": False, "product_seen": False, "n_words": 0, "n_known": 0}
        )
        .groupBy("query_seen", "product_seen")
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum("n_words").alias("n_words"),
            F.sum(F.col("n_words") - F.col("n_known")).alias("n_unknown_words"),
            F.count_if(F.col("n_known") == 0).alias("n_blind_pairs"),
        )
    )


def approx_feature_bins(
    spark: SparkSession, data_dir: str, bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin boundaries for each feature, mirroring the random forest's binning."""
    tables = Tables(spark, data_dir)
    bin_edges = quantile_cuts(
        model_features(tables, tables.pairs), "source", FEATURES, bins
    )
    return bin_edges.withColumnRenamed("n_rows", "n_pairs")
