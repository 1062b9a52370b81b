"""Deduplicate lines across documents, such as menus, notices and licence lines."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.llm.steps import store
from shelfscore.runtime.scratch import delete_materialized
from shelfscore.runtime.sizing import spread


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except from the lowest doc_id containing each.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    Lines shorter than ``min_length`` code points are always kept. Only 128-bit line hashes are aggregated; the
    full texts are joined once, by document, with the line positions to drop.

    Returns (doc_id, text, n_lines, n_dropped, document) per row, where ``text`` holds the remaining lines and
    ``document`` is the input row as a struct, which preserves other columns regardless of name. Null or empty
    text is treated as one empty line, and long texts are not truncated. Rows that share a doc_id count as one
    document, but each produces its own output row. Rows with a null doc_id are not counted and keep all their
    lines. Empty input produces empty output.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.xxhash64(text).alias("version"), F.struct("*").alias("document")
    )
    lines = F.split(F.coalesce("document.text", F.lit("")), "\n")

    normalized_lines = (
        spread(rows.filter("doc_id IS NOT NULL"))
        .select("doc_id", "version", F.posexplode(lines).alias("position", "line"))
        .select("doc_id", "version", "position", _line_key(F.col("line")).alias("key"))
    )
    digest = F.when(F.length("key") >= min_length, F.unhex(F.md5("key")))
    line_hashes = store(
        normalized_lines.select(
            "doc_id", "version", "position", digest.alias("digest")
        ),
        "lines",
    )
    duplicate_lines = store(
        line_hashes.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.min("doc_id").alias("keeper"),
        )
        .filter(F.col("n_documents") >= min_documents),
        "shared-lines",
    )
    positions_to_drop = store(
        line_hashes.join(duplicate_lines, "digest")
        .filter("doc_id <> keeper")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("position").alias("dropped")),
        "dropped-lines",
    )
    delete_materialized(line_hashes, duplicate_lines)

    annotated_docs = rows.join(positions_to_drop, ["doc_id", "version"], "left").select(
        "doc_id",
        "document",
        lines.alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    positions_to_keep = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return annotated_docs.select(
        "doc_id",
        F.array_join(
            F.transform(positions_to_keep, lambda position: F.col("lines")[position]),
            "\n",
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        "document",
    )


def _line_key(line: Column) -> Column:
    return F.translate(
        F.btrim(line, F.lit(string.whitespace)),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
