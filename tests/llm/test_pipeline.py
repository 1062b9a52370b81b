"""Tests for the corpus pipeline. All documents, insults and benchmark items are synthetic."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from shelfscore.runtime.scratch import materialize
from shelfscore.runtime.session import create_small_df
from tests.llm.corpus import make_corpus, with_clashing_columns
from tests.support import assert_rows_equal

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
NOTICE = "subscribe to our letter"
QUESTION = "which river runs through the old town and under its seven bridges"
WORDS = f"{NOTICE} {QUESTION} garden table window summer morning paper music yellow quiet".split()


def make_random_text(seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=80))


def text_length(text: str | None) -> int | None:
    return None if text is None else len(text)


def write_data_folder(spark, data_dir, texts: list, toxic: list[int]) -> str:
    rows = [
        (n, text, None, "web" if n % 2 else None, text_length(text))
        for n, text in enumerate(texts)
    ]
    tables = {
        "documents": with_clashing_columns(
            create_small_df(spark, rows, DOCUMENTS_SCHEMA)
        ),
        "labels": create_small_df(
            spark,
            [(n, int(n in toxic)) for n in range(len(texts))],
            "doc_id bigint, toxic int",
        ),
        "benchmark": create_small_df(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_applies_to_previous_stage_output(spark, tmp_path):
    texts = [
        f"{NOTICE}\n{make_random_text(0)} idiot",
        f"{make_random_text(1)} idiot",
        f"{NOTICE}\n{make_random_text(2)}",
        f"{NOTICE}\n{make_random_text(3)}",
    ]
    texts += [
        f"{make_random_text(3)} music",
        f"{make_random_text(5)} {QUESTION}",
        None,
        "",
        make_random_text(8),
    ]
    data_dir = write_data_folder(spark, tmp_path, texts, toxic=[0, 1])
    docs = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == original_df.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id for row in docs.join(output_df, "doc_id", "anti").collect()
            )
        )
        docs = output_df
    assert dropped_ids == [[0, 1], [], [4], [5]]
    expected = [
        (2, texts[2]),
        (3, make_random_text(3)),
        (6, None),
        (7, ""),
        (8, texts[8]),
    ]
    assert_rows_equal(
        docs.select("doc_id", "text", "n_chars"),
        [(n, text, text_length(text)) for n, text in expected],
    )

    # "web" is weighted 5:2 but has only a third of the words, so its single document is sampled twice.
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert_rows_equal(
        mixed_df.select("source", "copy"), [("web", 1), ("web", 2), (None, 1)]
    )


def test_line_dedup_stage_does_not_require_length_column(spark):
    docs = make_corpus(spark, [NOTICE, f"{NOTICE}\nown words", None])
    deduplicated_df = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(0, NOTICE), (1, "own words"), (2, None)],
    )


@pytest.mark.parametrize(
    ("texts", "n_rows"),
    [([], 0), ([make_random_text(0), None, make_random_text(0)], 1)],
)
def test_pipeline_end_to_end(spark, tmp_path, texts, n_rows):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, texts, toxic=[])
        ).count()
        == n_rows
    )
