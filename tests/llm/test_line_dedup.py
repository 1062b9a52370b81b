from __future__ import annotations

from shelfscore.llm import queries, queries_sql
from shelfscore.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import make_corpus
from tests.support import as_tuples, assert_matches_sql, assert_rows_equal

NOTICE = "All rights reserved"


def test_handles_edge_case_rows(spark, as_if_huge):
    unique_lines = [f"line number {n}" for n in range(30_000)]
    cases = [
        (
            (1, f"{NOTICE}\nshort\n{NOTICE}\nÉcole normale"),
            (f"{NOTICE}\nshort\n{NOTICE}\nÉcole normale", 4, 0),
        ),
        (
            (2, f"short\n \tALL rights reserved\r\n\nécole normale\n{NOTICE}\n"),
            ("short\n\nécole normale\n", 6, 2),
        ),
        ((3, NOTICE), ("", 1, 1)),
        ((3, NOTICE), ("", 1, 1)),
        ((3, "another text of that id"), ("another text of that id", 1, 0)),
        ((4, None), ("", 1, 0)),
        ((5, ""), ("", 1, 0)),
        (
            (6, f"\n{NOTICE}\n".join(unique_lines)),
            ("\n".join(unique_lines), 59_999, 29_999),
        ),
        ((7, "🔨" * 9), ("🔨" * 9, 1, 0)),
        ((8, "🔨" * 9), ("🔨" * 9, 1, 0)),
        ((None, NOTICE), (NOTICE, 1, 0)),
    ]
    docs = make_corpus(spark, [row for row, _ in cases])
    result = drop_repeated_lines(docs)
    assert_rows_equal(
        result.drop("document"), [(row[0], *expected) for row, expected in cases]
    )
    assert_rows_equal(result.select("document.*"), as_tuples(docs))
    assert drop_repeated_lines(make_corpus(spark, [])).count() == 0


def test_threshold_counts_documents_not_lines(spark):
    rare_line = "only in two documents"
    docs = make_corpus(
        spark, [f"{rare_line}\n{rare_line}\n{NOTICE}", f"{rare_line}\n{NOTICE}", NOTICE]
    )
    assert_rows_equal(
        drop_repeated_lines(docs, min_documents=3).select("doc_id", "n_dropped"),
        [(0, 0), (1, 1), (2, 1)],
    )


def test_job_matches_reference_sql(spark, shop):
    assert_matches_sql(
        queries.deduplicated_lines(spark, shop), shop, queries_sql.DEDUPLICATED_LINES
    )
