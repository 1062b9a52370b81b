from __future__ import annotations

from itertools import cycle

import pytest
from pyspark.sql import functions as F

from shelfscore.llm import mixing, queries
from shelfscore.runtime.session import create_small_df
from tests.llm.corpus import reference_words, with_clashing_columns
from tests.support import as_tuples, assert_rows_equal, read_rows, frame_to_rows

WEIGHTS = mixing.repeating_weights([5, 2, 1])


def make_documents(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id bigint, source string, text string")
    )


def reference_targets(sizes: dict) -> dict:
    """Allocate targets by weight, capping each source at three times its size and redistributing the excess."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name, share in shares.items()
                if share > 3 * sizes[name]
            }
        ):
            return shares | capped
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_target(spark, shop):
    mix = queries.source_mix(spark, shop).toPandas()
    sizes = [
        (doc_id, len(reference_words(text)))
        for doc_id, text, *_ in read_rows(shop, "documents")
    ]
    assert_rows_equal(frame_to_rows(mix, "doc_id", "size"), sizes)
    targets = reference_targets(mix.groupby("source")["size"].sum().to_dict())
    for source, group in mix.groupby("source"):
        assert list(group["target"].unique()) == [pytest.approx(targets[source])]
        assert abs(group["taken"].sum() - targets[source]) <= group["size"].max() / 2
        assert (
            (group["copies"] - targets[source] / group["size"].sum()).abs() < 1
        ).all()


def test_deep_tree_preserves_total_without_document_size_bias(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(mixing, "FAN_IN", 12)
    docs = make_documents(
        spark, [(n, "hot", "w " * (1, 7, 40)[n % 3]) for n in range(9000)]
    )
    mix = mixing.mix_sources(docs, WEIGHTS, share=1.3)
    sampled_size, target = mix.agg(
        F.sum(F.col("size") * F.col("copies")), F.max("target")
    ).first()
    assert abs(sampled_size - target) <= 20
    assert [
        mean for _, mean in mix.groupBy("size").avg("copies").collect()
    ] == pytest.approx([1.3] * 3, abs=0.03)
    assert_rows_equal(
        mixing.mix_sources(docs.repartition(3), WEIGHTS, share=1.3), as_tuples(mix)
    )


def test_handles_edge_case_rows_and_upsampling_caps(spark):
    rows = [(1, "B", "one"), (2, "a", "w " * 300_000), (3, "é", None), (4, "é", " ")]
    rows += [(None, "z", "x y"), (5, None, "p q"), (5, None, "p q")]
    docs = make_documents(spark, rows)
    mix = mixing.mix_sources(docs, WEIGHTS)
    targets = reference_targets({"B": 1, "a": 300_000, "é": 0, "z": 2, None: 4})
    assert_rows_equal(mix.select("source", "target").distinct(), targets.items())
    assert_rows_equal(
        mix.select("doc_id", "copies"),
        [(1, 3), (2, 1), (3, 0), (4, 0), (None, 3), (5, 3), (5, 3)],
    )
    repeated = mixing.repeat_documents(docs, mix)
    assert repeated.columns == [*docs.columns, "copy"]
    assert_rows_equal(
        repeated.select("doc_id", "copy"),
        [(2, 1), *[(id_, copy) for id_ in (1, 5, 5) for copy in (1, 2, 3)]],
    )
    assert mixing.mix_sources(make_documents(spark, []), WEIGHTS).count() == 0


def test_source_without_weight_is_excluded(spark):
    docs = make_documents(spark, [(1, "books", "a b"), (2, "spam", "a b")])
    mix = mixing.mix_sources(docs, lambda source: F.when(source == "books", 1))
    assert_rows_equal(mix.select("doc_id", "copies"), [(1, 2), (2, 0)])
