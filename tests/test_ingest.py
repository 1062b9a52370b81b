"""Tests for feed ingestion and CSV I/O, using Python's CSV reader as the reference."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from shelfscore.operators.frames import apply_schema
from shelfscore.plans import features, ingest, profiling, vocabulary
from shelfscore.runtime import sizing
from shelfscore.runtime.session import create_small_df, with_settings
from shelfscore.sources.csv_files import read_csv, read_input_csv, write_csv
from shelfscore.sources.csv_records import parse_fields, read_records
from shelfscore.sources.outputs import SUPERSEDED, write_table
from shelfscore.sources.schemas import FEEDS, TABLES, SchemaError
from shelfscore.sources.tables import CSV_NAMES, Tables
from tests.odd_shop import FILES
from tests.plain_csv import (
    FEED_COLUMN_TYPES,
    STATUSES,
    accepted_pairs,
    read_files,
    read_record,
    parse_records,
)
from tests.support import as_tuples, assert_rows_equal, read_rows, frame_to_rows


@pytest.fixture(params=["shop", "odd_shop"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_ingests_feeds_into_typed_tables(spark, data_dir, tmp_path):
    files = read_rows(data_dir, "input_files")
    assert_rows_equal(
        ingest.ingest_pair_files(spark, data_dir, tmp_path), accepted_pairs(files)
    )
    for feed, job in {
        "descriptions": ingest.ingest_description_files,
        "attributes": ingest.ingest_attribute_files,
    }.items():
        expected = [
            (file_id, *values)
            for file_id, name, _, values in read_files(files)
            if name == feed and values
        ]
        assert_rows_equal(job(spark, data_dir, tmp_path), expected)
    assert Tables(spark, tmp_path).pairs.count() == len(accepted_pairs(files))


def test_report_accounts_for_every_record(spark, data_dir, tmp_path):
    files = read_rows(data_dir, "input_files")
    outcomes = Counter((file_id, status) for file_id, _, status, _ in read_files(files))
    counts = {
        (file_id, feed): [outcomes[file_id, status] for status in STATUSES]
        for file_id, feed, _ in files
    }
    assert_rows_equal(
        ingest.ingest_file_report(spark, data_dir, tmp_path),
        [(*file, sum(n), *n) for file, n in counts.items()],
    )

    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    rejected = [
        outcome
        for outcome in outcomes.elements()
        if outcome[1] in ("wrong_width", "bad_number")
    ]
    assert_rows_equal(quarantine_df.select("file_id", "reason"), rejected)
    contents = {file_id: content.decode("latin-1") for file_id, _, content in files}
    assert all(row.record in contents[row.file_id] for row in quarantine_df.collect())


def test_repartitioning_preserves_records(spark, odd_shop, monkeypatch):
    monkeypatch.setattr(sizing, "LEAST_BYTES_PER_TASK", 1)
    assert_rows_equal(ingest.ingest_pair_files(spark, odd_shop), accepted_pairs(FILES))


def test_ingests_feeds_from_raw_csv_files(spark, tmp_path):
    for file_id, feed, content in FILES:
        (tmp_path / "input_files" / feed).mkdir(parents=True, exist_ok=True)
        (tmp_path / "input_files" / feed / f"{file_id}.csv").write_bytes(content)
    assert_rows_equal(
        ingest.ingest_pair_files(spark, tmp_path).drop("file_id"),
        [row[1:] for row in accepted_pairs(FILES)],
    )


def test_read_input_csv_applies_schema_by_position(spark, tmp_path):
    path = tmp_path / "descriptions.csv"
    path.write_bytes(
        b'K,V\n1.0,"caf\xe9 3"" pipe, steel"\n,\n\n2,"two\nlines"\n3,N/A\n4,\n6\n5,"c:\\"\n, spaced '
    )
    expected = [
        (1, 'café 3" pipe, steel'),
        (2, "two\nlines"),
        (3, None),
        (4, None),
        (5, "c:\\"),
        (None, " spaced "),
    ]
    assert_rows_equal(
        read_input_csv(spark, path, TABLES["product_descriptions"]),
        [*expected, (6, None)],
    )


def test_parses_records_across_split_boundaries(spark, tmp_path):
    rng = random.Random(0)
    fields = [
        "",
        "plain",
        '3" pipe',
        '"a,b"',
        '"""x"""',
        '"\n"',
        '"\r\n\n,""\n"',
        '"' + "caf\xe9\n" * 60 + '"',
    ]
    lines = [
        ",".join(rng.choices(fields, k=rng.randrange(4))) + rng.choice(["\n", "\r\n"])
        for _ in range(150)
    ]
    content = "".join(["header\n", *lines, "last"]).encode("latin-1")
    (tmp_path / "large.csv").write_bytes(content)
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "157"}):
        records_df = read_records(spark, tmp_path / "large.csv").where("record_no > 0")
    assert_rows_equal(
        records_df.select("record_no", parse_fields("record")),
        enumerate(parse_records(content), start=1),
    )


def test_pads_short_records_and_quarantines_malformed_records(
    spark, data_dir, tmp_path
):
    loaded_df = ingest.load_ragged_csv(spark, data_dir, tmp_path)
    expected, rejected = [], []
    for file_id, feed, content in read_rows(data_dir, "input_files"):
        for fields in parse_records(content):
            n_padded = len(FEED_COLUMN_TYPES[feed]) - len(fields)
            status, values = read_record(
                fields + [""] * n_padded, FEED_COLUMN_TYPES[feed]
            )
            record = dict(
                zip(TABLES[FEEDS[feed]].names, values),
                file_id=file_id,
                feed=feed,
                n_padded=n_padded,
            )
            expected += [tuple(map(record.get, loaded_df.columns))] * (
                status == "accepted"
            )
            rejected += [(file_id, status)] * (status in ("wrong_width", "bad_number"))
    assert_rows_equal(loaded_df, expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).select("file_id", "reason"),
        rejected,
    )
    assert (
        loaded_df.where("n_padded > 0").count()
        and Tables(spark, tmp_path).rated.count()
    )


def test_loads_ragged_csv_from_raw_table_files(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        "id,product_uid,product_title,search_term,relevance\n1,7,Bolt\nx,7\n"
    )
    loaded_df = ingest.load_ragged_csv(spark, tmp_path).drop("file_id")
    assert_rows_equal(
        loaded_df, [("rated", 1, 7, "Bolt", None, None, None, None, None, 2)]
    )


@pytest.mark.parametrize(
    ("record", "fault"), [("12.5,x", "bad_number"), ("1,x,y", "wrong_width")]
)
def test_read_input_csv_raises_on_malformed_record(spark, tmp_path, record, fault):
    (tmp_path / "bad.csv").write_text(f"k,v\n{record}\n")
    with pytest.raises(PySparkException, match=fault):
        read_input_csv(
            spark, tmp_path / "bad.csv", TABLES["product_descriptions"]
        ).collect()


def test_reads_pandas_csv_exports_without_data_loss(spark, shop, tmp_path):
    for table, file_names in CSV_NAMES.items():
        source_pdf = pd.read_parquet(f"{shop}/{table}.parquet")
        source_pdf.to_csv(
            tmp_path / file_names[-1], index=False, encoding="latin-1", errors="replace"
        )
        expected_pdf = pd.read_csv(
            tmp_path / file_names[-1], encoding="latin-1"
        ).dropna(how="all")
        assert_rows_equal(
            Tables(spark, tmp_path).read(table),
            frame_to_rows(expected_pdf, *source_pdf.columns),
        )


def test_written_csv_round_trips_in_python_and_spark(spark, tmp_path):
    texts = [
        '"',
        '""',
        'a"b',
        '\\"',
        "\\",
        " a ",
        "a,b",
        "a\rb",
        "a\r\nb",
        "\n",
        "#",
        "\t",
        "nan",
        "é🔨",
        "",
        None,
    ]
    df = create_small_df(spark, enumerate(texts), "id bigint, text string")
    path = tmp_path / "out"
    assert write_csv(df, path) == len(texts)
    assert_rows_equal(
        read_csv(spark, path, df.schema),
        [(row_id, text or None) for row_id, text in enumerate(texts)],
    )

    assert write_csv(df, path, single_file=True) == len(texts)
    (part_file,) = Path(path).glob("*.csv")
    header, *records = csv.reader(
        io.StringIO(part_file.read_bytes().decode(), newline="")
    )
    assert header == ["id", "text"]
    assert_rows_equal(
        records, [[str(row_id), text or ""] for row_id, text in enumerate(texts)]
    )
    assert read_csv(spark, path).dtypes == [("id", "int"), ("text", "string")]


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_failed_overwrite_preserves_previous_output(spark, tmp_path, write):
    write(spark.range(3), tmp_path / "out")
    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(PySparkException):
        write(
            spark.range(0, 4, 1, 1).selectExpr(
                "if(id = 3, raise_error('lost'), id) AS id"
            ),
            tmp_path / "out",
        )
    assert sorted(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_pair_files,
        ingest.ingest_description_files,
        ingest.ingest_attribute_files,
        ingest.ingest_file_report,
        features.pair_feature_vectors,
        profiling.validate_inputs,
        vocabulary.learned_related_words,
    ],
)
def test_job_can_rerun_into_same_output_dir(spark, odd_shop, tmp_path, job):
    first_run_rows = as_tuples(job(spark, odd_shop, tmp_path))
    assert_rows_equal(job(spark, odd_shop, tmp_path), first_run_rows)
    assert list((tmp_path / SUPERSEDED).glob("*/_SUCCESS"))


def test_read_reports_schema_mismatches_and_missing_tables(spark, tmp_path):
    spark.range(1).selectExpr("string(id) AS product_uid").write.parquet(
        str(tmp_path / "product_descriptions.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="product_uid should be bigint but is string; product_description .* missing",
    ):
        Tables(spark, tmp_path).read("product_descriptions")
    with pytest.raises(FileNotFoundError, match="rated_pairs"):
        Tables(spark, tmp_path).read("rated_pairs")


def test_apply_schema_casts_columns_by_position(spark):
    df = create_small_df(spark, [("7.0", 5), ("x", None)], "a string, b int")
    assert as_tuples(apply_schema(df, TABLES["product_descriptions"])) == [
        (7, "5"),
        (None, None),
    ]
