"""Tests for reading and writing files and tables. The malformed files are synthetic test data."""

import csv
import gzip
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from ledgerwatch.schema import SchemaError
from ledgerwatch.sources import files
from ledgerwatch.sources.batch_tables import AppendTable, UpsertTable
from ledgerwatch.sources.csv_files import read_csv, write_csv, write_downloads
from ledgerwatch.sources.exports import Export
from ledgerwatch.sources.journal import Journal
from ledgerwatch.sources.tables import read_output, write_table
from ledgerwatch.sources.uploads import read_uploads
from tests import brute_force
from tests.sample_tables import (
    HEADER,
    DST_GAP_TIMESTAMP,
    TICK,
    csv_text,
    generate_raw_records,
    make_transaction,
)
from tests.support import (
    assert_frames_equal,
    to_pandas,
    create_transactions_df,
    collect_values,
)


def read_csv_records(folder):
    texts = (path.read_bytes().decode() for path in sorted(folder.glob("*.csv")))
    return [record for text in texts for record in brute_force.split_csv(text)]


def assert_parsed_records_equal(spark, export, records):
    expected = brute_force.parse_typed_records(csv_text(records)).rename(
        columns={"record_no": "row_no"}
    )
    assert_frames_equal(to_pandas(export.read_parsed(spark)), expected)


def test_export_row_numbers_are_sequential_across_files(spark, tmp_path):
    records = generate_raw_records(Random(0), 90)
    text_with_bom = "\ufeff" + csv_text(records[:10], quoting=csv.QUOTE_ALL)
    (tmp_path / "2023-01.csv").write_bytes(text_with_bom.encode())
    (tmp_path / "2023-02.csv").write_bytes(csv_text([]).encode())
    (tmp_path / "2023-03.csv.gz").write_bytes(
        gzip.compress(csv_text(records[10:]).encode())
    )
    assert_parsed_records_equal(spark, Export(tmp_path), records)


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    return session


def test_csv_without_multiline_fields_is_read_in_parallel(small_splits, tmp_path):
    records = [
        record
        for record in generate_raw_records(Random(0), 400)
        if "\\n" not in repr(record)
    ]
    (tmp_path / "export.csv").write_text(csv_text(records, lineterminator="\r\n\r\n"))
    assert_parsed_records_equal(small_splits, Export(tmp_path / "export.csv"), records)
    assert len(Export(tmp_path).read(small_splits).inputFiles()) > 5


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_quoted_newlines_are_preserved_across_splits(small_splits, tmp_path, line_end):
    memos = [
        "a\r\nb",
        '",\n"',
        "\n\n",
        "a,\rb",
        "many,lines\n" * 600,
        'said "so"\n' * 300,
        "plain",
    ]
    records = generate_raw_records(Random(1), 21)
    records = [
        [*record[:-1], memos[i % len(memos)]] for i, record in enumerate(records)
    ]
    text = (
        csv_text(records, lineterminator=line_end)
        + f'5" nail,"x\ny"{line_end}bare"quote'
    )
    (tmp_path / "export.csv").write_bytes(text.encode())
    assert_parsed_records_equal(
        small_splits, Export(tmp_path), [*records, ['5" nail', "x\ny"], ['bare"quote']]
    )


@pytest.mark.parametrize(
    ("location", "message"),
    [
        ('"Austin', "export.csv ends inside a quoted field"),
        (
            "Austin, TX",
            "record 2 of .*export.csv has broken quoting or more than 9 fields",
        ),
        ('"Austin" TX', "record 2 of .*export.csv has broken quoting"),
    ],
)
def test_malformed_record_raises_descriptive_error(
    small_splits, tmp_path, location, message
):
    locations = ["Ashby", location, *["Ashby"] * 98]
    lines = (
        f"T{i},A,5,2024-01-01 10:00:00,Debit,{loc},30,1,100\n"
        for i, loc in enumerate(locations)
    )
    (tmp_path / "export.csv").write_text(csv_text([], HEADER[:9]) + "".join(lines))
    with pytest.raises(SchemaError, match=message):
        Export(tmp_path).read(small_splits)


def test_source_row_no_is_preserved_as_exported_row_no(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        csv_text([["seven", "T1"]], ["Row No", *HEADER])
    )
    assert collect_values(
        Export(tmp_path).read(spark), "row_no", "exported_row_no"
    ) == [(1, "seven")]


def test_header_only_export_has_no_rows(spark, tmp_path):
    (tmp_path / "export.csv").write_text(csv_text([]))
    assert_parsed_records_equal(spark, Export(tmp_path), [])


def test_export_check_rejects_missing_file_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no export"):
        Export(tmp_path / "export.csv").check(spark)
    (tmp_path / "export.csv").write_text(csv_text([], HEADER[2:]))
    with pytest.raises(
        SchemaError, match="missing required columns: accountid, transactionid"
    ):
        Export(tmp_path / "export.csv").check(spark)


def test_export_rejects_files_with_mismatched_column_order(spark, tmp_path):
    records = generate_raw_records(Random(0), 20)
    (tmp_path / "a.csv").write_text(csv_text(records))
    (tmp_path / "b.csv").write_text(
        csv_text([record[::-1] for record in records], HEADER[::-1])
    )
    with pytest.raises(SchemaError, match="the header of .*csv is not"):
        Export(tmp_path).read(spark)


def test_read_uploads_returns_one_row_per_csv_file(spark, tmp_path):
    contents = {
        "a b.csv": b"x,y\n",
        "empty.csv": b"",
        "latin.CSV": b"caf\xe9",
        "notes.txt": b"-",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    actual = collect_values(
        read_uploads(spark, tmp_path), "file_name", "csv_text", by="file_name"
    )
    assert actual == [
        ("a b.csv", "x,y\n"),
        ("empty.csv", ""),
        ("latin.CSV", "caf\ufffd"),
    ]


def test_write_csv_produces_standard_csv(spark, tmp_path):
    ledger = [
        make_transaction(1, transactiondate=DST_GAP_TIMESTAMP, location=' "A", b\\'),
        make_transaction(
            2, transactiondate=DST_GAP_TIMESTAMP + 500 * TICK, location=None
        ),
    ]
    write_csv(create_transactions_df(spark, ledger * 5), tmp_path / "out")
    df = (
        create_transactions_df(spark, ledger)
        .select("transactiondate", "location")
        .coalesce(1)
    )
    write_csv(df, tmp_path / "out")
    assert read_csv_records(tmp_path / "out") == [
        ["transactiondate", "location"],
        ["2024-03-10 02:30:00", ' "A", b\\'],
        ["2024-03-10 02:30:00.000500", ""],
    ]


def test_readers_reject_missing_or_incomplete_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished CSV files"):
        read_csv(spark, tmp_path / "table", "id bigint")
    write_table(spark.range(3), tmp_path / "table")
    (tmp_path / "table" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="no finished table"):
        read_output(spark, tmp_path / "table")


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_writers_overwrite_tables_but_not_unrelated_files(spark, tmp_path, write):
    for _ in range(2):
        write(spark.range(3), tmp_path)
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="refusing to replace"):
            write(spark.range(3), target)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_table_overwrites_all_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for n_rows in (3, 1):
        table = write_table(
            session.range(n_rows).selectExpr("id", "id AS key"), tmp_path, ["key"]
        )
    assert table.count() == 1


def test_rerun_overwrites_only_its_own_download_partitions(spark, tmp_path):
    df = spark.range(4).selectExpr(
        "id % 2 AS request_id", "4 - id AS rank_no", "id / 2 AS x"
    )
    write_downloads(df, df.select("request_id").distinct(), ["x"], tmp_path)
    write_downloads(
        df.where("false"), spark.range(1).toDF("request_id"), ["x"], tmp_path
    )
    assert read_csv_records(tmp_path / "request_id=0") == [["x"]]
    assert read_csv_records(tmp_path / "request_id=1") == [["x"], ["1.5"], ["0.5"]]


def test_downloads_written_by_tasks_match_spark_csv_writer(
    spark, tmp_path, monkeypatch
):
    texts = ["a,b", 'say "hi"', " padded ", "two\nlines", "", None, "#1", "Zoë\\"]
    values = [(i % 2, 9 - i, text, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(
        values, "request_id long, rank_no long, x string, y string"
    )

    def write_and_read_downloads(name):
        write_downloads(
            df, spark.range(3).toDF("request_id"), ["x", "y"], tmp_path / name
        )
        csv_paths = (tmp_path / name).glob("*/*.csv")
        return sorted((path.parent.name, path.read_bytes()) for path in csv_paths)

    with monkeypatch.context() as remote_fs_patch:
        remote_fs_patch.setattr(files, "mounted_path", lambda *_: None, raising=False)
        expected = write_and_read_downloads("earlier")
    assert len(expected) == 3
    assert write_and_read_downloads("earlier") == expected
    monkeypatch.delattr(DataFrameWriter, "csv")
    assert (
        write_and_read_downloads("new") == write_and_read_downloads("new") == expected
    )


def test_append_table_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    assert table.read() is None
    for batch_id in (1, 2, 2, 3):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    (tmp_path / "batch=3" / "_SUCCESS").unlink()

    reopened = AppendTable(spark, tmp_path)
    assert collect_values(reopened.read(), "id", by="id") == [1, 2]
    assert collect_values(reopened.read(before=2), "id", by="id") == [1]
    assert reopened.next_batch_id() == 3


def test_upsert_table_accumulates_across_retries_and_compactions(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, ["id"], compact_every=2)
    table.initialise(spark.range(2).selectExpr("id", "100L AS n"))
    for batch_id in (1, 2, 2, 3, 4, 4):
        table.accumulate(
            batch_id, spark.range(batch_id, batch_id + 2).selectExpr("id", "1L AS n")
        )
    assert (tmp_path / "snapshot=3").exists()
    assert collect_values(table.read(), "n", by="id") == [100, 101, 2, 2, 2, 1]
    assert collect_values(table.find(spark.range(1, 3), before=2), "n", by="id") == [
        101,
        1,
    ]


def test_journal_persists_across_instances(spark, tmp_path):
    for label in ("load-started", "load-finished", "report"):
        Journal(spark, str(tmp_path)).add(label)
    journal = Journal(spark, str(tmp_path))
    assert journal.entries[journal.last_number(starting_with="load")] == "load-finished"
    assert journal.next_number == 4
