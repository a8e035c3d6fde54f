"""Tests for CSV parsing against Python's csv module, and for stored and scratch table guarantees."""

from __future__ import annotations

import csv
import gzip
import io
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallystar.cleaning.files import read_csv_records
from tallystar.functions.text import clean_text
from tallystar.operators.joins import is_small
from tallystar.plans.execution import formatted_plan
from tallystar.reports.exports import export_csv
from tallystar.schema import DELIVERED_FILES, LONG, TEXT, Table, schema_of
from tallystar.sources import store as store_module
from tallystar.sources.csv_exports import (
    parse_csv_contents,
    read_csv_files,
    find_files_without_records,
)
from tallystar.sources.fields import FIELD_HEADERS, resolve_source_columns
from tallystar.sources.scratch import (
    materialize,
    scratch_scope,
    self_contained,
    shared_folder,
)
from tallystar.sources.sizes import decoded_bytes, file_bytes
from tallystar.sources.store import ConcurrentWriteError, MissingTableError, TableStore
from tests.awkward import csv_contents
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_sorted_tuples,
    write_tables,
)

NOTES = Table(
    "notes", schema_of(id=LONG, note=TEXT), comment="A note per id", key=("id",)
)
EVENTS = Table("events", schema_of(id=LONG))


def parse_expected_records(contents):
    """Parse with Python's csv module and return each record's file number and twelve fields, in file order."""
    csv.field_size_limit(2**24)
    records = []
    for file_no, content in enumerate(contents, 1):
        header, *rows = list(
            csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        ) or [[]]
        header_indices = {name: index for index, name in enumerate(header)}
        field_indices = [
            next(
                (header_indices[name] for name in names if name in header_indices), None
            )
            for names in FIELD_HEADERS.values()
        ]
        for row in filter(None, rows):
            records.append(
                (
                    file_no,
                    *(
                        dict(enumerate(row)).get(index, "").strip() or None
                        for index in field_indices
                    ),
                )
            )
    return records


def collect_in_file_order(delivery):
    records = delivery.records.orderBy("file_no", "record_no").select(
        "file_no", *map(clean_text, FIELD_HEADERS)
    )
    return [tuple(row) for row in records.collect()]


def create_delivered_files_dataframe(spark, contents):
    return create_dataframe(
        spark,
        DELIVERED_FILES.schema,
        [(file_no, "f.csv", text) for file_no, text in enumerate(contents, 1)],
    )


@pytest.mark.parametrize("large_bytes", [2**20, 100])
def test_parse_csv_contents_matches_python_csv(spark, large_bytes):
    contents = [*csv_contents(), 'Country,Age\n"' + 'a,""\n' * 50_000 + '",1\n']
    delivery = parse_csv_contents(
        create_delivered_files_dataframe(spark, contents), large_bytes
    )
    assert collect_in_file_order(delivery) == parse_expected_records(contents)


def test_finds_files_without_records(spark):
    assert collect_sorted_tuples(
        find_files_without_records(
            create_delivered_files_dataframe(spark, csv_contents())
        ),
        "file_no",
    ) == [(1,), (2,), (3,), (4,)]


def test_read_csv_files_matches_python_csv(spark, tmp_path):
    contents = csv_contents()
    for index, content in enumerate(contents[:-1]):
        (tmp_path / f"{index:03d} [é].csv").write_bytes(content.encode())
    (tmp_path / "last.csv.gz").write_bytes(gzip.compress(contents[-1].encode()))
    delivery = read_csv_files(spark, str(tmp_path))
    assert collect_in_file_order(delivery) == parse_expected_records(contents)
    assert delivery.files.count() == len(contents)


def test_parses_multiline_headers(spark, tmp_path):
    questions = [
        '"Any\ncomments?"',
        '"Say ""yes""\r\nor ""no""\n"',
        '"' + 100 * "and,\n" + '"',
        'a 5" disk',
    ]
    contents = [
        f"ResponseId,{question},Country\n" + 20 * "1,none,Aland\n"
        for question in questions
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"wave{index}.csv").write_bytes(content.encode())
    from_disk = read_csv_files(spark, str(tmp_path))
    from_table = parse_csv_contents(create_delivered_files_dataframe(spark, contents))
    assert (
        collect_in_file_order(from_disk)
        == collect_in_file_order(from_table)
        == parse_expected_records(contents)
    )
    assert "wave0" not in formatted_plan(from_disk.files) + formatted_plan(
        from_disk.records
    )


def test_every_file_without_records_is_reported(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path / "in",
        survey_files=[(file_no, "f.csv", "Country\n") for file_no in range(60)],
    )
    assert read_csv_records(spark, data_dir, str(tmp_path / "out")).isEmpty()
    store = TableStore(spark, str(tmp_path / "out"))
    assert (
        store.read(store.describe("files_without_records")).count()
        == caplog.text.count("has no records")
        == 60
    )


def test_csv_without_multiline_fields_is_split_into_partitions_and_preserves_order(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    content = "\ufeffCountry,ResponseId\r\n" + "".join(
        f'"Country, {n}",{n}\r\n' for n in range(2_000)
    )
    (tmp_path / "large.csv").write_bytes(content.encode())
    delivery = read_csv_files(session, str(tmp_path), line_breaks=False)
    assert delivery.records.select(F.spark_partition_id()).distinct().count() > 4
    assert collect_in_file_order(delivery) == parse_expected_records([content])


def test_csv_round_trip_preserves_arbitrary_text(spark):
    # Generate random strings from characters that CSV readers and writers treat specially.
    rng, tokens = Random(4), [
        *'a,"\\#\n\r\t \x00\x1f\ufeff\u2028\uffff🐍',
        "\r\n",
        "null",
        "NA",
    ]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3_000)),
    ]
    input_df = create_dataframe(
        spark, "first string, last string", [(None, None), *zip(texts, reversed(texts))]
    )
    exported_df = export_csv(input_df, "texts")
    assert_same_rows(
        collect_sorted_tuples(exported_df), collect_sorted_tuples(input_df)
    )


def test_field_resolves_to_first_matching_header_alias():
    source_columns = resolve_source_columns(
        ["years_code_professional", "years_code_pro", "ResponseID", "COUNTRY"]
    )
    assert {field: source for field, source in source_columns.items() if source} == {
        "response_id": "ResponseID",
        "years_code": "years_code_pro",
    }


def test_upserts_merge_on_write(spark, tmp_path):
    expected = {}
    for rows in ([(1, "a"), (2, "a")], [(2, "b"), (3, "b")], [(3, None)]):
        with TableStore(spark, str(tmp_path)).transaction() as txn:
            txn.upsert(NOTES, create_dataframe(spark, NOTES.schema, rows))
        expected.update(rows)
        (part,) = tmp_path.glob("notes/*")
        assert collect_sorted_tuples(spark.read.parquet(str(part))) == sorted(
            expected.items()
        )
    assert TableStore(spark, str(tmp_path)).describe("notes") == NOTES


def test_unused_parts_from_previous_application_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    store.save(EVENTS, spark.range(1))
    previous_parts = store.parts(EVENTS.name)
    monkeypatch.setattr(store_module, "_own_folders", {})
    assert store.save(EVENTS, spark.range(2)).count() == 2
    assert store.unused_parts() == previous_parts and Path(previous_parts[0]).exists()


def test_failed_transaction_commits_no_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.save(EVENTS, spark.range(1))
    with pytest.raises(PySparkException), store.transaction() as txn:
        txn.replace(EVENTS, spark.range(5))
        txn.append(
            NOTES,
            spark.range(5).withColumn("note", F.raise_error("lost").cast("string")),
        )
    reopened_store = TableStore(spark, str(tmp_path))
    assert collect_sorted_tuples(reopened_store.read(EVENTS)) == [(0,)]
    with pytest.raises(MissingTableError):
        reopened_store.require("notes")


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    stale_writer = TableStore(spark, str(tmp_path))
    first_writer.save(EVENTS, spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.save(EVENTS, spark.range(2))
    assert TableStore(spark, str(tmp_path)).read(EVENTS).count() == 1


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        inner_file = get_first_input_file(materialize(spark.range(1)))
        assert inner_file.is_relative_to(urlparse(shared_folder(spark)).path)
    assert (outer_file.exists(), inner_file.exists()) == (True, False)


def test_self_contained_deletes_intermediate_tables_and_keeps_result(spark):
    scratch_dir = Path(urlparse(shared_folder(spark)).path)
    existing_paths = set(scratch_dir.iterdir())
    result_df = self_contained(lambda: materialize(materialize(spark.range(3))))()
    assert (
        result_df.count() == 3 and len(set(scratch_dir.iterdir()) - existing_paths) == 1
    )


@pytest.mark.parametrize(
    "rows, value",
    [(4_000_000, 1), (40_000, "x" * 1_000), (40_000, 100 * ["x"])],
    ids=type,
)
def test_is_small_uses_decoded_size_not_compressed_size(spark, rows, value):
    materialized_df = materialize(spark.range(rows).select(F.lit(value).alias("value")))
    reloaded_df = spark.read.parquet(*materialized_df.inputFiles())
    assert file_bytes(materialized_df) < 2**20 and decoded_bytes(
        materialized_df
    ) == decoded_bytes(reloaded_df)
    assert not is_small(materialized_df) and is_small(
        materialize(materialized_df.limit(10))
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
