"""Tests for stored tables: replace, append, upsert and failed writes."""

import re
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from weekbook.sinks import tables
from weekbook.sinks.tables import StoredTable, save_csv


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "period_no int, name string")


@pytest.fixture
def table(spark, output):
    return StoredTable(spark, output, key=["period_no"], by_week=True)


def content(table: StoredTable) -> list:
    return sorted(table.read().collect())


def test_upsert_replaces_all_rows_per_key_and_deletes_emptied_keys(
    spark, table, rows, output
):
    table.upsert(rows((1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "d")))
    table.upsert(rows((1, "e"), (4, "f")), keys=rows((1, None), (3, None)))
    assert content(table) == [(1, "e"), (2, "c"), (2, "c"), (4, "f")]
    table.upsert(rows((3, "g")))
    assert content(StoredTable(spark, output)) == [
        (1, "e"),
        (2, "c"),
        (2, "c"),
        (3, "g"),
        (4, "f"),
    ]


def test_replace_retains_previous_version_files(table, rows, output):
    snapshot_df = table.replace(rows((1, "old"))).read()
    files_before = set(Path(output).rglob("*"))
    assert content(table.replace(rows())) == []
    assert files_before < set(Path(output).rglob("*"))
    assert snapshot_df.collect() == [(1, "old")]


def test_append_is_idempotent_per_batch_id(table, rows):
    table.append(rows((1, "a")), batch_id=0).append(rows((1, "a")), batch_id=0)
    table.append(rows((1, "a")), batch_id=1).compact().append(
        rows((1, "a")), batch_id=1
    )
    assert content(table) == [(1, "a"), (1, "a")]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows((1, "a")))
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.upsert(
            rows((1, "b")).withColumn("name", F.raise_error("name").cast("string"))
        )
    assert content(table) == [(1, "a")]
    assert content(table.upsert(rows((2, "c")))) == [(1, "a"), (2, "c")]


def get_scanned_versions(table: StoredTable) -> set[int]:
    return {
        int(re.search(r"table_version=(\d+)", file)[1])
        for file in table.read().inputFiles()
    }


def test_upserts_are_compacted_without_rewriting_base_data(
    spark, table, rows, output, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGES", 2)
    table.replace(rows((2, "kept"), (3, "withdrawn")))
    table.upsert(rows(), keys=rows((3, None)))
    for name in "abc":
        table.upsert(rows((1, name), (ord(name), name)))
    expected = [(1, "c"), (2, "kept"), (97, "a"), (98, "b"), (99, "c")]
    assert content(table) == content(StoredTable(spark, output)) == expected
    assert get_scanned_versions(table) == {1, 8}
    assert len(list(Path(output).glob("*/period_no=2"))) == 1


def test_appended_rows_are_never_rewritten(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGES", 2)
    for name in "abcd":
        table.append(rows((1, name)))
    assert get_scanned_versions(table) == {1, 2, 3, 4}


def test_period_filter_prunes_partitions(table, rows, capsys):
    table.upsert(rows((1, "a"), (2, "b"))).upsert(rows((2, "c")))
    table.read().where("period_no = 2").explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    ]
    assert len(scans) >= 2
    assert all(" = 2)" in scan for scan in scans)


def test_rows_from_latest_upsert_bypass_the_join(table, rows, capsys):
    table.upsert(rows((1, "a"), (2, "b"))).upsert(rows((2, "c"))).append(rows((2, "d")))
    table.read().explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    ]
    joined_scan, _, direct_scan = scans[:3]
    assert " < 2)" in joined_scan and " >= 2)" in direct_scan
    assert content(table) == [(1, "a"), (2, "c"), (2, "d")]


def test_reading_missing_table_or_upserting_without_key_raises(spark, rows, output):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output).read()
    with pytest.raises(ValueError, match="key"):
        StoredTable(spark, output).upsert(rows())


def test_csv_round_trip_preserves_arbitrary_text(rows, output):
    texts = [
        None,
        " a ",
        'b,"c"',
        "d\ne",
        "f\r\ng",
        "h\r",
        "\\",
        '\\"',
        "#",
        "\t",
        "é\U0001f600",
    ]
    assert sorted(save_csv(rows(*enumerate(texts)).coalesce(1), output).collect()) == [
        *enumerate(texts)
    ]
    (file,) = Path(output).rglob("*.csv")
    assert file.read_text().startswith("period_no,name\n0,\n1, a \n")


def test_csv_round_trip_preserves_special_character_combinations(spark, output):
    alphabet = 'a", \\\r\n\0#\ufeff'
    texts = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product(alphabet, repeat=size)
    ]
    records = [(number, text, text) for number, text in enumerate(texts)]
    df = spark.createDataFrame(records, "number int, middle string, last string")
    assert set(save_csv(df, output).collect()) ^ set(records) == set()
