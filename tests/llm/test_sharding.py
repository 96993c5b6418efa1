"""Tests for shard assignment, compared with a global cumulative sum."""

import re
import zlib
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_corpus,
    generate_text,
)
from weekbook.llm import definitions, queries
from weekbook.llm.sharding import assign_shards, write_shards


def assert_contiguous_slots(rows: list) -> None:
    row_counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(row_counts)
        for slot in range(row_counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_job_matches_reference_sql_without_python_udfs(
    spark, medium_dir, run_sql, configure, capsys
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = queries.balanced_shards(spark, medium_dir)
    rows = sorted(result.collect())
    assignments = [(row.doc_id, row.size, row.shard, row.slot) for row in rows]
    assert assignments == run_sql(definitions.BALANCED_SHARDS_SQL)
    texts = run_sql("SELECT doc_id, text FROM documents")
    assert [row.text_crc32 for row in rows] == [
        zlib.crc32(text.encode()) for _, text in texts
    ]
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_written_shards_are_sorted_and_balanced_with_duplicate_ids(spark, output):
    rows = [(n, generate_text(n, n % 40)) for n in range(400)] + [
        (200, "again and again")
    ] * 200
    written_df = write_shards(create_corpus(spark, rows), output, shards=5)
    assert len(written_df.inputFiles()) == 5
    stored_rows = [
        row
        for file in sorted(written_df.inputFiles())
        for row in read_parquet_file(spark, file)
    ]
    assert [row.doc_id for row in stored_rows] == sorted(doc_id for doc_id, _ in rows)
    sharded_rows = written_df.collect()
    assert_contiguous_slots(sharded_rows)
    shard_sizes = [
        sum(row.size for row in sharded_rows if row.shard == shard)
        for shard in range(5)
    ]
    assert all(
        abs(size - sum(shard_sizes) / 5) <= max(row.size for row in sharded_rows)
        for size in shard_sizes
    )


def read_parquet_file(spark, uri: str) -> list:
    return spark.read.parquet(uri.replace("%20", " ")).collect()


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = assign_shards(odd_docs, shards=4)
    rows = sorted(result.collect(), key=lambda row: (row.shard, row.slot))
    assert_contiguous_slots(rows)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(r[0] for r in EDGE_CASE_ROWS if r[0]),
    ]
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert_columns_preserved(result, "size", "shard")
    assert assign_shards(no_docs).isEmpty()
