"""Tests for content-defined chunking and substring deduplication."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_by_id,
    create_corpus,
    generate_text,
)
from weekbook.llm.batches import Texts
from weekbook.llm.substrings import (
    GEAR_TABLE,
    chunk_texts,
    drop_repeated_passages,
    compute_gear_hashes,
)


def split_into_chunks(*texts: str) -> list[bytes]:
    batch = Texts.of(pa.array(texts, pa.string()))
    spans = chunk_texts(batch, 12).spans
    return [
        batch.data[start:end].tobytes() for start, end in zip(spans.starts, spans.ends)
    ]


@given(st.binary(max_size=60))
def test_gear_hash_matches_recurrence(data):
    expected = [0]
    for byte in data:
        expected.append((2 * expected[-1] + int(GEAR_TABLE[byte])) % 2**16)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab é汉\n", max_size=120) | st.text("汉字", max_size=60), max_size=4
    )
)
def test_chunking_is_lossless_and_independent_of_batching(texts):
    batch_chunks = split_into_chunks(*texts)
    assert "".join(chunk.decode() for chunk in batch_chunks) == "".join(texts)
    assert batch_chunks == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]


def test_insertion_changes_only_nearby_chunks():
    prefix = generate_text("before", 500)
    suffix = generate_text("after", 500)
    assert (
        len(
            set(split_into_chunks(f"{prefix} {suffix}"))
            - set(split_into_chunks(f"{prefix} new words {suffix}"))
        )
        <= 4
    )


def test_removes_long_duplicate_passages_from_later_documents(spark):
    passages = [
        generate_text(("passage", n), 51, "aa" if n % 2 else "cc") for n in range(150)
    ]
    passages.append(" ".join(generate_text("letters", 20).replace(" ", "")[:51]))
    passages.append("".join(chr(0x4E00 + 7 * n) for n in range(80)))
    texts = {}
    for n, passage in enumerate(passages):
        texts[n] = (
            f"{generate_text((n, 1), n % 30)} {passage} {generate_text((n, 2), 30)}"
        )
        texts[1000 + n] = (
            f"{generate_text((n, 3), 40)}\n{passage}\n{generate_text((n, 4), n % 20)}"
        )
        texts[2000 + n] = (
            f"{generate_text((n, 5), 40)} {generate_text('a stock phrase', 14)} {generate_text((n, 6), 9)}"
        )
    rows_by_id = collect_by_id(
        drop_repeated_passages(create_corpus(spark, texts.items()))
    )
    for n, passage in enumerate(passages):
        assert (rows_by_id[n].text, rows_by_id[2000 + n].text) == (
            texts[n],
            texts[2000 + n],
        )
        row, text = rows_by_id[1000 + n], texts[1000 + n]
        ((start, end),) = row.removed_spans
        assert text[start:end] in passage
        assert (row.text, row.n_removed_chars) == (
            text[:start] + text[end:],
            end - start,
        )


def test_handles_edge_case_rows(odd_docs, no_docs):
    duplicate_df = odd_docs.where("doc_id = 8").withColumn("doc_id", F.lit(80))
    result = drop_repeated_passages(odd_docs.union(duplicate_df))
    actual = Counter((row.doc_id, row.text) for row in result.collect())
    assert actual == Counter([*(row[:2] for row in EDGE_CASE_ROWS), (80, "")])
    assert_columns_preserved(result)
    assert drop_repeated_passages(no_docs).isEmpty()
