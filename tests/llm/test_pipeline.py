"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    assert_columns_preserved,
    collect_by_id,
    create_corpus,
    replace_random_words,
    generate_text,
)


def run_pipeline_on(docs, work_dir) -> dict:
    """Run the pipeline on ``docs`` and return each stage's output, keyed by stage name."""
    spark = docs.sparkSession
    docs.write.parquet(str(work_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(work_dir), str(work_dir / "stages"))
    stage_names = (name for name, _ in corpus_pipeline.STAGES)
    return {
        name: spark.read.parquet(str(work_dir / "stages" / name))
        for name in stage_names
    }


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    footer = generate_text("footer", 6)
    langs = ("aa", "bb")
    bodies = {n: generate_text(n, 200, langs[n % 2]) for n in range(100)}
    rows = [
        (n, f"{body}\n{footer}", langs[n % 2], "web" if n < 80 else "books")
        for n, body in bodies.items()
    ]
    rows += [
        (100, "12 34 !"),
        (101, footer),
        (102, replace_random_words(bodies[4], 0, 2)),
        (103, bodies[6]),
    ]
    outputs = run_pipeline_on(create_corpus(spark, rows), tmp_path)

    assert set(collect_by_id(outputs["language_id"])) == {*bodies, 101, 102, 103}
    deduplicated = collect_by_id(outputs["line_dedup"])
    assert set(deduplicated) == {*bodies, 102, 103}
    assert (deduplicated[1].text, deduplicated[1].n_chars) == (
        bodies[1],
        len(bodies[1]),
    )
    assert set(collect_by_id(outputs["jaccard_join"])) == set(bodies)
    mixed_rows = outputs["source_mixing"].collect()
    assert Counter(row.source for row in mixed_rows) == {"web": 60, "books": 20}
    assert all(row == deduplicated[row.doc_id] for row in mixed_rows)
    assert set(collect_by_id(outputs["packing"])) == {row.doc_id for row in mixed_rows}


def test_every_stage_handles_edge_case_rows(spark, odd_docs):
    row_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, odd_docs, "")
        assert result.dtypes == odd_docs.dtypes
        assert_columns_preserved(result)
        row_counts[name] = result.count()
    assert (
        row_counts.items()
        >= {"language_id": 9, "line_dedup": 13, "jaccard_join": 12}.items()
    )
    assert (
        corpus_pipeline.pack_sequences(spark, odd_docs, "").where("piece = 0").count()
        == 13
    )


def test_empty_input_produces_empty_outputs(no_docs, tmp_path):
    assert all(df.isEmpty() for df in run_pipeline_on(no_docs, tmp_path).values())
