"""Jobs that run each corpus operator on the ``documents`` table of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.llm.fingerprints import match_fingerprints
from weekbook.llm.jaccard_join import jaccard_components
from weekbook.llm.language import fit_language_model, identify_language
from weekbook.llm.line_templates import drop_template_lines
from weekbook.llm.mixing import mix_sources
from weekbook.llm.packing import pack_pieces
from weekbook.llm.repetition import apply_repetition_rules
from weekbook.llm.sharding import assign_shards, stored_size
from weekbook.llm.substrings import drop_repeated_passages
from weekbook.llm.tokenizing import tokenize_into_pieces
from weekbook.llm.toxicity import fit_toxicity_model, score_toxicity

# Baseline quality thresholds. A text that violates either one fails regardless of the other rules.
MIN_WORDS = 20
MAX_REPEAT_WORDS_PERCENT = 30


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table of the corpus from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the filters."""
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_WORDS_PERCENT * n_words
    )
    return apply_repetition_rules(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        "repeat_chars",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.8 over five-word shingles."""
    return jaccard_components(read_table(spark, data_dir))


def without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return drop_template_lines(read_table(spark, data_dir).select("doc_id", "text"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return their positions and checksums."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling, using the corpus's token count as the budget."""
    return mix_sources(read_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one of five folds held out, then score every document."""
    docs = read_table(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "passages"
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return drop_repeated_passages(read_table(spark, data_dir).select("doc_id", "text"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier with one of four folds held out, then classify every document."""
    docs = read_table(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    predictions = identify_language(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with nearly identical spot signatures."""
    return match_fingerprints(read_table(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 16 size-balanced shards, each a range of ids, with text checksums.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move
    every shard boundary.
    """
    manifest = read_table(spark, data_dir).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    sharded = assign_shards(manifest, size=F.col("size"))
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


JOBS = {
    job.__name__: job
    for job in (
        repetition_quality,
        near_duplicate_components,
        without_template_lines,
        packed_pieces,
        temperature_mixture,
        toxicity_scores,
        without_repeated_passages,
        language_predictions,
        fingerprint_groups,
        balanced_shards,
    )
}


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
