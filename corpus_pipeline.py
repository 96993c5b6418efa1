"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, whatever their names, and empty input produces empty
output. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.cli import main
from weekbook.llm.frames import columns_by_name, unwrap_row, wrap_row
from weekbook.llm.jaccard_join import drop_near_duplicates
from weekbook.llm.language import fit_language_model, filter_by_language_score
from weekbook.llm.line_templates import drop_template_lines
from weekbook.llm.mixing import MixConfig, resample_to_mixture
from weekbook.llm.packing import pack_pieces
from weekbook.llm.queries import read_table
from weekbook.llm.tokenizing import tokenize_into_pieces
from weekbook.session import resolve_output_dir

# The corpus has just been deduplicated, so avoid upsampling: balance the sources by dropping 20% of
# the tokens, mostly from the large sources.
MIX_CONFIG = MixConfig(budget=0.8, max_epochs=1.0)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the ``lang`` labels.

    Texts that are null, empty or without letters are dropped. A null ``lang`` alone does not drop a
    row, and duplicate rows are kept or dropped together. If no row is labeled, no language can be
    identified and all rows are dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop the documents this leaves blank, and update ``n_chars``.

    Texts with no removed lines pass through unchanged, even if null or empty. Duplicate rows are
    preserved.
    """
    stripped_df = drop_template_lines(_wrap_passthrough_columns(docs))
    is_unchanged = F.col("n_dropped_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    filtered_df = stripped_df.where(is_unchanged | F.col("text").rlike(r"\S"))
    return unwrap_row(filtered_df, text=F.col("text"), n_chars=n_chars)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Rows without words or an id are kept."""
    return drop_near_duplicates(docs)


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the documents to balance the sources according to :data:`MIX_CONFIG`.

    A null source is treated as a separate source, a null or empty text counts as one token, and
    rows with the same source and id are kept or dropped together.
    """
    return resample_to_mixture(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece, with its position in a 1,024-token sequence.

    A null or empty text yields only the end token. Null or duplicate ids pass through unchanged.
    """
    return pack_pieces(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_near_copies),
    ("source_mixing", even_out_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, each reading the Parquet output of the previous stage.

    Outputs are written to new directories under ``output_dir``, which defaults to the cluster's
    shared directory.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs


def _wrap_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the text and id, nesting other columns in a struct to avoid operator name collisions."""
    wrapped_df = wrap_row(docs, **columns_by_name("text", "doc_id"))
    return wrapped_df.withColumn("row", F.col("row").withField("text", F.lit("")))


if __name__ == "__main__":
    main(jobs={"run": run})
