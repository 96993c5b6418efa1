"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.session import checkpoint

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MAX_CLASSES = 1000


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and let Spark clean up upstream shuffle files.

    Joining a materialized aggregate back to its input also gives each side its own shuffle, which
    adaptive query execution (AQE) needs in order to split a skewed key.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return checkpoint(rows.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, overwriting any with the same name."""
    field_names = rows.select(struct).schema[0].dataType.names
    return rows.withColumns({name: struct[name] for name in field_names})


def wrap_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Reverse :func:`wrap_row` and add ``columns``, overwriting any with the same name."""
    field_names = rows.schema["row"].dataType.names
    original_columns = {
        name.lower(): F.col("row")[name].alias(name) for name in field_names
    }
    return rows.select(
        *(
            original_columns
            | {name: column.alias(name) for name, column in columns.items()}
        ).values()
    )


def columns_by_name(*names: str) -> dict[str, Column]:
    """Map each name to its column, for use as keyword arguments."""
    return {name: F.col(name) for name in names}


def shuffle_hash_join(
    wide_df: DataFrame, narrow_df: DataFrame, keys: str | Sequence[str], how: str
) -> DataFrame:
    """Join with a shuffle hash hint on ``narrow_df`` to avoid sorting the text rows in ``wide_df``."""
    return wide_df.join(narrow_df.hint("shuffle_hash"), keys, how)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, without losing precision on large values."""
    return F.call_function("div", dividend, F.lit(divisor))


def sample_balanced_classes(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` labelled texts, balanced across classes as far as possible.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. The result
    has ``doc_id``, ``label``, ``text`` and ``class_size``, the class's row count in ``labels``.
    Sampling is deterministic by id. If an id has several texts, the minimum text is used.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} classes")
    class_size = (
        F.create_map(*map(F.lit, chain(*class_counts)))[F.col("label")]
        if class_counts
        else F.lit(0)
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    sampled_labels = (
        labels.withColumn("class_size", class_size.cast("long"))
        .withColumn("turn", uniform_hash * F.col("class_size"))
        .where(F.col("turn") < 2 * max_documents)
        .distinct()
        .orderBy("turn", "doc_id", "label")
        .limit(max_documents)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "class_size")
        .agg(F.min("text").alias("text"))
    )
