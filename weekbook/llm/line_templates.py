"""Removes lines whose template recurs across documents, using only built-in Spark functions.

Lines are parsed like log messages, with a fixed-depth parse tree. Tokens containing a digit are
masked, and each line is routed to a leaf by its token count and leading tokens. Every (position,
token) pair is a field, regardless of line length. Within a leaf, a line's fields with the highest
document frequency form its constant part and the rest are variable. These frequencies don't depend
on line order, so a leaf never has to be collected into a single partition. A line that ends up with
an infrequent template is then matched against the recurring templates in its leaf.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.llm.frames import shuffle_hash_join, materialize, unwrap_row, wrap_row

WILDCARD = "<*>"
TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s0-9]++(?!\S)"


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    similarity: float = 0.7,
    leading_tokens: int = 2,
    keep_first: bool = True,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add their zero-based indices as ``dropped_lines``.

    A template's constant part covers at least the fraction ``similarity`` of its tokens, and the
    template is recurring if it appears in at least ``min_documents`` documents. With ``keep_first``,
    the document with the minimum id keeps those lines, so one copy of a widely duplicated text
    remains. A line in a later document is also removed if at least ``similarity`` of its tokens
    match a recurring template. ``n_dropped_lines`` is the number of lines removed.

    Lines are never truncated. Blank lines are kept, a null text stays null, and a text that loses
    all its lines becomes empty. Rows that share an id count as one document and are all returned.
    A row with a null id doesn't count towards any template and is never treated as the first
    occurrence. Empty input gives empty output. Existing columns with the output names are
    overwritten; all others are preserved.
    """
    templated_lines = _parse(docs, leading_tokens, min_documents, similarity)
    recurring_templates = _filter_by_document_frequency(
        templated_lines, "template", min_documents
    )
    boilerplate = templated_lines.join(recurring_templates, "template")
    if keep_first:
        boilerplate = boilerplate.where(
            ~F.col("doc_id").eqNullSafe(F.col("first_doc_id"))
        )
    unmatched_lines = templated_lines.join(recurring_templates, "template", "left_anti")
    fuzzy_matches = _match_patterns(
        unmatched_lines,
        _find_frequent_patterns(templated_lines, min_documents),
        keep_first,
    )
    boilerplate = boilerplate.select("document", "line_no").union(
        fuzzy_matches.select("document", "line_no")
    )
    dropped_by_doc = materialize(
        boilerplate.groupBy("document").agg(
            F.sort_array(F.collect_set("line_no")).alias("dropped")
        )
    )

    has_dropped_lines = F.col("dropped").isNotNull()
    joined = shuffle_hash_join(
        wrap_row(docs, document=_document_key()), dropped_by_doc, "document", "left"
    )
    dropped_indices = F.coalesce("dropped", F.array().cast("array<int>"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda idx: F.get("lines", idx)), "\n"
    )
    return unwrap_row(
        joined.withColumn(
            "lines", F.when(has_dropped_lines, F.split("row.text", "\n"))
        ),
        text=F.when(has_dropped_lines, cleaned_text).otherwise(F.col("row.text")),
        n_dropped_lines=F.size(dropped_indices).cast("long"),
        dropped_lines=dropped_indices,
    )


def find_recurring_templates(
    docs: DataFrame,
    min_documents: int = 5,
    similarity: float = 0.7,
    leading_tokens: int = 2,
) -> DataFrame:
    """Return the templates that :func:`drop_template_lines` treats as boilerplate, for manual review.

    The result has one row per ``template``, with ``<*>`` for each variable token, its document
    frequency (``documents``) and the minimum id among those documents (``first_doc_id``).
    """
    templated_lines = _parse(docs, leading_tokens, min_documents, similarity)
    examples = (
        templated_lines.join(
            _filter_by_document_frequency(templated_lines, "template", min_documents),
            "template",
        )
        .groupBy("template", "documents", "first_doc_id")
        .agg(F.min(F.struct("document", "line_no", "constant")).alias("example"))
        .select("documents", "first_doc_id", "example.*")
    )
    variable_positions = F.array_except(
        F.sequence(F.lit(0), F.size("tokens") - 1), "constant"
    )
    template_tokens = F.concat(
        F.transform("constant", lambda pos: F.get("tokens", pos)),
        F.array_repeat(F.lit(WILDCARD), F.size(variable_positions)),
    )
    indexed_tokens = F.arrays_zip(
        F.concat("constant", variable_positions).alias("place"),
        template_tokens.alias("word"),
    )
    template_text = F.array_join(F.sort_array(indexed_tokens)["word"], " ")
    return (
        shuffle_hash_join(
            _explode_lines(docs), examples, ["document", "line_no"], "inner"
        )
        .withColumn("tokens", _masked_tokens())
        .select(template_text.alias("template"), "documents", "first_doc_id")
        .distinct()
    )


def _parse(
    docs: DataFrame, leading_tokens: int, min_documents: int, similarity: float
) -> DataFrame:
    """Return the lines that have a template. Leaves with too few lines to recur are pruned early."""
    # Compute the routed lines twice to avoid writing a copy of every text to disk.
    lines = _route_lines(docs, leading_tokens)
    frequent_leaves = materialize(
        lines.groupBy("leaf").count().where(F.col("count") >= min_documents)
    )
    candidates = materialize(
        shuffle_hash_join(lines, frequent_leaves, "leaf", "left_semi")
    )
    return materialize(_infer_templates(candidates, min_documents, similarity))


def _document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return F.struct("doc_id", F.hash("text").alias("text_key"))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``."""
    return (
        docs.select(_document_key().alias("document"), "text")
        .select(
            "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .where(F.col("line").rlike(r"\S"))
    )


def _masked_tokens() -> Column:
    """Tokenize ``line``, masking tokens that contain a digit."""
    line = F.col("line")
    normalized = F.regexp_replace(line, r"[\t-\r]", " ")
    # Skip masking if every token contains a digit, as nothing would be left to identify the line.
    masked = F.when(
        line.rlike(TOKEN_WITHOUT_DIGIT),
        F.regexp_replace(normalized, TOKEN_WITH_DIGIT, WILDCARD),
    ).otherwise(normalized)
    cleaned = F.when(line.rlike(r"[0-9\t-\r]"), masked).otherwise(line)
    return F.array_remove(F.split(cleaned, " "), "")


def _route_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return each ``line`` with its parse tree ``leaf``."""
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, leading_tokens))
    return (
        _explode_lines(docs)
        .withColumn("tokens", _masked_tokens())
        .withColumn("leaf", leaf)
        .drop("tokens")
    )


def _infer_templates(
    lines: DataFrame, min_documents: int, similarity: float
) -> DataFrame:
    """Infer each line's ``template``, if any, from the fewest top-support fields that suffice."""
    line_fields = (
        lines.withColumn("tokens", _masked_tokens())
        .withColumn("n_tokens", F.size("tokens"))
        .select("*", F.posexplode_outer("tokens").alias("place", "token"))
        .select(
            "document",
            "document.doc_id",
            "line_no",
            "leaf",
            "n_tokens",
            "place",
            F.xxhash64("leaf", "place", "token").alias("field"),
        )
    )
    field_support = _filter_by_document_frequency(
        line_fields, "field", min_documents
    ).drop("first_doc_id")
    frequent_fields = F.sort_array(
        F.collect_set(F.struct("documents", "place", "field"))
    )

    # Fields tied with the lowest-support required field are also treated as constant.
    min_tokens = _min_matching_tokens(similarity)
    cutoff_position = F.array_position(
        "shared.documents", F.element_at("shared.documents", -min_tokens)
    )
    template = F.xxhash64(F.sort_array("needed.field"))
    return (
        shuffle_hash_join(line_fields, field_support, "field", "inner")
        .groupBy("document", "line_no", "leaf", "n_tokens")
        .agg(frequent_fields.alias("shared"))
        .where(F.size("shared") >= min_tokens)
        .withColumn(
            "needed", F.slice("shared", cutoff_position.cast("int"), F.size("shared"))
        )
        .select(
            "document",
            "document.doc_id",
            "line_no",
            "leaf",
            min_tokens.alias("fewest"),
            template.alias("template"),
            F.col("needed.place").alias("constant"),
            F.col("shared.field").alias("fields"),
        )
    )


def _find_frequent_patterns(
    templated_lines: DataFrame, min_documents: int
) -> DataFrame:
    """Return each leaf's recurring patterns: a line's constant part, or all its frequent fields."""
    constant_fields = F.slice("fields", -F.size("constant"), F.size("constant"))
    pattern_fields = F.explode(F.array_distinct(F.array("fields", constant_fields)))
    patterns = templated_lines.withColumn("wording", pattern_fields).select(
        "doc_id", F.struct("leaf", "wording").alias("pattern")
    )
    return _filter_by_document_frequency(patterns, "pattern", min_documents)


def _match_patterns(
    lines: DataFrame, patterns: DataFrame, keep_first: bool
) -> DataFrame:
    """Return the lines that share enough fields, constant or not, with one of the ``patterns``."""
    n_matching_fields = F.size(F.array_intersect("fields", "pattern.wording"))
    join_condition = (F.col("leaf") == F.col("pattern.leaf")) & (
        n_matching_fields >= F.col("fewest")
    )
    if keep_first:
        join_condition &= F.col("doc_id").isNull() | (
            F.col("doc_id") > F.col("first_doc_id")
        )
    return lines.join(patterns, join_condition, "left_semi")


def _min_matching_tokens(similarity: float) -> Column:
    """Return the token count needed to reach ``similarity``; a plain ceil can overshoot on float error."""
    lower_bound = F.floor(F.col("n_tokens") * similarity).cast("int")
    return F.greatest(
        lower_bound + (lower_bound / F.col("n_tokens") < similarity).cast("int"),
        F.lit(1),
    )


def _filter_by_document_frequency(
    df: DataFrame, key: str, min_documents: int
) -> DataFrame:
    """Return ``key`` values found in at least ``min_documents`` documents, with count and minimum id."""
    return materialize(
        df.groupBy(key)
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .where(F.col("documents") >= min_documents)
    )
