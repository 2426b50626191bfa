"""Remove boilerplate lines, including those that differ by a date, count or name, without Python UDFs.

Lines are parsed like log messages, using a fixed-depth parse tree (He et al., 2017). After obvious
variable tokens are masked, the first level branches on token count and subsequent levels on the
leading tokens. Within a leaf, each line keeps its most frequent fields and the rest become
wildcards. Unlike incremental clustering, this yields the same templates regardless of row order.
It also needs only aggregate counts, so no task has to hold an entire leaf in memory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.columns import document_key, unique_column_name, with_struct_fields
from lexitally.operators.skew import join_lookup
from lexitally.sources.scratch import materialize, scratch_folder, scratch_scope

WILDCARD = "<*>"

# Numbers, dates, addresses and paths contain a digit, an at sign or a slash.
_VARIABLE_CHARACTER = r"[/-9@]"
_VARIABLE_TOKEN = r"(?<!\S)[^\s/-9@]*+[/-9@]\S*+"
_PLAIN_WORD = r"(?<!\S)[^\s/-9@\p{L}]*+\p{L}[^\s/-9@]*+(?!\S)"


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for template mining and boilerplate detection.

    Attributes:
        min_documents: Minimum number of documents a template must occur in to count as boilerplate.
        leading_tokens: Number of leading tokens used, along with the token count, to assign a line to a leaf.
        similarity: Minimum fraction of a line's fields that its template must keep. Each token is a field.
        keep_first: Whether to keep a template's lines in the lowest ``doc_id`` that contains them.
            Otherwise, a heavily duplicated document would be removed from the corpus entirely.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.7
    keep_first: bool = True

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Add a cleaned copy of each document's text, omitting lines whose template recurs across documents.

    The new columns are ``clean_text``, ``n_lines`` and ``dropped``, an array of ``(line_no,
    template)`` with zero-based line numbers and templates such as ``Posted by <*> on <*>``.

    Lines are split on LF and tokens on ASCII whitespace. Blank lines and lines repeated within
    only one document are always kept. Null text has no lines and remains null; text with all
    lines removed becomes empty. Every input row is returned, but rows with the same ID
    (including null) count as one document.
    """
    key_col, drops_col, lines_col = (
        unique_column_name(docs, name) for name in ("document", "drops", "lines")
    )
    drops_by_document = _find_lines_to_drop(docs, tree).toDF(key_col, drops_col)
    joined = docs.join(
        drops_by_document, document_key() == F.col(key_col), "left"
    ).withColumn(lines_col, F.split("text", "\n"))

    def describe_dropped_line(drop: Column) -> Column:
        template = _render_template(
            F.get(lines_col, drop["line_no"]), drop["kept_fields"]
        )
        return F.struct(drop["line_no"].alias("line_no"), template.alias("template"))

    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), F.col(drops_col)["line_no"]
    )
    clean_text = F.array_join(
        F.transform(kept_line_numbers, lambda line_no: F.get(lines_col, line_no)), "\n"
    )
    result = F.struct(
        F.when(F.col(drops_col).isNull(), F.col("text"))
        .otherwise(clean_text)
        .alias("clean_text"),
        F.when(F.col("text") != "", F.size(lines_col)).otherwise(0).alias("n_lines"),
        F.coalesce(F.transform(drops_col, describe_dropped_line), F.array()).alias(
            "dropped"
        ),
    )
    return with_struct_fields(joined, result).drop(key_col, drops_col, lines_col)


def without_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Clean ``text`` with ``drop_template_lines`` and filter out documents that become blank as a result."""
    cleaned = drop_template_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row")), tree
    )
    filtered = cleaned.filter(
        F.col("clean_text").eqNullSafe(F.col("text")) | F.col("clean_text").rlike(r"\S")
    )
    return filtered.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")


def _find_lines_to_drop(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Materialize an array of ``(line_no, kept_fields)`` for each document that has lines to drop."""
    output_dir = scratch_folder(docs.sparkSession, "lines-to-drop")
    with scratch_scope(docs.sparkSession):
        lines = materialize(_parse_lines(docs, tree))
        matched = join_lookup(
            lines.select("document", "line_no", "shape"),
            _mine_templates(lines, tree),
            "shape",
            "n_lines",
        )
        matched = materialize(
            matched.select("document", "line_no", "template", "kept_fields")
        )
        line_counts = matched.groupBy("template", "document.doc_id").agg(
            F.count("*").alias("n_lines")
        )
        agg_exprs = (
            F.count("*").alias("n_documents"),
            F.sum("n_lines").alias("n_lines"),
            F.min("doc_id").alias("first_id"),
        )
        frequent_templates = (
            line_counts.groupBy("template")
            .agg(*agg_exprs)
            .filter(F.col("n_documents") >= tree.min_documents)
        )
        lines_to_drop = join_lookup(
            matched, frequent_templates, "template", weight="n_lines"
        )
        if tree.keep_first:
            lines_to_drop = lines_to_drop.filter(
                ~F.col("document.doc_id").eqNullSafe(F.col("first_id"))
            )
        sorted_drops = F.sort_array(
            F.collect_set(F.struct("line_no", "kept_fields"))
        ).alias("drops")
        return materialize(
            lines_to_drop.groupBy("document").agg(sorted_drops), output_dir
        )


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``(document, line_no, leaf, fields, shape)`` for each non-blank line, with all text hashed."""
    lines = docs.select(document_key().alias("document"), "text").select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    tokenized = lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "tokens", _tokenize_line(F.col("line"))
    )
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, tree.leading_tokens))
    fields = F.transform("tokens", lambda token: F.hash(token))
    parsed = tokenized.select(
        "document", "line_no", leaf.alias("leaf"), fields.alias("fields")
    )
    return parsed.withColumn("shape", F.xxhash64("leaf", "fields"))


def _mine_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``(shape, n_lines, template, kept_fields)`` for each distinct line with sufficient support.

    A field's support is the number of lines in its leaf with the same value at the same position.
    Each line keeps enough of its highest-support fields to meet the similarity threshold, including
    ties. ``kept_fields`` lists their positions in ascending order.
    """
    large_leaves = (
        lines.groupBy("leaf")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= tree.min_documents)
    )
    candidate_lines = join_lookup(lines, large_leaves, "leaf", weight="size")
    shape_counts = materialize(
        candidate_lines.groupBy("leaf", "fields", "shape").agg(
            F.count("*").alias("n_lines")
        )
    )
    cells = shape_counts.withColumn(
        "n_needed", F.ceil(F.round(F.size("fields") * tree.similarity, 9)).cast("int")
    )
    cells = cells.select(
        "shape",
        "n_lines",
        "n_needed",
        "leaf",
        F.posexplode("fields").alias("place", "value"),
    )
    cells = cells.select(
        "shape",
        "n_lines",
        "n_needed",
        "place",
        F.xxhash64("leaf", "place", "value").alias("cell"),
    )
    support_counts = cells.groupBy("cell").agg(
        F.sum("n_lines").alias("support"), F.count("*").alias("n_shapes")
    )
    frequent_cells = join_lookup(
        cells,
        support_counts.filter(F.col("support") >= tree.min_documents),
        "cell",
        weight="n_shapes",
    )

    sorted_cells = F.sort_array(
        F.collect_list(F.struct("support", "place", "cell")), asc=False
    ).alias("cells")
    ranked = (
        frequent_cells.groupBy("shape", "n_lines", "n_needed")
        .agg(sorted_cells)
        .filter(F.size("cells") >= F.col("n_needed"))
    )
    min_support = F.get("cells", F.col("n_needed") - 1)["support"]
    template_cells = F.filter("cells", lambda cell: cell["support"] >= min_support)
    positions = F.sort_array(template_cells["place"])
    template = F.xxhash64(F.sort_array(template_cells["cell"]))
    return ranked.select(
        "shape", "n_lines", template.alias("template"), positions.alias("kept_fields")
    )


def _tokenize_line(line: Column) -> Column:
    # Lines with no plain words, such as rows of numbers, are data. Leave them unmasked to match only exact duplicates.
    has_variables = line.rlike(_VARIABLE_CHARACTER) & line.rlike(_PLAIN_WORD)
    masked = F.when(
        has_variables, F.regexp_replace(line, _VARIABLE_TOKEN, WILDCARD)
    ).otherwise(line)
    return F.regexp_extract_all(masked, F.lit(r"\S+"), 0)


def _render_template(line: Column, kept_fields: Column) -> Column:
    def render_tokens(tokens: Column) -> Column:
        # Filling the gaps between kept positions takes linear time, unlike scanning kept_fields for every token.
        def prepend_wildcards(position: Column, index: Column) -> Column:
            prev_position = F.coalesce(F.get(kept_fields, index - 1), F.lit(-1))
            return F.concat(
                F.repeat(F.lit(f"{WILDCARD} "), position - prev_position - 1),
                F.get(tokens, position),
            )

        trailing_wildcards = F.repeat(
            F.lit(f" {WILDCARD}"), F.size(tokens) - F.array_max(kept_fields) - 1
        )
        return F.concat(
            F.array_join(F.transform(kept_fields, prepend_wildcards), " "),
            trailing_wildcards,
        )

    # Wrap the tokens in a single-element array so the line is tokenized once rather than once per token.
    return F.transform(F.array(_tokenize_line(line)), render_tokens)[0]
