"""Pseudonymize PII and credentials with realistic surrogates rather than placeholders.

Surrogates are derived deterministically from a secret key and the entity, so all mentions of an
entity get the same surrogate without a lookup. Collisions are detected across the whole corpus and
resolved by retrying. Only the few retried entities are joined back to the documents.
"""

from dataclasses import astuple
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.columns import unique_column_name, with_struct_fields
from lexitally.llm.pii_entities import Mention, find_mentions
from lexitally.llm.surrogates import match_mention_format, surrogate
from lexitally.operators.skew import Salting
from lexitally.sources.scratch import materialize, scratch_folder, scratch_scope

_ENTITY_TYPE = pa.struct([("kind", pa.string()), ("value", pa.string())])
_REPLACEMENT_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]
)
_REWRITE_RESULT_TYPE = pa.struct(
    [("clean_text", pa.string()), ("replacements", pa.list_(_REPLACEMENT_TYPE))]
)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Add ``clean_text``, with every detected entity replaced, and a ``replacements`` array.

    Entities include personal names, email and IP addresses, phone, card, account and social security
    numbers, and credentials. Numbers with an invalid checksum are not replaced. Each replacement
    records its ``kind`` and its zero-based ``start`` and ``length`` in characters of ``clean_text``.

    Across all documents, an entity maps to the same surrogate regardless of formatting, distinct
    entities map to distinct surrogates, and no surrogate equals a detected entity. The result
    depends on the key and the set of entities, not on IDs or row order.

    Every input row is returned. Text with no entities, including null or empty text, is unchanged.
    """
    if not key:
        raise ValueError("surrogates need a secret key")

    @F.arrow_udf(
        "clean_text string, replacements array<struct<kind: string, start: int, length: int>>"
    )
    def pseudonymize(texts: pa.Array, retries: pa.Array) -> pa.Array:
        # Return null for unchanged text to avoid serializing it back to the JVM.
        results = [(None, [])] * len(texts)
        for row_index, text, mentions in find_mentions(texts):
            attempts = {
                (retry["kind"], retry["value"]): retry["attempt"]
                for retry in retries[row_index].as_py() or ()
            }
            results[row_index] = _replace_mentions(key, text, mentions, attempts)
        return pa.array(results, _REWRITE_RESULT_TYPE)

    document_col = unique_column_name(docs, "document")
    retries_col = unique_column_name(docs, "retries")
    document_retries = _retries_by_document(docs, key).toDF(document_col, retries_col)
    joined = docs.join(
        document_retries, F.xxhash64("doc_id", "text") == F.col(document_col), "left"
    )
    pseudonymized = with_struct_fields(
        joined,
        pseudonymize.asNondeterministic()(F.make_valid_utf8("text"), retries_col),
    )
    return pseudonymized.withColumn(
        "clean_text", F.coalesce("clean_text", "text")
    ).drop(document_col, retries_col)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Map distinct ``(kind, value)`` rows to collision-free ``(kind, value, surrogate, attempt)`` rows.

    Each attempt generates a new candidate for every unassigned entity. A candidate is rejected if it
    equals a real value, an already assigned surrogate, or the candidate of an entity that sorts earlier.
    """

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([surrogate(key, *row) for row in rows], pa.string())

    reserved = entities.select(F.col("value").alias("surrogate"))
    unassigned = entities
    assigned = []
    is_first = (
        F.row_number().over(
            Window.partitionBy("surrogate").orderBy(F.asc_nulls_first("kind"), "value")
        )
        == 1
    )
    for attempt in count():
        candidates = unassigned.select(
            "kind",
            "value",
            generate_candidates("kind", "value", F.lit(attempt)).alias("surrogate"),
        )
        ranked = candidates.unionByName(reserved, allowMissingColumns=True).withColumn(
            "wins", is_first
        )
        checked_candidates = materialize(ranked.filter(F.col("kind").isNotNull()))
        assigned.append(
            checked_candidates.filter("wins")
            .drop("wins")
            .withColumn("attempt", F.lit(attempt))
        )
        reserved = reserved.union(assigned[-1].select("surrogate"))
        unassigned = checked_candidates.filter(~F.col("wins"))
        if unassigned.isEmpty():
            return reduce(DataFrame.union, assigned)


def _retries_by_document(docs: DataFrame, key: bytes) -> DataFrame:
    """Materialize the entities whose first surrogate collided, as one array per affected document."""

    @F.arrow_udf("array<struct<kind: string, value: string>>")
    def extract_distinct_entities(texts: pa.Array) -> pa.Array:
        entities = [[]] * len(texts)
        for row_index, _, mentions in find_mentions(texts):
            entities[row_index] = sorted(
                {(mention.kind, mention.value) for mention in mentions}
            )
        return pa.array(entities, pa.list_(_ENTITY_TYPE))

    output_dir = scratch_folder(docs.sparkSession, "retries")
    with scratch_scope(docs.sparkSession):
        entity_arrays = docs.select(
            F.xxhash64("doc_id", "text"),
            extract_distinct_entities(F.make_valid_utf8("text")),
        )
        doc_entities = materialize(
            entity_arrays.toDF("document", "entities").select(
                "document", F.inline("entities")
            )
        )
        entity_counts = materialize(doc_entities.groupBy("kind", "value").count())
        retried_entities = assign_surrogates(entity_counts, key).filter("attempt > 0")
        # Salt the join: an entity mentioned in many documents would cause skew even if it never collided.
        salting = Salting.find(entity_counts, ["kind", "value"], weight="count")
        affected_docs = salting.spread(doc_entities).join(
            salting.replicate(retried_entities), salting.join_columns
        )
        retries = F.collect_set(F.struct("kind", "value", "attempt")).alias("retries")
        return materialize(affected_docs.groupBy("document").agg(retries), output_dir)


def _replace_mentions(
    key: bytes, text: str, mentions: list[Mention], attempts: dict
) -> tuple[str, list[tuple]]:
    parts = []
    replacements = []
    read_offset = 0
    write_offset = 0
    for start, end, kind, value in map(astuple, mentions):
        replacement = match_mention_format(
            text[start:end],
            kind,
            surrogate(key, kind, value, attempts.get((kind, value), 0)),
        )
        parts += [text[read_offset:start], replacement]
        replacements.append(
            (kind, write_offset + start - read_offset, len(replacement))
        )
        read_offset, write_offset = end, write_offset + start - read_offset + len(
            replacement
        )
    return "".join([*parts, text[read_offset:]]), replacements
