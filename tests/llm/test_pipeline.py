"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lexitally.llm.tables import SCHEMAS, load_documents
from lexitally.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.llm.test_quality import generate_low_quality_text
from tests.support.datasets import make_df, write_parquet

CLEAN, JUNK = range(150), range(150, 200)
NEAR_COPY = 200
LEAK = 201
ODD = range(300, 300 + len(EDGE_CASE_TEXTS))


def write_corpus(
    spark,
    output_dir,
    documents: list[tuple],
    labels: list[tuple],
    benchmark: list[tuple],
) -> str:
    write_parquet(
        output_dir / "documents.parquet",
        "documents",
        [(*row, None, "made-up", None) for row in documents],
    )
    for name, rows in (("labels", labels), ("benchmark", benchmark)):
        make_df(spark, SCHEMAS[name], rows).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    rng = random.Random(0)
    bodies = {doc_id: generate_prose(rng, rng.randint(60, 300)) for doc_id in CLEAN}
    question = generate_prose(rng, 15)
    bodies[7] = generate_prose(rng, 900)
    documents = [
        (doc_id, f"{body}\nPage {doc_id} of the archive")
        for doc_id, body in bodies.items()
    ]
    documents += [(doc_id, generate_low_quality_text(rng)) for doc_id in JUNK]
    documents += [
        (NEAR_COPY, f"{bodies[7]} more"),
        (LEAK, f"{generate_prose(rng, 100)} {question}"),
        *zip(ODD, EDGE_CASE_TEXTS),
    ]
    documents += [documents[3], (None, generate_prose(rng, 100))]
    labels = [(doc_id, int(doc_id in CLEAN), None) for doc_id in (*CLEAN, *JUNK)]
    return (
        write_corpus(
            spark,
            tmp_path_factory.mktemp("corpus"),
            documents,
            labels,
            [(1, question), (2, None)],
        ),
        bodies,
    )


def test_each_stage_drops_expected_rows_and_preserves_clean_text(
    spark, corpus, vocabulary
):
    data_dir, bodies = corpus
    docs_df = with_conflicting_columns(load_documents(spark, data_dir))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_dropped_ids in zip(
        filters, [set(JUNK), set(), {NEAR_COPY}, {LEAK}], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        ids_before, ids_after = (
            {row.doc_id for row in df.select("doc_id").collect()}
            for df in (docs_df, filtered_df)
        )
        assert ids_before - ids_after - set(ODD) == expected_dropped_ids
        docs_df = filtered_df
    assert docs_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()

    chunks = pack(spark, docs_df, data_dir).orderBy("piece").collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    assert {row.doc_id for row in chunks} - set(ODD) == {*CLEAN, None}
    for doc_id, body in bodies.items():
        token_ids = np.frombuffer(
            b"".join(row.ids for row in chunks if row.doc_id == doc_id), "<u4"
        ).tolist()
        assert tokenizer.decode(token_ids[:-1]) == (
            body if doc_id else f"{body}\nPage 0 of the archive"
        )


def test_empty_corpus_produces_no_chunks(spark, tmp_path, vocabulary):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
