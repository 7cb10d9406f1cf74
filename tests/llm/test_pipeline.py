"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from kudoscope.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_edge_case_documents,
    generate_text,
    table,
)
from tests.support import collect_multiset

LANGUAGES = ["en"] * 6 + ["de", "de", "fr", "es"]
CLEAN_DOCUMENTS = [
    (100 + n, generate_text(n, 150, lang), lang, "a")
    for n, lang in enumerate(LANGUAGES * 8)
]
JUNK, EXACT_COPY, NEAR_COPY = PLANTED = [
    (201, generate_text("junk").replace(" ", "$$$ "), "en", "a"),
    (202, CLEAN_DOCUMENTS[0][1].replace(" ", "", 1), "en", "a"),
    (203, generate_text("long", 60_000) + " More.", "en", "b"),
]


def write_documents(spark, path, documents):
    documents.write.parquet(f"{path}/documents.parquet")
    labels = table(
        spark,
        "doc_id BIGINT, quality INT",
        [(row[0], 1) for row in CLEAN_DOCUMENTS[:40]],
    )
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    docs = create_edge_case_documents(spark, *CLEAN_DOCUMENTS, *PLANTED)
    data_dir = write_documents(spark, tmp_path_factory.mktemp("corpus"), docs)
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_each_filter_drops_only_expected_rows(outputs):
    ids_by_stage = [collect_multiset(docs, "doc_id") for docs in outputs]
    dropped_ids = [
        [doc_id for (doc_id,) in (before - after).elements()]
        for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ]

    assert set(dropped_ids[0]) == {1, 2, 3, 4, 5, 6, 10, -(2**63), 2**63 - 1, JUNK[0]}
    assert sorted(dropped_ids[1], key=str) == [EXACT_COPY[0], 8, None]
    assert dropped_ids[2] == [NEAR_COPY[0]]
    assert all(docs.dtypes == outputs[0].dtypes for docs in outputs[:-1])


def test_mixing_resamples_rows_and_all_are_encoded(outputs):
    before, mixed, encoded = (collect_multiset(docs, "doc_id") for docs in outputs[3:])

    assert mixed.keys() < before.keys() and max(mixed.values()) > 2
    assert encoded == mixed
    assert set(collect_multiset(outputs[-1], "round_trip")) == {(True,)}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_documents(spark, tmp_path, table(spark, DOCUMENT_SCHEMA, []))
    )

    assert (
        result.columns == ["doc_id", "ids", "round_trip", "n_tokens"]
        and result.isEmpty()
    )
