"""Tests for filtering documents by verdict."""

import pytest
from pyspark.sql import functions as F

from kudoscope.llm.verdicts import kept_documents, kept_documents_once, row_key
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    create_edge_case_documents,
    collect_sorted_rows,
    table,
)
from tests.support import configured


def make_verdicts(documents, keep_condition):
    return documents.select(row_key(), F.expr(keep_condition).alias("kept"))


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize(
    ("apply", "gather"), [(kept_documents, list), (kept_documents_once, set)]
)
def test_keeps_same_rows_with_and_without_broadcast_join(
    spark, apply, gather, threshold
):
    documents = create_edge_case_documents(spark, EDGE_CASE_DOCUMENTS[8])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        filtered_df = apply(documents, make_verdicts(documents, "source = 'a'"))
        actual = collect_sorted_rows(filtered_df, *documents.columns[:4])

    assert filtered_df.dtypes == documents.dtypes
    assert actual == sort_rows(
        gather(row for row in EDGE_CASE_DOCUMENTS if row[3] == "a")
    )


def test_deduplication_keeps_smallest_row_by_non_key_columns(spark):
    documents = table(
        spark, DOCUMENT_SCHEMA, [(1, "same", "fr", "b"), (1, "same", "de", "c")]
    )
    deduplicated_df = kept_documents_once(
        documents, make_verdicts(documents, "lang = 'fr'")
    )

    assert collect_sorted_rows(deduplicated_df) == [(1, "same", "de", "c")]
