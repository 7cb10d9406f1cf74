"""Tests for resuming a multi-stage pipeline after a failure."""

import pytest
from pyspark.errors import PySparkException

from kudoscope.llm.stages import write_stages
from kudoscope.scratch import materialize
from tests.llm.corpus import collect_sorted_rows


def test_rerun_resumes_from_failed_stage_and_rejects_different_input(spark, tmp_path):
    docs = materialize(spark.range(10, numPartitions=2).toDF("doc_id"))
    calls = []

    def run_stages(input_df, **conditions):
        def make_filter_stage(name):
            return lambda _, df, __: calls.append(name) or df.filter(conditions[name])

        return write_stages(
            [(name, make_filter_stage(name)) for name in conditions],
            input_df,
            "",
            tmp_path,
        )

    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            docs,
            even="doc_id % 2 = 0",
            late="assert_true(doc_id < 8, 'stopped') IS NULL",
        )
    all_conditions = {"even": "doc_id % 2 = 0", "late": "doc_id > 4", "none": "false"}
    output_dirs = run_stages(docs, **all_conditions)

    assert run_stages(docs, **all_conditions) == output_dirs
    assert calls == ["even", "late", "late", "none"]
    assert collect_sorted_rows(spark.read.parquet(output_dirs["late"])) == [(6,), (8,)]
    assert collect_sorted_rows(spark.read.parquet(output_dirs["none"])) == []
    with pytest.raises(FileExistsError):
        run_stages(materialize(docs), **all_conditions)
