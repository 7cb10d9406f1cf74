"""Pipeline that converts raw documents into training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves all columns of `docs`,
including arbitrary extra columns. Texts are never truncated. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kudoscope import build_session
from kudoscope.llm.quality_rules import evaluate_quality
from kudoscope.llm.queries import (
    copies_ignoring_white_space,
    fit_language_mixture,
    read_table,
    encode_and_verify_pieces,
)
from kudoscope.llm.simhash import near_copies
from kudoscope.llm.stages import write_stages
from kudoscope.llm.verdicts import kept_documents, kept_documents_once
from kudoscope.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Null ids, languages and sources are allowed. Duplicate rows are all kept or all dropped.
    """
    return kept_documents(docs, evaluate_quality(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and treating null as empty.

    Keeps the longest text, breaking ties by smallest id (nulls last). Identical rows are kept once.
    """
    return kept_documents_once(docs, copies_ignoring_white_space(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash component. Texts that are null or have no words share a component.

    Keeps the smallest id (nulls last). Identical rows are kept once.
    """
    return kept_documents_once(docs, near_copies(docs, shingle_words=3, max_distance=2))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to match the target language weights, preserving total size.

    Languages are predicted from the text, so any other column may be null. A null or empty text
    adds no tokens and uses the prior language probabilities. Duplicate rows are each sampled the
    same number of times.
    """
    return fit_language_mixture(docs, sf_dir).sample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, including upsampled copies, into `(doc_id, ids, round_trip, n_tokens)`.

    A null or empty text produces no tokens. Null ids are preserved.
    """
    return encode_and_verify_pieces(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), supersedes=docs)
    return final_stage(spark, docs, sf_dir)


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, str]:
    """Like `run`, but save each stage's output under `output_dir` and resume from saved stages."""
    return write_stages(
        STAGES, read_table(spark, sf_dir, "documents"), sf_dir, output_dir
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where the results go; name it again to resume a run"
    )
    arguments = parser.parse_args()
    for name, folder in build(
        build_session(), arguments.tables, arguments.output
    ).items():
        print(name, folder)
