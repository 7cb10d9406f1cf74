"""Queries that run each operator with its production settings on a folder of Parquet tables."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kudoscope.llm.domains import fit_domain_classifier
from kudoscope.llm.exact_dedup import exact_copies, without_white_space
from kudoscope.llm.mixing import Mixture, fit_mixture
from kudoscope.llm.page_differencing import extract_main_text
from kudoscope.llm.quality_classifier import score_quality
from kudoscope.llm.quality_rules import evaluate_quality
from kudoscope.llm.sentence_pieces import encode_pieces
from kudoscope.llm.simhash import near_copies
from kudoscope.llm.tasks import map_column
from kudoscope.llm.token_store import TokenStore
from kudoscope.llm.url_filter import UrlRule, classify_urls
from kudoscope.llm.url_model import fit_url_model
from kudoscope.llm.vocabularies import vocabulary_path
from kudoscope.scratch import create_scratch_folder
from kudoscope.sources import files

# Target fraction of tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
# Rules that override the trained URL filter.
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
BYTE_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(files.escape_glob(f"{folder}/{name}.parquet"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "shared_lines")


def classify_page_urls(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page using `URL_RULES` and a model trained on `(url, blocked)` rows."""
    return classify_urls(pages, fit_url_model(labelled_urls), URL_RULES)


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base statistics and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
        "peers",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the ids to evaluate accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    scores = score_quality(
        read_table(spark, folder, "documents"),
        labels.select("doc_id", F.col("quality").alias("label")),
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def copies_ignoring_white_space(documents: DataFrame) -> DataFrame:
    """Flag texts that are identical ignoring whitespace, keeping the longest in each group."""
    return exact_copies(documents, without_white_space, prefer_longest=True)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document is kept."""
    return copies_ignoring_white_space(read_table(spark, folder, "documents")).drop(
        "row_key"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and component (Hamming distance <= 2)."""
    return near_copies(read_table(spark, folder, "documents")).drop("row_key")


def fit_language_mixture(
    documents: DataFrame, folder: str, max_examples: int = 10_000
) -> Mixture:
    """Fit a mixture of `documents` that targets `LANGUAGE_WEIGHTS`.

    The classifier is trained to predict `lang` on up to `max_examples` of the folder's labelled
    documents, sampled by hash. The same limit bounds the ids broadcast to look them up.
    """
    spark = documents.sparkSession
    labelled_ids = read_table(spark, folder, "labels").select("doc_id").dropna()
    sampled_ids = labelled_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = (
        read_table(spark, folder, "documents")
        .select("doc_id", "text", F.col("lang").alias("domain"))
        .join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    )
    classifier = fit_domain_classifier(examples, list(LANGUAGE_WEIGHTS))
    return fit_mixture(documents, classifier, LANGUAGE_WEIGHTS)


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's language memberships, sampling rate and number of sampled copies."""
    return fit_language_mixture(read_table(spark, folder, "documents"), folder).rates()


def encode_and_verify_pieces(documents: DataFrame) -> DataFrame:
    """Return each row's SentencePiece ids, token count and round-trip check result."""
    encoded = encode_pieces(documents, vocabulary_path(PIECE_MODEL), verify=True)
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Run `encode_and_verify_pieces` on all documents."""
    return encode_and_verify_pieces(read_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a scratch token store and read back their locations and checksums."""
    store = TokenStore(spark, create_scratch_folder(spark))
    store.write(
        read_table(spark, folder, "documents"), vocabulary_path(BYTE_TOKENIZER), END_ID
    )
    return map_column(store.read(), "ids", "ids_crc32 BIGINT", _checksums)


def _checksums(ids: pa.ListArray) -> list[list[int]]:
    return [[zlib.crc32(row.values.to_numpy().astype("<u4")) for row in ids]]
