"""Small test corpora. All texts, names and addresses are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ein ich ung ge zu keit ver pf tz".split(),
    "fr": "eau ou qui oi ment eux le vi ç è".split(),
    "es": "os ción ado ez ña ll ue ja í rr".split(),
}
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """row_key seniority document hash content count kept bits mask component group
    point origin words posteriors rate copies draw ids shard score statistics host path version
    lines shared rule verdict position other_columns n_words n_tokens _route col""".split()


def generate_text(seed: object, num_words: int = 200, lang: str = "en") -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng, sentences = random.Random(str(seed)), []
    while num_words > 0:
        length = min(num_words, rng.randint(6, 18))
        words = (
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
            for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\n\x0b\x0c\r ", "en", None),
    (4, "one", None, "a"),
    (5, "Two Words", "en", "a"),
    (6, "two  words\n", "en", "a"),
    (None, generate_text("no id"), "en", "a"),
    (None, generate_text("shared"), "en", "a"),
    (7, generate_text("shared"), "en", "b"),
    (8, generate_text("repeated"), "en", "a"),
    (8, generate_text("repeated"), "en", "a"),
    (8, generate_text("same id"), "en", "a"),
    (9, generate_text("long", 60_000), "en", "a"),
    (10, "x" * 30_000, "en", "a"),
    (
        -(2**63),
        "É İ ß ﬁ a\u00a0b\u2003 c\x1c\x85 \x00 \U0001f600 <s> <|endoftext|>",
        "",
        "",
    ),
    (2**63 - 1, "a b c d e\na b c d e\n\n\na b c d e \r\n# * $ % & | < >", "en", "a"),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. Omitted trailing values become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    extra_columns = [
        F.lit(name).alias(name) for name in [*COLLIDING_COLUMN_NAMES, "dotted.name"]
    ]
    return df.select("*", *extra_columns)


def create_edge_case_documents(spark: SparkSession, *extra_rows: tuple) -> DataFrame:
    return with_colliding_columns(
        table(spark, DOCUMENT_SCHEMA, [*EDGE_CASE_DOCUMENTS, *extra_rows])
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by their values."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
