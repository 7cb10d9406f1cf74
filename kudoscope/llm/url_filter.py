"""Allow or block URLs by the longest matching rule, falling back to a trained model."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope.llm.url_model import UrlModel
from kudoscope.llm.urls import extract_host, extract_path


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, with `path` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"verdict must be allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule name shown in the output, such as `example.com/de/`."""
        return self.host + self.path

    def fits(self) -> Column:
        """Return a predicate that matches this rule against the `host` and `path` columns."""
        host_matches = (F.col("host") == self.host) | F.col("host").endswith(
            f".{self.host}"
        )
        return host_matches & F.col("path").startswith(self.path)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `(page_id, host, path, rule, verdict, block_probability)` per row, without a shuffle.

    `rules` are manual overrides. The longest matching rule wins; ties go to the longer host, then
    to a block rule. If no rule matches, `rule` is null and the URL is blocked when its probability
    exceeds `threshold`.

    A URL that is null, empty or lacks `://` is scored with an empty host and path. Long URLs are
    not truncated. Ids are passed through and may be null. Duplicate rows each get the same
    verdict. Other columns are ignored, and empty input produces empty output.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict)
    )

    def get_longest_match(field: str) -> Column:
        matches = (
            F.when(rule.fits(), getattr(rule, field)) for rule in reversed(sorted_rules)
        )
        return F.coalesce(*matches, F.lit(None).cast("string"))

    url_parts = pages.select("page_id", extract_host("url"), extract_path("url"))
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return url_parts.withColumn("block_probability", model.block_probability()).select(
        *url_parts.columns,
        get_longest_match("name").alias("rule"),
        F.coalesce(get_longest_match("verdict"), model_verdict).alias("verdict"),
        "block_probability",
    )
