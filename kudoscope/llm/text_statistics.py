"""Document-level text statistics used by the quality rules and the quality classifier."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope.llm.columns import WHITE_SPACE, string_or_empty
from kudoscope.llm.tasks import map_column

_WINDOW_WORDS = 5
# Character classes to count, keyed by output column.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{N}",
    "n_punctuation": rf"[^\p{{L}}\p{{M}}\p{{N}}{WHITE_SPACE}]",
}
_WORD_COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct pair from two arrays of 32-bit integers."""
    return np.unique(first.astype(np.int64) << 32 | second, return_inverse=True)[
        1
    ].astype(np.int32)


class _EncodedSegments:
    """The non-blank words or lines in a batch of texts, encoded as integers.

    Two segments share a code if they are equal and belong to the same text. Each method returns
    one count per text.
    """

    def __init__(self, segment_lists: pa.ListArray) -> None:
        segments = segment_lists.flatten().dictionary_encode()
        is_non_blank = pc.match_substring_regex(
            segments.dictionary, f"[^{WHITE_SPACE}]"
        )
        mask = is_non_blank.take(segments.indices)
        dictionary_indices = segments.indices.filter(mask).to_numpy()
        self._text_count = len(segment_lists)
        self._owners = (
            pc.list_parent_indices(segment_lists)
            .filter(mask)
            .to_numpy()
            .astype(np.int32)
        )
        self._lengths = pc.utf8_length(segments.dictionary).to_numpy()[
            dictionary_indices
        ]
        self._numbers = _factorize_pairs(self._owners, dictionary_indices)

    def count(self) -> np.ndarray:
        return self._per_text(self._owners)

    def code_points(self) -> np.ndarray:
        return self._per_text(self._owners, self._lengths)

    def distinct(self) -> np.ndarray:
        text_indices = np.empty(self._numbers.max(initial=-1) + 1, np.int32)
        text_indices[self._numbers] = self._owners
        return self._per_text(text_indices)

    def in_repeats(self, ngram_size: int) -> np.ndarray:
        """Count the segments covered by any n-gram of `ngram_size` that occurs more than once.

        Each n-gram is encoded as the pair of shorter n-grams that cover it. N-grams that cross
        text boundaries are always unique, so they do not affect the counts.
        """
        ngrams, length = self._numbers, 1
        while step := min(length, ngram_size - length):
            ngrams = _factorize_pairs(ngrams[:-step], ngrams[step:])
            length = length + step
        is_repeated = (np.bincount(ngrams) > 1)[ngrams]
        is_covered = np.zeros(len(self._numbers), bool)
        for offset in range(ngram_size):
            is_covered[offset : offset + len(is_repeated)] |= is_repeated
        return self._per_text(self._owners[is_covered])

    def _per_text(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, self._text_count).astype(np.int64)


def _compute_counts(texts: pa.Array) -> list[Sequence]:
    words = _EncodedSegments(pc.ascii_split_whitespace(texts))
    lines = _EncodedSegments(pc.split_pattern(texts, "\n"))
    return [
        words.count(),
        words.code_points(),
        words.distinct(),
        words.in_repeats(_WINDOW_WORDS),
        lines.count(),
        lines.count() - lines.distinct(),
        *(
            pc.count_substring_regex(texts, pattern)
            for pattern in _CHARACTER_CLASSES.values()
        ),
    ]


def text_statistics(df: DataFrame) -> DataFrame:
    """Replace the `text` column with count columns, which are all zero for null or empty text.

    - `n_words`, `n_distinct_words` and `word_chars` (total code points in words).
    - `n_repeat_words`: words covered by any 5-gram that occurs more than once in the text.
    - `n_lines` (non-blank lines) and `n_dup_lines` (those that duplicate an earlier line).
    - `n_symbols` (any of `#*$%&|<>`), `n_capitals`, `n_digits` and `n_punctuation`.
    """
    schema = ", ".join(
        f"{name} BIGINT" for name in (*_WORD_COUNTS, *_CHARACTER_CLASSES)
    )
    return map_column(
        df.withColumn("text", string_or_empty("text")), "text", schema, _compute_counts
    )


def sqrt_ratio(numerator: str, denominator: str) -> Column:
    """Return the square root of a ratio (a variance-stabilising transform), or 0 for 0 / 0."""
    return F.sqrt(F.col(numerator) / F.greatest(denominator, F.lit(1)))


def log_word_length() -> Column:
    """Return the log of the mean word length, or 0 if there are no words."""
    return F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1)))
