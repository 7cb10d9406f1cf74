"""Store token ids as Parquet list columns, laid out for selective reads.

A store holds a single token stream, sorted by ascending `doc_id`, in two directories:

- `tokens`: one file per shard, with `(doc_id, shard, shard_start, shard_end, ids)` per document;
- `shards`: `(shard, first_token, end_token)`, the global token offsets of each shard.

Document offsets are relative to their shard, so every shard is encoded and written independently
in a single pass. `shards` is written last, and a store without it is incomplete.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from kudoscope.llm.columns import string_or_empty
from kudoscope.llm.tasks import map_batches
from kudoscope.llm.vocabularies import SharedVocabulary
from kudoscope.llm.word_encoding import ID_TYPE, WordEncoder
from kudoscope.sources import files

_TOKENS_SCHEMA = (
    "doc_id BIGINT, shard INT, shard_start BIGINT, shard_end BIGINT, ids ARRAY<INT>"
)
_SHARDS_SCHEMA = "shard INT, first_token BIGINT, end_token BIGINT"
_WORDS_PER_CALL = 64


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout settings. Every column gets a column index and an offset index.

    Attributes:
        encoding: `dictionary` suits ids from a vocabulary; `delta` bit-packs their differences.
        row_group_bytes: Target row group size, which bounds a reader's memory usage.
        page_rows: Maximum documents per page, the smallest unit that filters can skip.
        compression: Page compression codec.
        shards: Number of files to write. By default, Spark chooses it adaptively.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_rows: int = 128
    compression: str = "zstd"
    shards: int | None = None

    def writer_options(self) -> dict[str, str]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be dictionary or delta, not {self.encoding!r}"
            )
        use_dictionary = "true" if self.encoding == "dictionary" else "false"
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": use_dictionary,
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


def load_encoder(
    content: bytes, special_as_text: bool
) -> Callable[[pa.Array], pa.ListArray]:
    """Load the tokenizer in `content` as a function that encodes texts without truncation."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = special_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> Iterator[list[int]]:
        # Single-item batches run on this thread, leaving the other cores to other Spark tasks.
        for text in texts:
            yield tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if not _splits_before_spaces(tokenizer):
        return lambda texts: pa.array(encode(texts.to_pylist()), pa.list_(pa.int32()))

    # A byte-level token has one character per byte, so its string length is its byte length.
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: list[str]) -> Iterator[tuple[str, bytes]]:
        joinable = [word for word in words if word[0] == " " and not word[-1].isspace()]
        isolated = [word for word in words if word[0] != " " or word[-1].isspace()]
        yield from zip(
            isolated, (np.array(ids, ID_TYPE).tobytes() for ids in encode(isolated))
        )
        # The tokenizer re-splits these words, so concatenate them to avoid one call per word.
        starts = range(0, len(joinable), _WORDS_PER_CALL)
        chunks = [
            "".join(joinable[start : start + _WORDS_PER_CALL]) for start in starts
        ]
        ids = np.fromiter(chain.from_iterable(encode(chunks)), ID_TYPE)
        word_ends = (
            pc.binary_length(pa.array(joinable, pa.string())).to_numpy().cumsum()
        )
        ends = (
            np.searchsorted(token_lengths[ids].cumsum(), word_ends, "right")
            * ID_TYPE.itemsize
        )
        packed = ids.tobytes()
        yield from zip(
            joinable,
            (packed[start:end] for start, end in pairwise([0, *ends.tolist()])),
        )

    return WordEncoder(encode_words)


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer covers every byte and always splits at a space after a word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(
            token.content.isascii()
            and not (" " in token.content or token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


@dataclass(frozen=True)
class TokenStore:
    """A token store at a path that must be accessible to all executors."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        end_id: int,
        layout: TokenLayout = TokenLayout(),
        special_as_text: bool = False,
    ) -> None:
        """Tokenize each full text, append `end_id`, and write the store, which must not exist.

        Texts are shuffled once to range-partition them by id; tokens are never shuffled. With
        `special_as_text`, special token strings in a text are encoded as ordinary text.

        A null or empty text yields only `end_id`. A very long text stays in one row, even if its
        row group then exceeds the configured size. Null ids sort last. Rows with duplicate ids are
        all written, ordered by text hash. Other columns are ignored, and empty input produces an
        empty store.
        """
        options = layout.writer_options()
        encoder = SharedVocabulary.read(
            self.spark, tokenizer_file, load_encoder, special_as_text
        )

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            tokens_written = 0
            for batch in batches:
                ids = encoder.get()(batch["text"])
                offsets = ids.offsets.to_numpy()
                bounds = offsets + np.arange(len(offsets))
                ids = pa.ListArray.from_arrays(
                    bounds, np.insert(ids.values, offsets[1:], end_id)
                )
                shard_offsets = tokens_written + bounds
                yield [
                    batch["doc_id"],
                    batch["shard"],
                    shard_offsets[:-1],
                    shard_offsets[1:],
                    ids,
                ]
                tokens_written = shard_offsets[-1]

        texts = documents.select(
            F.col("doc_id").cast("long"),
            string_or_empty("text").alias("text"),
            # Salt with the input partition id to spread heavily duplicated rows across shards.
            F.spark_partition_id().alias("origin"),
        )
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.col("origin")]
        shards = (
            texts.repartitionByRange(*filter(None, [layout.shards]), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", F.spark_partition_id().alias("shard"), "text")
        )
        tokens = map_batches(shards, _TOKENS_SCHEMA, encode_shard)
        tokens.write.options(**options).parquet(f"{self.path}/tokens")

        sizes = self._tokens().groupBy("shard").agg(F.max("shard_end").alias("size"))
        # An unpartitioned window is safe here because there is only one row per file.
        end = F.sum("size").over(Window.orderBy("shard"))
        shard_index = sizes.withColumns(
            {"first_token": end - F.col("size"), "end_token": end}
        )
        shard_index.drop("size").write.parquet(f"{self.path}/shards")

    def read(self) -> DataFrame:
        """Return `(doc_id, start, n_tokens, ids)`, where `start` is the global token offset.

        Filters on `doc_id` skip row groups and pages. Tokens are read only if `ids` is selected.
        """
        return self._placed(self._tokens())

    def read_span(self, start: int, stop: int) -> DataFrame:
        """Like `read`, but limited to tokens in `[start, stop)`. Reads only the matching pages."""
        shards = self._shards().filter(
            (F.col("end_token") > start) & (F.col("first_token") < stop)
        )
        shard_entry = F.struct("shard", "first_token")
        first, last = shards.agg(F.min(shard_entry), F.max(shard_entry)).first()
        if first is None or start >= stop:
            return self.read().limit(0)
        shard = F.col("shard")
        tokens = self._tokens().filter(
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (F.col("shard_end") > start - first.first_token))
            & ((shard < last.shard) | (F.col("shard_start") < stop - last.first_token))
        )
        begin = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - begin
        ids = F.slice(
            "ids", (begin - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return self._placed(tokens).withColumns(
            {"start": begin, "n_tokens": length, "ids": ids}
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(
            files.escape_glob(f"{self.path}/tokens")
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(
            files.escape_glob(f"{self.path}/shards")
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        # No hint needed: Spark sizes the shard index from its file and broadcasts it if it fits.
        return tokens.join(self._shards(), "shard").select(
            "doc_id",
            (F.col("first_token") + F.col("shard_start")).alias("start"),
            (F.col("shard_end") - F.col("shard_start")).alias("n_tokens"),
            "ids",
        )
