"""Tokenize batches of texts, encoding each distinct word only once."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The dtype used to pack sequences of token ids into bytes.
ID_TYPE = np.dtype("<i4")

# Cache limits (entry count, word length) that cap a Python worker's memory at about 100 MB.
_REMEMBERED_WORDS = 690_000
_LONGEST_REMEMBERED = 24


def split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space that follows non-whitespace, keeping all characters."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    is_split = np.append(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] == ord(" "), True
    )

    def split_words() -> tuple[np.ndarray, pa.Array]:
        is_split[bounds - bounds[0]] = True
        splits = np.flatnonzero(is_split) + bounds[0]
        return splits, pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), data
        )

    splits, words = split_words()
    ends_with_whitespace = pc.utf8_is_space(pc.utf8_slice_codeunits(words, -1))
    is_split[
        splits[1:][ends_with_whitespace.to_numpy(zero_copy_only=False)] - bounds[0]
    ] = False
    splits, words = split_words()
    return pa.ListArray.from_arrays(np.searchsorted(splits, bounds), words)


class WordEncoder:
    """A caching encoder for tokenizers whose tokens never span a `split_before_spaces` boundary.

    `encode_words` takes distinct words and yields `(word, packed ids)` for each, in any order. Each
    worker caches the first words it sees, which include the frequent ones.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[tuple[str, bytes]]]
    ) -> None:
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_before_spaces(texts)
        encoded = words.values.dictionary_encode()
        ids = self._ids_of(encoded.dictionary.to_numpy(zero_copy_only=False)).take(
            encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _ids_of(self, words: np.ndarray) -> pa.ListArray:
        packed = list(map(self._known.get, words))
        cache_misses = {
            words[index]: index for index, ids in enumerate(packed) if ids is None
        }
        for word, ids in self._encode_words(list(cache_misses)):
            packed[cache_misses[word]] = ids
            if (
                len(word) <= _LONGEST_REMEMBERED
                and len(self._known) < _REMEMBERED_WORDS
            ):
                self._known[word] = ids
        ends = np.fromiter(map(len, packed), np.int64).cumsum() // ID_TYPE.itemsize
        values = np.frombuffer(b"".join(packed), ID_TYPE)
        return pa.ListArray.from_arrays(np.append(0, ends), values)
