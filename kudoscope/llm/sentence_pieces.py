"""SentencePiece encoding and decoding, using a prefix-sharing Viterbi search to encode.

The distinct words in a batch are sorted, which is equivalent to a depth-first traversal of their
trie. The search keeps the forward scores along the current path, so only the characters after a
word's common prefix with the previous word need processing.

In a unigram model, a path's score is the sum of its piece scores. In a BPE model, the scores are
merge ranks, and maximising their sum does not reproduce the merges. Instead, a piece may follow
another only if applying the merges to their characters yields those same two pieces. Exactly one
path passes this check at every step, and it is the BPE segmentation (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023).
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kudoscope.llm.columns import string_or_empty
from kudoscope.llm.tasks import map_column
from kudoscope.llm.vocabularies import SharedVocabulary
from kudoscope.llm.word_encoding import ID_TYPE, WordEncoder

# SentencePiece's space marker. This module uses a plain space in words and pieces instead.
_SPACE_MARKER = "\u2581"
# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_CACHE_ENTRIES = 1 << 18


def encode_pieces(
    documents: DataFrame, model_file: str, verify: bool = False
) -> DataFrame:
    """Encode each row's text and return `(doc_id, ids)`, without a shuffle.

    The token ids match SentencePiece's, except that a unigram model may break ties differently,
    and a model without byte fallback emits one unknown id per unknown character.

    With `verify`, the ids are also decoded, and `round_trip` indicates whether the result matches
    the text. It matches unless the model normalises the text, a character is out of vocabulary
    with no byte fallback, or the text contains the space marker U+2581.

    Null or empty texts produce no ids, and long texts and words are not truncated. Ties between
    paths are broken in favour of the longer last piece. Document ids are passed through, so they
    may be null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    model = SharedVocabulary.read(documents.sparkSession, model_file, PieceModel)

    def encode_batch(texts: pa.Array) -> list[Sequence]:
        ids = model.get().encode(texts)
        return [ids, pc.equal(model.get().decode(ids), texts)] if verify else [ids]

    schema = "ids ARRAY<INT>, round_trip BOOLEAN" if verify else "ids ARRAY<INT>"
    texts_df = documents.select("doc_id", string_or_empty("text").alias("text"))
    return map_column(texts_df, "text", schema, encode_batch)


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode `(doc_id, ids)` rows to `(doc_id, text)`, without a shuffle.

    A null list decodes to an empty string, and control ids are skipped. Null or out-of-vocabulary
    ids are treated as unknown. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = SharedVocabulary.read(encoded_df.sparkSession, model_file, PieceModel)
    ids_df = encoded_df.select("doc_id", F.coalesce("ids", F.array()).alias("ids"))
    return map_column(
        ids_df, "ids", "text STRING", lambda ids: [model.get().decode(ids)]
    )


class PieceModel:
    """A unigram or BPE model with no user-defined symbols and no pieces that span multiple words.

    The sentencepiece library is used only to load the model and normalise text.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        self._scores: dict[str, float] = {}
        self._ids: dict[str, bytes] = {}
        self._byte_ids: dict[int, bytes] = {}
        piece_bytes = []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            packed_id = np.array(piece_id, ID_TYPE).tobytes()
            if model.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[piece_bytes[-1][0]] = packed_id
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                piece_bytes.append(model.decode([piece_id]).encode())
            else:
                piece_bytes.append(piece.encode())
                self._scores[piece], self._ids[piece] = (
                    model.get_score(piece_id),
                    packed_id,
                )
        if any(" " in piece.lstrip(" ") for piece in self._scores):
            raise ValueError("the model has pieces that reach across words")
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._beginnings = {
            piece[:end] for piece in self._scores for end in range(len(piece) + 1)
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._adds_space = model.normalize("a").startswith(_SPACE_MARKER)
        self._is_unigram = _is_unigram(model)
        self._advance = lru_cache(_CACHE_ENTRIES)(self._pieces_ending)
        self._may_follow = lru_cache(_CACHE_ENTRIES)(self._survive_merges)
        self._encode_words = WordEncoder(self.segment)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalised = [
            self._model.normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        return self._encode_words(pa.array(normalised, pa.large_string()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        piece_bytes = self._spellings.take(
            np.where(is_valid, flat_ids, self._model.unk_id())
        )
        offsets = ids.offsets.to_numpy()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], piece_bytes), b""
        )
        prefix = b" " if self._adds_space else b""
        texts = [
            data.removeprefix(prefix).decode(errors="replace")
            for data in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def segment(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Yield `(word, packed ids)` for distinct words by traversing their trie depth-first."""
        advance = self._advance
        may_follow = self._may_follow
        is_unigram = self._is_unigram
        # One entry per node on the current path: (forward score, last piece, longest piece prefix).
        path = [(0.0, "", "")]
        for prev_word, word in pairwise(["", *sorted(words)]):
            common_prefix_len = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                common_prefix_len += 1
            del path[common_prefix_len + 1 :]
            piece_prefix = path[-1][2]
            for character in word[common_prefix_len:]:
                piece_prefix, candidates = advance(piece_prefix + character)
                best_score, best_piece = -math.inf, character
                for piece, length, score in candidates:
                    forward_score, prev_piece, _ = path[-length]
                    if is_unigram:
                        if forward_score + score > best_score:
                            best_score = forward_score + score
                            best_piece = piece
                    elif may_follow(prev_piece, piece):
                        best_score = forward_score + score
                        best_piece = piece
                        break
                path.append((best_score, best_piece, piece_prefix))
            yield word, self._trace_back(path)

    def _pieces_ending(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the longest suffix that is a piece prefix, and all suffixes that are pieces."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = [
            (suffix, len(suffix), self._scores.get(suffix, self._unknown_score))
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]
        return (
            next(suffix for suffix in suffixes if suffix in self._beginnings),
            candidates,
        )

    def _survive_merges(self, left: str, right: str) -> bool:
        """Check whether applying the BPE merges to `left + right` yields the same pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        while len(symbols) > 1:
            scores = [
                get_score(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([left, right] if left else [right])

    def _trace_back(self, path: list[tuple[float, str, str]]) -> bytes:
        packed_ids, depth = [], len(path) - 1
        while depth:
            piece = path[depth][1]
            packed_ids.append(self._ids.get(piece) or self._fall_back(piece))
            depth -= len(piece)
        return b"".join(reversed(packed_ids))

    def _fall_back(self, character: str) -> bytes:
        if self._byte_ids:
            return b"".join(self._byte_ids[byte] for byte in character.encode())
        return np.array(self._model.unk_id(), ID_TYPE).tobytes()


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Check whether this is a unigram model, the only type that supports n-best encoding."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
