"""Tests that both encoders match their reference libraries and that the token store round-trips."""

import time
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kudoscope.llm import queries
from kudoscope.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from kudoscope.llm.token_store import TokenLayout, TokenStore, load_encoder
from kudoscope.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    create_edge_case_documents,
    generate_text,
    collect_sorted_rows,
    table,
)
from tests.support import configured, get_executed_plan

FRAGMENTS = st.sampled_from(
    [
        *" " * 6,
        *"\n\t\r\x1c\x85\u00a0\u2003\u180e\u2581'.1é語",
        "'s",
        "the",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=2), max_size=25).map("".join), max_size=4
)
MANY_EXAMPLES = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
# Appending this protobuf field to a model file sets the model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


def read_vocabulary_bytes(name):
    return Path(vocabulary_path(name).removeprefix("file://")).read_bytes()


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_buffer(read_vocabulary_bytes(queries.BYTE_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "special_as_text"),
    [
        (queries.BYTE_TOKENIZER, False),
        (queries.BYTE_TOKENIZER, True),
        ("word_bpe_49k.json", True),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(name, special_as_text):
    encode = load_encoder(read_vocabulary_bytes(name), special_as_text)
    tokenizer = Tokenizer.from_buffer(read_vocabulary_bytes(name))
    tokenizer.encode_special_tokens = special_as_text

    @MANY_EXAMPLES
    @given(TEXTS)
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(["sliced off", *texts])[1:]).to_pylist() == expected

    assert_matches_reference()


def test_stored_sample_has_expected_offsets_and_checksums(spark, sample_folder):
    documents = queries.read_table(spark, sample_folder, "documents")
    doc_ids, texts, *_ = zip(*sorted(documents.collect()))
    token_ids = reference_token_ids(texts)
    offsets = accumulate(map(len, token_ids), initial=0)
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in token_ids)

    stored = sorted(collect_sorted_rows(queries.stored_tokens(spark, sample_folder)))
    assert stored == list(zip(doc_ids, offsets, map(len, token_ids), checksums))


def test_edge_case_documents_form_contiguous_stream_ordered_by_id(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    tokenizer_path = vocabulary_path(queries.BYTE_TOKENIZER)
    store.write(
        create_edge_case_documents(spark), tokenizer_path, 2, TokenLayout(shards=5)
    )
    doc_ids, offsets, lengths, token_ids = zip(*store.read().orderBy("start").collect())

    source_doc_ids, texts, *_ = zip(*EDGE_CASE_DOCUMENTS)
    assert sort_rows(zip(doc_ids, token_ids)) == sort_rows(
        zip(source_doc_ids, reference_token_ids(texts))
    )
    assert list(doc_ids) == sorted(
        source_doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    stream = list(chain(*token_ids))
    for start, stop in [
        (0, 1),
        (offsets[3], offsets[9] + 7),
        (len(stream) - 5, 10**9),
        (9, 9),
    ]:
        span = store.read_span(start, stop).orderBy("start").collect()
        assert list(chain(*(row.ids for row in span))) == stream[start:stop]
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(create_edge_case_documents(spark), tokenizer_path, 2)


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_column_pruning_and_predicate_pushdown(
    spark, tmp_path, encoding, stored_as
):
    store = TokenStore(spark, str(tmp_path))
    layout = TokenLayout(encoding, 40_000, 8, shards=1)
    documents = table(
        spark, DOCUMENT_SCHEMA, [(n, generate_text(n)) for n in range(400)]
    )
    store.write(documents, vocabulary_path(queries.BYTE_TOKENIZER), 2, layout)

    (metadata,) = map(pq.read_metadata, tmp_path.glob("tokens/*.parquet"))
    column_chunks = [
        metadata.row_group(i).column(4) for i in range(metadata.num_row_groups)
    ]
    assert len(column_chunks) > 2 and all(
        chunk.total_compressed_size < 60_000 for chunk in column_chunks
    )
    assert all(stored_as in chunk.encodings for chunk in column_chunks[:-1])
    assert all(
        chunk.has_column_index and chunk.has_offset_index for chunk in column_chunks
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "ids:array" not in get_executed_plan(store.read().drop("ids"))
        assert "EqualTo(doc_id,7)" in get_executed_plan(
            store.read().filter("doc_id = 7")
        )
        assert "GreaterThan(shard_end,5000)" in get_executed_plan(
            store.read_span(5000, 5010)
        )
    assert (
        store.read().filter("doc_id = 7").first().ids
        == reference_token_ids([generate_text(7)])[0]
    )


def test_bpe_encoding_matches_sentencepiece():
    model_bytes = read_vocabulary_bytes(queries.PIECE_MODEL)
    model = PieceModel(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)

    @MANY_EXAMPLES
    @given(TEXTS, st.integers(0, 40))
    def assert_matches_reference(texts, run_length):
        texts = [
            *texts,
            " " * run_length + "x",
            "a" * run_length,
            generate_text(run_length, 20, "fr"),
        ]
        ids = model.encode(pa.array(texts))
        assert ids.to_pylist() == reference.encode(texts)
        assert model.decode(ids).to_pylist() == [
            text.replace("\u2581", " ") for text in texts
        ]

    assert_matches_reference()


def test_unigram_encoding_selects_highest_scoring_segmentation():
    model_bytes = read_vocabulary_bytes(queries.PIECE_MODEL) + UNIGRAM_MODEL_TYPE_BYTES
    model = PieceModel(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    scores = {
        reference.id_to_piece(piece_id): reference.get_score(piece_id)
        for piece_id in range(32_000)
    }

    def iter_segmentation_scores(word):
        if not word:
            yield 0.0
        for end in range(1, len(word) + 1):
            if word[:end] in scores:
                yield from (
                    scores[word[:end]] + suffix_score
                    for suffix_score in iter_segmentation_scores(word[end:])
                )

    words = [
        *generate_text("unigram", 300).split(),
        "inter",
        "internal",
        "international",
        "interning",
    ]
    for word, ids in zip(words, model.encode(pa.array(words)).to_pylist()):
        assert reference.decode(ids) == word
        assert sum(map(reference.get_score, ids)) == max(
            iter_segmentation_scores("\u2581" + word)
        )
    assert model.encode(pa.array(words[-4:])).to_pylist() == reference.encode(
        words[-4:]
    )


def test_segmentation_tie_break_prefers_longer_last_piece():
    model_bytes = read_vocabulary_bytes(queries.PIECE_MODEL) + UNIGRAM_MODEL_TYPE_BYTES
    reference = SentencePieceProcessor(model_proto=model_bytes)
    # Each run of up to sixteen spaces is a piece, and all of them have the same score.
    ((_, packed_ids),) = PieceModel(model_bytes).segment([" " * 20])

    pieces = reference.id_to_piece(np.frombuffer(packed_ids, "<i4").tolist())
    assert list(map(len, pieces)) == [4, 16]


def test_shared_prefixes_are_searched_once():
    model = PieceModel(read_vocabulary_bytes(queries.PIECE_MODEL))
    words = [" internal", " inter", " interning", " into", " international"]
    list(model.segment(words))

    cache_info = model._advance.cache_info()
    trie_nodes = {word[:end] for word in words for end in range(1, len(word) + 1)}
    assert cache_info.hits + cache_info.misses == len(trie_nodes)


def test_very_long_words_round_trip_in_linear_time():
    model = PieceModel(read_vocabulary_bytes(queries.PIECE_MODEL))
    texts = pa.array(["語彙" * 250_000, "言葉" * 250_000])
    start_time = time.process_time()

    assert model.decode(model.encode(texts)) == texts
    assert time.process_time() - start_time < 15


def test_edge_case_documents_round_trip(spark):
    model_path = vocabulary_path(queries.PIECE_MODEL)
    reference = SentencePieceProcessor(
        model_proto=read_vocabulary_bytes(queries.PIECE_MODEL)
    )
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]

    encoded_df = encode_pieces(
        create_edge_case_documents(spark), model_path, verify=True
    )
    assert collect_sorted_rows(encoded_df) == sort_rows(
        (doc_id, reference.encode(text), True) for doc_id, text in texts
    )
    assert collect_sorted_rows(decode_pieces(encoded_df, model_path)) == sort_rows(
        texts
    )


def test_decode_handles_null_control_and_invalid_ids(spark):
    # Synthetic cases: null, control IDs around a word, invalid IDs, a truncated UTF-8 character.
    token_ids = [None, [1, 272, 2], [272, None, -1, 10**6], [272, 3 + 0xC3]]
    encoded_df = table(spark, "doc_id INT, ids ARRAY<INT>", enumerate(token_ids))

    decoded = collect_sorted_rows(
        decode_pieces(encoded_df, vocabulary_path(queries.PIECE_MODEL))
    )
    assert decoded == list(enumerate(["", "the", "the" + " ⁇ " * 3, "the\ufffd"]))


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = table(spark, DOCUMENT_SCHEMA, [])
    store = TokenStore(spark, str(tmp_path))
    store.write(empty_df, vocabulary_path(queries.BYTE_TOKENIZER), 2)

    assert store.read().collect() == store.read_span(0, 9).collect() == []
    assert queries.encode_and_verify_pieces(empty_df).collect() == []
