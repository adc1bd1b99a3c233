import base64
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentlens.llm import byte_bpe, queries
from rentlens.sources.small import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows

VOCABULARY_PATH = queries.vocabulary_path(queries.ENCODING_VOCABULARY)
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = {
    base64.b64decode(token): int(rank)
    for token, rank in map(bytes.split, VOCABULARY_PATH.read_bytes().splitlines())
}
TIKTOKEN = tiktoken.Encoding(
    "test", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
TOKENIZER = byte_bpe.load_tiktoken_tokenizer(VOCABULARY_PATH)
ENCODER = byte_bpe.BatchEncoder(TOKENIZER, memory_tokens=2000)
VOCABULARY = byte_bpe.token_bytes(TOKENIZER)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text() | st.text("stremvld'' \n語é1!"), min_size=1, max_size=6))
@example(EDGE_CASE_TEXTS)
@example([token.decode(errors="ignore") * 2 for token in list(RANKS)[::7]])
def test_ids_and_offsets_match_reference_tokenizers_and_decoding_is_lossless(texts):
    tokens = ENCODER.encode(pa.array(texts))
    for text, encoding in zip(texts, tokens.to_pylist(), strict=True):
        assert encoding["ids"] == TIKTOKEN.encode_ordinary(text)
        assert (
            list(zip(encoding["starts"], encoding["ends"]))
            == TOKENIZER.encode(text).offsets
        )
    decoded = byte_bpe.decode_batch(tokens.field("ids"), VOCABULARY)
    assert decoded.to_pylist() == [text.encode() for text in texts]


def test_round_trips_edge_case_and_long_documents(spark):
    texts = [*EDGE_CASE_TEXTS, None, generate_text(1, 800_000)]
    rows = [*enumerate(texts), (None, "no id"), (1, "twice"), (1, "twice")]
    docs_df = add_conflicting_columns(
        create_corpus_df(spark, rows), "tokens", "decoded_bytes", "decoded_text"
    )
    decoded = (
        byte_bpe.decode(byte_bpe.encode(docs_df, TOKENIZER), TOKENIZER)
        .drop("tokens")
        .collect()
    )
    assert_conflicting_columns_preserved(decoded)
    assert_same_rows(
        [(r.doc_id, r.decoded_text) for r in decoded], [(i, t or "") for i, t in rows]
    )
    single_pass_df = byte_bpe.round_trip(docs_df, TOKENIZER).select(
        "doc_id", "round_trip.decoded_bytes"
    )
    assert_same_rows(
        single_pass_df, [(row.doc_id, row.decoded_bytes) for row in decoded]
    )


def test_decode_handles_split_utf8_characters_and_invalid_ids(spark):
    a_id, *emoji_ids = (RANKS[bytes([byte])] for byte in "a🙂".encode())
    id_lists = [
        [a_id, *emoji_ids],
        [a_id, *emoji_ids[:2]],
        [emoji_ids[3], a_id],
        [a_id, None, -1, 10**6, a_id],
        [],
        None,
    ]
    ids_df = create_small_dataframe(spark, enumerate(id_lists), "n int, ids array<int>")
    decoded = byte_bpe.decode(ids_df, TOKENIZER, "ids").orderBy("n").collect()
    assert [row.decoded_text for row in decoded] == ["a🙂", "a�", "�a", "aa", "", ""]
    assert decoded[1].decoded_bytes == "a🙂".encode()[:3]


def test_supports_json_vocabulary_and_decodes_special_token(spark):
    tokenizer = Tokenizer.from_file(
        str(queries.vocabulary_path(queries.COUNTING_VOCABULARY))
    )
    ids = (
        byte_bpe.encode(create_corpus_df(spark, [(1, "Hello, world")]), tokenizer)
        .first()
        .tokens.ids
    )
    assert ids == tokenizer.encode("Hello, world").ids
    decoded = byte_bpe.decode_batch(
        pa.array([[*ids, 50256]]), byte_bpe.token_bytes(tokenizer)
    )
    assert decoded.to_pylist() == [b"Hello, world<|endoftext|>"]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.encode(create_corpus_df(spark, []), Tokenizer(TOKENIZER.model))


def test_empty_input_returns_no_rows(spark):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(create_corpus_df(spark, []), TOKENIZER), TOKENIZER
        ).collect()
        == []
    )


def test_query_returns_expected_hashes_without_shuffle(spark, sample_dir):
    def build_expected_row(doc: dict) -> tuple:
        ids = TIKTOKEN.encode_ordinary(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(payload).hexdigest() for payload in payloads),
        )

    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert_same_rows(
        result_df, map(build_expected_row, read_table_rows(sample_dir, "documents"))
    )
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )
