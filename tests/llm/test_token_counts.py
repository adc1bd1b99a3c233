import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentlens.llm import queries
from rentlens.llm.byte_alphabet import token_to_bytes
from rentlens.llm.pretokens import character_classes, split
from rentlens.llm.token_counts import count_batch, count_tokens, read_merges
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows

VOCABULARY_PATH = queries.vocabulary_path(queries.COUNTING_VOCABULARY)
LIBRARY = Tokenizer.from_file(str(VOCABULARY_PATH))
TABLE = read_merges(VOCABULARY_PATH)
TEXTS = st.lists(st.text() | st.text("stremvld'' \n é1!"), min_size=1, max_size=6)


def count_reference_tokens(text: str | None) -> int:
    return len(LIBRARY.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_pretokens_match_reference_tokenizer(texts):
    unique_pretokens, indices, offsets = split(pa.array(texts), character_classes())
    pretokens = unique_pretokens.take(indices).to_pylist()
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = LIBRARY.pre_tokenizer.pre_tokenize_str(text)
        assert pretokens[start:end] == [
            token_to_bytes(pretoken) for pretoken, _ in expected
        ]


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_token_counts_match_reference_tokenizer(texts):
    counts = count_batch(pa.array(texts), TABLE, character_classes())
    assert counts.tolist() == [count_reference_tokens(text) for text in texts]


def test_counts_tokens_in_edge_case_and_long_texts(spark):
    long_word = "".join(
        random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=200_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        long_word,
        generate_text(1, 800_000),
        " the" * 512,
        " the" * 513,
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "twice"), (1, "twice")]
    docs_df = add_conflicting_columns(
        create_corpus_df(spark, rows), "n_tokens", "n_bytes", "over_limit"
    )
    result_rows = count_tokens(docs_df, TABLE).drop("text").collect()
    assert_conflicting_columns_preserved(result_rows)
    assert_same_rows(
        [
            (row.doc_id, row.n_bytes, row.n_tokens, row.over_limit)
            for row in result_rows
        ],
        [
            (
                doc_id,
                len((text or "").encode()),
                n := count_reference_tokens(text),
                n > 512,
            )
            for doc_id, text in rows
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_corpus_df(spark, []), TABLE).collect() == []


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(VOCABULARY_PATH.read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        read_merges(tmp_path / "other.json")


def test_query_counts_sample_tokens_without_shuffle(spark, sample_dir):
    result_df = queries.token_counts(spark, sample_dir)
    docs = read_table_rows(sample_dir, "documents")
    expected = [(doc["doc_id"], count_reference_tokens(doc["text"])) for doc in docs]
    assert_same_rows(result_df.select("doc_id", "n_tokens"), expected)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )
