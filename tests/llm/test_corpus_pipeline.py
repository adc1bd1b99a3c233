from collections import Counter

import pytest

import corpus_pipeline
from rentlens.llm import queries
from rentlens.sources.scratch import materialize
from rentlens.sources.small import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LINE = generate_text(1001, 12)
PASSAGE = generate_text(1002, 51)
# Synthetic documents: clean text, text corrupted with uppercase and exclamation marks, and one
# case for each stage.
CLEAN = {i: generate_text(i, 100 + 5 * i) for i in range(60)}
LOW_QUALITY_DOCS = {
    i: generate_text(i, 150).upper().replace(" ", "!! ") for i in range(60, 90)
}
INJECTED_DOCS = {
    100: CLEAN[1],
    101: f"{generate_text(101, 150)}\n{LINE}",
    102: f"{LINE}\n{generate_text(102, 150)}",
    103: CLEAN[59].replace(" ", "  ", 1),
    104: f"{generate_text(104, 150)}.{PASSAGE}",
    105: f"{PASSAGE},{generate_text(105, 150)}",
    106: generate_text(106, 3000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (i, t, "xx", f"s{i % 7}", len(t))
        for i, t in (CLEAN | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ]
    create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(i, int(i in CLEAN)) for i in CLEAN | LOW_QUALITY_DOCS]
    create_small_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_removes_only_targeted_content(spark, folder):
    docs_df, expected_texts = (
        queries.read(spark, folder),
        CLEAN | LOW_QUALITY_DOCS | INJECTED_DOCS,
    )
    changes_by_stage = [
        dict.fromkeys(LOW_QUALITY_DOCS),
        {100: None, 102: generate_text(102, 150)},
        {103: None},
        {104: f"{generate_text(104, 150)}.", 105: f",{generate_text(105, 150)}"},
    ]
    for (_, stage), changes in zip(corpus_pipeline.STAGES, changes_by_stage):
        docs_df = materialize(stage(spark, docs_df, folder))
        expected_texts = {
            doc_id: text for doc_id, text in (expected_texts | changes).items() if text
        }
        assert docs_df.dtypes == queries.read(spark, folder).dtypes
        assert {row.doc_id: row.text for row in docs_df.collect()} == expected_texts
        assert docs_df.filter("n_chars <> length(text)").isEmpty()


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, [None, 200, 201, 202, 202, 203]),
        (corpus_pipeline.dedup_lines, [None, 200, 201, 202, 202, 203]),
        (corpus_pipeline.dedup_documents, [None, 200, 202, 203]),
        (corpus_pipeline.dedup_substrings, [None, 200, 201, 203]),
        (corpus_pipeline.pack, [None, 200, 201, 202, 202, 203]),
    ],
)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, folder, stage, kept
):
    edge_case_rows = [
        (None, "no id"),
        (200, None),
        (201, ""),
        *[(202, PASSAGE)] * 2,
        (203, generate_text(9, 200_000)),
    ]
    base_df = create_small_dataframe(
        spark, [(*row, None, None, None) for row in edge_case_rows], DOCUMENTS_SCHEMA
    )
    docs_df = add_conflicting_columns(
        base_df, "score", "bytes_before", "n_tokens", "cluster", "component_id"
    )
    result_df = stage(spark, docs_df, folder)
    if stage is corpus_pipeline.pack:
        actual = result_df.filter("token_start = 0").collect()
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(actual := result_df.collect())
    assert Counter(row.doc_id for row in actual) == Counter(kept)
    assert stage(spark, docs_df.limit(0), folder).collect() == []


def test_pipeline_packs_filtered_and_deduplicated_documents(spark, folder):
    packed_rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in packed_rows} == {*CLEAN, *INJECTED_DOCS} - {100, 103}
