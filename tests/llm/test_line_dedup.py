import random
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from rentlens.llm import queries
from rentlens.llm.line_dedup import (
    _group_candidates,
    mark_duplicate_lines,
    remove_copied_lines,
)
from rentlens.llm.patience import align
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_corpus_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows


def text_of(letters: str) -> str:
    """Build a text with one synthetic line per letter and one blank line per space."""
    return "\n".join(
        generate_text(ord(letter), 8) if letter != " " else "" for letter in letters
    )


def collect_edits(spark, *documents: str) -> list[tuple]:
    marked_df = mark_duplicate_lines(
        create_corpus_df(spark, enumerate(map(text_of, documents)))
    ).orderBy("doc_id")
    return [
        (text, list(map(tuple, blocks))) for _, _, (text, blocks) in marked_df.collect()
    ]


@given(st.text("abcd", max_size=30), st.text("abcd", max_size=30))
def test_alignments_are_strictly_increasing_and_maximal(a, b):
    matches = align(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    for (i, j), (next_i, next_j) in pairwise([(-1, -1), *matches, (len(a), len(b))]):
        assert (
            i < next_i
            and j < next_j
            and not set(a[i + 1 : next_i]) & set(b[j + 1 : next_j])
        )


@given(st.permutations(range(12)))
def test_unique_items_align_along_a_longest_common_subsequence(shuffled):
    lcs_lengths = {}
    for item in shuffled:
        lcs_lengths[item] = 1 + max(
            (n for other, n in lcs_lengths.items() if other < item), default=0
        )
    assert len(align(shuffled, range(12))) == max(lcs_lengths.values())


def test_alignment_prefers_unique_items_over_repeated_items():
    assert align("U}}}", "}}}U") == [(0, 3)]


def test_removes_duplicate_blocks_from_later_document_only(spark):
    assert collect_edits(spark, "abcde", "xbc dy", "deabc", "aa", "pq", "xpqz") == [
        (text_of("abcde"), []),
        (text_of("xy"), [(1, 4, 0)]),
        (text_of("de"), [(2, 3, 0)]),
        (text_of("a"), [(0, 1, 0)]),
        (text_of("pq"), []),
        (text_of("z"), [(0, 1, 1), (1, 2, 4)]),
    ]


def test_matches_source_by_rare_lines_and_still_deduplicates_common_lines(spark):
    edits = collect_edits(spark, "Ca", "Cb", "xCy", "xCy", "Cd")
    assert edits[3:] == [("", [(0, 3, 2)]), (text_of("d"), [(0, 1, 0)])]


def test_consistently_ordered_lines_are_kept_exactly_once(spark, many_partitions):
    lines = [f"line number {n} of the collection" for n in range(3000)]
    documents = [
        lines[:1] + lines[1 + 37 * i % 2800 :: 1 + i % 5][: 3 * i] for i in range(150)
    ]
    seen, expected = set(), []
    for doc_id, doc_lines in enumerate(documents):
        expected.append(
            (doc_id, "\n".join(line for line in doc_lines if line not in seen))
        )
        seen.update(doc_lines)
    marked_df = mark_duplicate_lines(
        create_corpus_df(spark, enumerate(map("\n".join, documents)))
    )
    assert_same_rows(marked_df.select("doc_id", "deduplicated.text"), expected)


def brute_force_dedup(documents: list[str], min_lines: int) -> list[str]:
    """Deduplicate each document's lines by aligning it with every earlier document."""
    deduplicated = []
    for doc_index, later in enumerate(documents):
        deleted = set()
        for earlier in documents[:doc_index]:
            later_indices = [i for i, line in enumerate(later) if line in earlier]
            earlier_indices = [j for j, line in enumerate(earlier) if line in later]
            aligned = align(
                [later[i] for i in later_indices], [earlier[j] for j in earlier_indices]
            )
            matches = {(later_indices[i], earlier_indices[j]) for i, j in aligned}
            for i, j in matches:
                if all((i + n, j + n) in matches for n in range(min_lines)):
                    deleted.update(range(i, i + min_lines))
        deduplicated.append(
            "".join(line for i, line in enumerate(later) if i not in deleted)
        )
    return deduplicated


def test_reordered_and_repeated_lines_match_brute_force(spark, many_partitions):
    rng = random.Random(3)
    letters = [chr(code) for code in range(0x4E00, 0x4E00 + 60)]
    documents = [
        "".join(rng.choices(letters[n % 50 :][:10], k=rng.randint(1, 150)))
        for n in range(120)
    ]
    documents += rng.choices(documents, k=10)
    docs = create_corpus_df(spark, enumerate(map("\n".join, documents)))
    marked_df = mark_duplicate_lines(docs, min_block_chars=2, rare_holders=40)
    expected = enumerate(map("\n".join, brute_force_dedup(documents, min_lines=2)))
    assert_same_rows(marked_df.select("doc_id", "deduplicated.text"), expected)


def test_finds_blocks_at_any_offset_in_any_candidate_document(spark):
    filler = "".join(map(chr, range(0x4E00, 0x4E00 + 840)))
    earlier = [
        filler[:640] + "ab" * 300,
        f"3917508264{filler[640:]}0123456789",
        "JIHGFEDCBA",
    ]
    later = ["x" + "ab" * 300, "y0123456789", "ABCDEFGHIJ", "ABCDEFGHIJ", "ABCDEFGHIJz"]
    edits = collect_edits(spark, *earlier, *later)
    assert edits[3:5] == [(text_of("x"), [(1, 600, 0)]), (text_of("y"), [(1, 10, 1)])]
    assert edits[6:] == [("", [(0, 10, 5)]), (text_of("z"), [(0, 10, 5)])]


def test_hot_line_yields_one_pair_per_document_without_replicating_long_source(spark):
    hashed_df = spark.range(500).selectExpr(
        "struct(id AS doc_id, 0L AS text_hash) AS key",
        "if(id = 0, sequence(1L, 50000L), array(30000L, -id)) AS hashes",
    )
    sizes_df = _group_candidates(hashed_df, rare_holders=4).selectExpr(
        "size(hashes)", "size(guests)"
    )
    assert_same_rows(sizes_df, [(50_000, 499), (2, 2), (2, 1)])


def test_drops_full_copy_of_duplicate_rows_with_repeated_lines(spark):
    text = text_of("ab" * 300)
    result_df = remove_copied_lines(
        create_corpus_df(spark, [(1, text), (1, text), (2, text)])
    )
    assert_same_rows(result_df, [(1, text)] * 2)


def test_handles_edge_case_rows(spark):
    line = text_of("a")
    long_text = "\n".join(f"line number {n} of a long text" for n in range(60_000))
    unchanged = [
        (1, f"{line}\nYes."),
        (2, None),
        (3, ""),
        (4, "\n"),
        (5, "Yes."),
        (None, line),
    ]
    unchanged += [
        (7, text_of("b")),
        (7, text_of("b")),
        (7, text_of("bc")),
        (8, long_text),
    ]
    edited = [
        (6, f"new\r\n  {line}\r\n"),
        (9, f"{long_text}\nmore"),
        (10, f"{text_of('c')}\n "),
    ]
    result_df = remove_copied_lines(
        add_conflicting_columns(
            create_corpus_df(spark, unchanged + edited), "deduplicated"
        )
    )
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    assert_conflicting_columns_preserved(actual := result_df.collect())
    assert_same_rows(
        [row[:2] for row in actual], [*unchanged, (6, "new\r\n"), (9, "more")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_copied_lines(create_corpus_df(spark, [])).collect() == []


def test_query_empties_duplicate_documents_and_preserves_distinct_lines(
    spark, sample_dir
):
    results = {
        row.doc_id: row
        for row in queries.deduplicated_lines(spark, sample_dir).collect()
    }
    seen_lines, seen_texts = set(), set()
    for doc in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        result = results.pop(doc["doc_id"])
        lines = set(map(str.strip, doc["text"].split("\n")))
        assert lines - seen_lines <= set(map(str.strip, result.text.split("\n")))
        assert result.n_chars_removed == len(doc["text"]) - len(result.text)
        assert not (result.text and doc["text"] in seen_texts and len(doc["text"]) > 30)
        seen_lines |= lines
        seen_texts.add(doc["text"])
    assert not results
