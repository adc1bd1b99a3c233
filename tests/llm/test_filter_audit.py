import random
from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentlens.llm import queries, queries_sql
from rentlens.llm.filter_audit import (
    FILTERS,
    PackedStepCounters,
    audit_filters,
    flag_documents,
)
from rentlens.sources.small import create_small_dataframe
from tests.llm.support import create_corpus_df, add_conflicting_columns
from tests.support import assert_same_rows, assert_same_table, run_sql


def brute_force_filter_audit(
    partition: str | None, docs: list[tuple[set, bool]], filter_names: str
) -> list:
    """Compute audit rows for every filter order from `(failed_filters, is_good)` documents."""
    steps, removed_totals = [], Counter()
    for order in permutations(filter_names):
        remaining = docs
        for step, name in enumerate(order, 1):
            removed = [is_good for failed, is_good in remaining if name in failed]
            remaining = [doc for doc in remaining if name not in doc[0]]
            redundant = sum(name in failed for failed, _ in docs) - len(removed)
            unique = sum(failed == {name} for failed, _ in docs)
            counts = (
                len(remaining),
                len(removed),
                redundant,
                unique,
                removed.count(True),
            )
            steps.append((partition, ">".join(order), step, name, *counts))
            removed_totals[name] += len(removed)
    return [(*step, removed_totals[step[3]]) for step in steps]


@pytest.mark.parametrize("names", ["a", "abcde"])
def test_audit_matches_brute_force_for_every_filter_order(
    spark, many_partitions, names
):
    choice = random.Random(1).choice
    flag_values = [True, False, False, None]
    rows = [
        (choice(["x", "x", "", None]), *(choice(flag_values) for _ in range(6)))
        for _ in range(400)
    ]
    schema = "lang string, good boolean, " + ", ".join(
        f"{name} boolean" for name in "abcde"
    )
    flags_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, schema), "part", "mask", "kept", "count_0"
    )
    expected = []
    for partition in ("x", "", None):
        partition_rows = [row for row in rows if row[0] == partition]
        docs = [
            ({n for n, fails in zip(names, row[2:]) if fails}, row[1])
            for row in partition_rows
        ]
        expected += brute_force_filter_audit(partition, docs, names)
    failures = {name: F.col(name) for name in names}
    audit_df = audit_filters(
        flags_df, failures, F.col("lang"), {"good_lost": F.col("good")}
    )
    assert_same_rows(audit_df, expected)
    assert audit_filters(flags_df.limit(0), failures, F.col("lang")).collect() == []


def test_packed_counters_do_not_overflow_into_adjacent_fields():
    half_range = 2**63
    counts = PackedStepCounters(2).total([0b01, 0b11], [half_range, half_range - 1])
    assert counts["removed"].tolist() == [
        2 * half_range - 1,
        0,
        half_range - 1,
        half_range,
    ]
    assert counts["kept"].tolist() == [0, 0, half_range, 0]
    with pytest.raises(OverflowError):
        PackedStepCounters(2).total([0b01, 0b11], [half_range, half_range])


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 6"):
        audit_filters(spark.range(1), dict.fromkeys("abcdefg", F.lit(True)), F.lit(""))


def test_flags_at_thresholds_and_on_edge_case_rows(spark):
    def make_words(count: int) -> str:
        return "\v".join(map(str, range(count)))

    cases = [
        (1, make_words(200), []),
        (2, f" {make_words(199)}\N{NO-BREAK SPACE}x ", ["short"]),
        (3, "a a b b", ["short"]),
        (4, "a a a b b", ["short", "repetitive"]),
        (5, "ABC" + "Ñ" * 97, ["short"]),
        (6, "ABC" + "🙂" * 96, ["short", "shouting"]),
        (7, f"{make_words(500_000)}|", ["symbols"]),
        (8, None, ["short"]),
        (9, "", ["short", "copy"]),
        *[(10, make_words(201), [])] * 2,
        *[(11, make_words(201), ["copy"])] * 2,
        (None, make_words(201), []),
    ]
    docs = create_corpus_df(spark, [case[:2] for case in cases])
    actual = flag_documents(
        add_conflicting_columns(docs, "row", "words", "digest", "copy"), keep=["digest"]
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.digest, [name for name in FILTERS if row[name]])
            for row in actual
        ],
        [(doc_id, "digest", failed) for doc_id, _, failed in cases],
    )
    assert flag_documents(create_corpus_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    tables = {
        n: pq.read_table(f"{sample_dir}/{n}.parquet") for n in ("documents", "labels")
    }
    expected = run_sql(queries_sql.FILTER_INTERACTIONS, sample_dir, **tables)
    assert len(expected) == 600 * len(set(tables["documents"]["lang"].to_pylist()))
    assert_same_table(queries.filter_interactions(spark, sample_dir), expected)
