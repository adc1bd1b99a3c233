"""Line-level deduplication: remove blocks of lines that a document shares with an earlier one.

1. A document with exactly the same lines as an earlier one becomes a single block and is excluded
   from pairing and alignment.
2. The remaining documents are paired on shared lines. A rare line pairs all documents containing
   it. A common line does so only for the earliest few, and pairs the rest with the first document
   containing it. A line in a million documents thus yields a million pairs, not a quadratic number.
3. Each pair is fully aligned by patience diff on line hashes. The shorter document (`guest`) is
   grouped under the longer one (`host`), which is replicated once per host-sized chunk of guests.
   This keeps the shuffle linear even if one long document is paired with all the others.
4. The aligned blocks are removed from the later document. Only this step shuffles texts.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.batches import apply_arrow_kernel
from rentlens.llm.corpus import (
    ROW_KEY_TYPE,
    row_key,
    unique_column_name,
    to_utf8_bytes,
    with_edited_text,
    join_result,
)
from rentlens.llm.patience import align
from rentlens.operators.joins import materialized_lookup_join, lookup_join
from rentlens.sources.scratch import materialize

_MIN_CHUNK_LINES = 1024
_CANDIDATE_GROUPS_PER_BATCH = 256
_WHITESPACE = " \t\r\f\v"
_KEY_STRUCT = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_RUN_STRUCT = pa.struct(
    {
        "key": _KEY_STRUCT,
        "place": pa.int32(),
        "length": pa.int32(),
        "source_id": pa.int64(),
    }
)
_BLOCK_STRUCT = pa.struct(
    {"first_line": pa.int32(), "n_lines": pa.int32(), "source_id": pa.int64()}
)
_EDIT_STRUCT = pa.struct({"text": pa.string(), "blocks": pa.list_(_BLOCK_STRUCT)})
_EDIT_TYPE = "struct<text: string, blocks: array<struct<first_line: int, n_lines: int, source_id: bigint>>>"


def _line_hashes() -> Column:
    """Hash each line after trimming whitespace. Blank lines map to null."""
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    return F.transform(lines, lambda line: F.when(line != "", F.xxhash64(line)))


def _find_candidate_pairs(unique_docs: DataFrame, rare_holders: int) -> DataFrame:
    """Return the document pairs to align, with the longer as `host` and the other as `guest`."""
    lines = unique_docs.selectExpr("holder", "explode(array_distinct(hashes)) AS line")
    doc_rank = F.row_number().over(Window.partitionBy("line").orderBy("holder"))
    earliest_docs = materialize(
        lines.withColumn("seniority", doc_rank)
        .filter(F.col("seniority") <= rare_holders)
        .groupBy("line")
        .agg(F.sort_array(F.collect_list("holder")).alias("holders"))
        .filter("size(holders) > 1")
    )
    earliest_pairs = earliest_docs.selectExpr(
        "explode(holders) AS holder", "holders"
    ).selectExpr("holder", "explode(holders) AS earlier")
    common_lines = earliest_docs.filter(F.size("holders") == rare_holders)
    first_doc_pairs = lookup_join(
        lines, common_lines.selectExpr("line", "holders[0]"), ["line"], "inner"
    )
    is_longer = "holder.n_lines > earlier.n_lines"
    return (
        earliest_pairs.union(first_doc_pairs.drop("line"))
        .filter("earlier.key.doc_id < holder.key.doc_id")
        .selectExpr(
            f"if({is_longer}, holder, earlier)", f"if({is_longer}, earlier, holder)"
        )
        .toDF("host", "guest")
        .distinct()
    )


def _group_candidates(unique_docs: DataFrame, rare_holders: int) -> DataFrame:
    """Return each host document's `key` and `hashes`, with one row per chunk of its `guests`."""
    doc_hashes = unique_docs.selectExpr(
        "struct(key, size(hashes) AS n_lines) AS holder", "hashes"
    )
    pairs = materialize(_find_candidate_pairs(doc_hashes, rare_holders))
    n_chunks = f"ceil(sum(guest.n_lines) / greatest(host.n_lines, {_MIN_CHUNK_LINES})) AS n_loads"
    skewed_keys = pairs.groupBy("host").agg(F.expr(n_chunks)).filter("n_loads > 1")
    return (
        materialized_lookup_join(pairs, skewed_keys, ["host"])
        .transform(lookup_join, doc_hashes.toDF("guest", "hashes"), ["guest"])
        .groupBy("host", F.expr("pmod(xxhash64(guest), n_loads) AS load_no"))
        .agg(F.collect_list(F.struct("guest.key", "hashes")).alias("guests"))
        .transform(lookup_join, doc_hashes.toDF("host", "hashes"), ["host"])
        .select("host.key", "hashes", "guests")
    )


def _aligned_runs(
    later: list[tuple], earlier: list[tuple]
) -> Iterator[tuple[int, int]]:
    """Align two `(position, line)` lists and yield `(start, length)` per run contiguous in both."""
    matches = align([line for _, line in later], [line for _, line in earlier])
    indexed = ((n, later[i][0], earlier[j][0]) for n, (i, j) in enumerate(matches))
    for _, run in groupby(
        indexed, key=lambda match: (match[1] - match[0], match[2] - match[0])
    ):
        positions = [pos for _, pos, _ in run]
        yield positions[0], len(positions)


def _align_candidates(
    key: dict, hashes: list[int], guests: list[dict]
) -> Iterator[tuple]:
    positions = defaultdict(list)
    for pos, line in enumerate(hashes):
        positions[line].append(pos)
    for candidate in guests:
        # Lines present on only one side cannot match, so exclude them from the diff.
        right = [
            (pos, line)
            for pos, line in enumerate(candidate["hashes"])
            if line in positions
        ]
        left = sorted(
            (i, line) for line in {line for _, line in right} for i in positions[line]
        )
        sides = [(key, left), (candidate["key"], right)]
        (source, earlier), (target, later) = sorted(
            sides, key=lambda side: side[0]["doc_id"]
        )
        yield from (
            (target, *run, source["doc_id"]) for run in _aligned_runs(later, earlier)
        )


def _find_duplicate_runs(docs: DataFrame, rare_holders: int) -> DataFrame:
    """Return, for each `key`, the `runs` of non-blank lines that align with an earlier document."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CANDIDATE_GROUPS_PER_BATCH):
                groups = batch.slice(start, _CANDIDATE_GROUPS_PER_BATCH).to_pylist()
                runs = [run for group in groups for run in _align_candidates(**group)]
                yield pa.RecordBatch.from_struct_array(pa.array(runs, _RUN_STRUCT))

    hashes = F.array_compact(_line_hashes()).alias("hashes")
    hashed = materialize(
        docs.dropna(subset=["doc_id", "text"]).select(row_key(), hashes)
    )
    digest = F.struct(F.xxhash64("hashes"), F.xxhash64(F.lit(1), "hashes"))
    duplicate_digests = (
        hashed.groupBy(digest.alias("digest"))
        .agg(
            F.min("key.doc_id").alias("first_id"), F.max("key.doc_id").alias("last_id")
        )
        .filter("first_id < last_id")
    )
    source_id = F.expr("nullif(first_id, key.doc_id) AS source_id")
    with_source = lookup_join(hashed.distinct(), duplicate_digests, {"digest": digest})
    with_source = materialize(with_source.select("key", "hashes", source_id))

    schema = f"key {ROW_KEY_TYPE}, place int, length int, source_id bigint"
    groups = _group_candidates(with_source.filter("source_id IS NULL"), rare_holders)
    exact_duplicates = with_source.filter("source_id IS NOT NULL AND size(hashes) > 0")
    return materialize(
        groups.mapInArrow(align_batches, schema)
        .union(exact_duplicates.selectExpr("key", "0", "size(hashes)", "source_id"))
        .groupBy("key", "place", "length")
        .agg(F.min("source_id").alias("source_id"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("place", "length", "source_id")).alias("runs"))
    )


def _delete_blocks(text: bytes, runs: list[dict], min_block_chars: int) -> dict:
    lines = text.decode().split("\n")
    sizes = [len(line.strip(_WHITESPACE)) for line in lines]
    line_nos = [line_no for line_no, size in enumerate(sizes) if size]
    char_offsets = [0, *accumulate(sizes)]
    run_by_line = [None] * len(lines)
    for run in sorted(
        runs, key=lambda run: (run["length"], -run["source_id"], -run["place"])
    ):
        start = line_nos[run["place"]]
        end = line_nos[run["place"] + run["length"] - 1] + 1
        if char_offsets[end] - char_offsets[start] >= min_block_chars:
            run_by_line[start:end] = [run] * (end - start)

    blocks, start = [], 0
    for run, group in groupby(run_by_line):
        n_lines = len(list(group))
        blocks += [(start, n_lines, run["source_id"])] if run else []
        start += n_lines
    remaining_lines = (
        line for line, run in zip(lines, run_by_line, strict=True) if not run
    )
    return {"text": "\n".join(remaining_lines), "blocks": blocks}


def mark_duplicate_lines(
    docs: DataFrame,
    min_block_chars: int = 20,
    name: str = "deduplicated",
    rare_holders: int = 8,
) -> DataFrame:
    """Add or overwrite column `name` with a struct of the remaining `text` and removed `blocks`.

    Text is split on line feeds, and lines are compared by 64-bit hash after trimming whitespace. A
    line is rare if it appears in at most `rare_holders` distinct documents. A block is a run of
    lines that aligns with consecutive lines of document `source_id` and has at least
    `min_block_chars` characters, which excludes coincidental matches such as "Yes.". It spans
    `n_lines` lines from the 0-based `first_line`. Overlapping lines are assigned to the longest
    run, with ties broken by earliest source. Blank lines are removed only inside a run. As in any
    diff, a line is retained if it is out of order relative to the alignment with every paired
    document, or repeats more often than it does there.

    "Earlier" means a smaller id, so rows with the same id are never deduplicated against each
    other, and rows with a null id are neither edited nor used as a source. Null and empty texts are
    unchanged, and long texts are aligned without truncation.
    """
    if rare_holders < 2:
        raise ValueError("rare_holders must be at least 2")

    def delete_blocks(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), runs.to_pylist(), strict=True)
        return pa.array(
            [row[1] and _delete_blocks(*row, min_block_chars) for row in rows],
            _EDIT_STRUCT,
        )

    has_runs = F.isnotnull(name)
    edited = apply_arrow_kernel(
        delete_blocks, _EDIT_TYPE, F.when(has_runs, to_utf8_bytes("text")), F.col(name)
    )
    result = F.when(has_runs, edited).otherwise(
        F.struct("text", F.array().alias("blocks"))
    )
    return join_result(docs, _find_duplicate_runs(docs, rare_holders), name).withColumn(
        name, result
    )


def remove_copied_lines(
    docs: DataFrame, min_block_chars: int = 20, rare_holders: int = 8
) -> DataFrame:
    """Remove the blocks found by `mark_duplicate_lines`, preserving the input columns.

    Rows left with only whitespace, such as exact duplicates, are dropped. Rows with no duplicate
    blocks, including those with null or empty text, are unchanged.
    """
    temp_col = unique_column_name(docs, "deduplicated")
    marked = mark_duplicate_lines(docs, min_block_chars, temp_col, rare_holders)
    edited = F.expr(f"if(size({temp_col}.blocks) > 0, {temp_col}.text, NULL)")
    return with_edited_text(marked, edited).drop(temp_col)
