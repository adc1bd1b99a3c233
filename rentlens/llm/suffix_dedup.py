"""Exact substring deduplication with a range-partitioned sparse suffix array.

A window is a substring of `min_bytes` bytes in one document. Every byte of a window that also
occurs elsewhere is removed (Lee et al., "Deduplicating Training Data Makes Language Models Better",
2022). Shuffling all suffixes would move hundreds of times the corpus size, so instead:

1. Each window selects the suffix in its first half whose leading bytes hash lowest (Grabowski and
   Raniszewski, "Sampling the suffix array with minimizers", 2015). Equal windows select the same
   minimizer and adjacent ones usually do, so one suffix covers about `min_bytes / 4` windows and
   no match is lost.
2. A suffix's core is its leading half window, which lies inside all the windows that it covers.
   A suffix with a unique core hash cannot match, so bytes are fetched only for the others.
3. These candidates are range-partitioned by their leading bytes, using sampled splitters. Ties are
   broken by position, so a very frequent string is spread over multiple buckets to avoid skew.
4. Each bucket is sorted by multikey quicksort, and equal windows are found from the sort order.
5. Only a bucket's first and last core can extend into an adjacent bucket. Their distinct windows
   are compared across boundaries: first in runs of 16, then byte by byte where a run may match.

Hashes only prune candidates. Every removal is verified by comparing the actual bytes. Longer
windows can reuse the suffixes and the sort: each uses the minimizer of the shortest window that
starts at the same position.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rentlens.llm import ragged
from rentlens.llm.batches import apply_arrow_kernel
from rentlens.llm.corpus import (
    ROW_KEY_TYPE,
    row_key,
    unique_column_name,
    to_utf8_bytes,
    with_edited_text,
    join_result,
)
from rentlens.llm.suffix_sort import find_equal_windows
from rentlens.operators.joins import materialized_lookup_join
from rentlens.sources.scratch import materialize, scratch_folder, scratch_scope

# Windows are sampled in blocks, so that a position fits in 16 bits alongside a 16-bit hash.
_BLOCK_SIZE = 1 << 15
_POSITIONS = np.arange(1 << 16, dtype=np.uint32)
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sentinel core hash for windows that repeat within their document and need no sorting.
_LOCAL_REPEAT_MARKER = -1
_SPLITTER_BYTES = 16
_SUFFIXES_PER_BATCH = 10_000
_RUN_SHIFTS = 16
_MATCH_SCHEMA = pa.schema(
    {
        "window": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "text": pa.binary(),
        "offsets": pa.list_(pa.int32()),
        "overlap": pa.int64(),
    }
)


def _sample_block(
    text: bytes, block_start: int, window: int, max_window: int
) -> np.ndarray:
    """Return a 4-row array, one column per sampled suffix: first and last window, position, core hash."""
    half_window = window // 2
    n_windows = min(_BLOCK_SIZE, len(text) - window + 1 - block_start)
    words = np.ndarray(n_windows + half_window - 1, "<u8", text, block_start, strides=1)
    minimizers = (words * _HASH_MULTIPLIER >> 48).astype(np.uint32) << 16 | _POSITIONS[
        : len(words)
    ]
    covered = 1
    while step := min(covered, half_window - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    bounds = np.concatenate(
        [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [n_windows]]
    )
    positions = block_start + (minimizers[bounds[:-1]] & 0xFFFF).astype(np.int64)
    hashes = [
        xxh3_64_intdigest(text[p : p + window - half_window + 1]) >> 1
        for p in positions.tolist()
    ]
    suffixes = np.array(
        [block_start + bounds[:-1], block_start + bounds[1:] - 1, positions, hashes]
    )
    return (
        suffixes
        if len(set(hashes)) == len(hashes)
        else _collapse_local_repeats(text, suffixes, max_window)
    )


def _collapse_local_repeats(
    text: bytes, suffixes: np.ndarray, window: int
) -> np.ndarray:
    """Keep two suffixes per context, and merge the rest into runs of repeated windows.

    Periodic text yields one suffix per period, which would cost far more than the text itself.
    """
    context_counts, collapsed = Counter(), []
    for first, last, position, core_hash in suffixes.T.tolist():
        context = last - first, text[first : last + window]
        context_counts[context] += 1
        if context_counts[context] <= 2:
            collapsed.append([first, last, position, core_hash])
        elif collapsed[-1][3] == _LOCAL_REPEAT_MARKER:
            collapsed[-1][1] = last
        else:
            collapsed.append([first, last, position, _LOCAL_REPEAT_MARKER])
    return np.array(collapsed).T


def _sample_suffixes(docs: DataFrame, *windows: int) -> DataFrame:
    """Return each sampled suffix's `key`, `place`, `core` and window range, `first` to `last`."""
    min_window = min(windows)
    max_window = max(windows)

    def sample_batch(texts: pa.Array) -> pa.Array:
        blocks, counts = [np.empty((4, 0), np.int64)], []
        for text in texts.to_pylist():
            block_starts = range(0, len(text) - min_window + 1, _BLOCK_SIZE)
            doc_blocks = [
                _sample_block(text, start, min_window, max_window)
                for start in block_starts
            ]
            counts.append(sum(block.shape[1] for block in doc_blocks))
            blocks += doc_blocks
        *positions, core_hashes = np.hstack(blocks)
        fields = [
            *(values.astype(np.int32) for values in positions),
            np.ascontiguousarray(core_hashes),
        ]
        suffixes = pa.StructArray.from_arrays(
            fields, ["first", "last", "place", "core"]
        )
        return ragged.to_lists(suffixes, ragged.lengths_to_offsets(counts))

    schema = "array<struct<first: int, last: int, place: int, core: bigint>>"
    sampled = docs.select(
        row_key(),
        apply_arrow_kernel(sample_batch, schema, to_utf8_bytes("text")).alias("picked"),
    )
    return sampled.selectExpr("key", "inline_outer(picked)").filter("core IS NOT NULL")


def _with_contexts(docs: DataFrame, candidates: DataFrame, window: int) -> DataFrame:
    """Return each candidate suffix with the bytes of its windows, `lead` of which precede it.

    Its last window starts `least_shift` bytes before it. Contexts are truncated at the end of a text.
    """

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ragged.from_binary(batch["text"])
            doc_indices = batch["suffixes"].value_parent_indices().to_numpy()
            suffixes = batch["suffixes"].flatten()
            for chunk_start in range(0, len(doc_indices), _SUFFIXES_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + _SUFFIXES_PER_BATCH)
                first, last, position, core_hash = (
                    field.to_numpy() for field in suffixes[chunk].flatten()
                )
                doc_starts = offsets[doc_indices[chunk]]
                ends = np.minimum(
                    doc_starts + last + window, offsets[doc_indices[chunk] + 1]
                )
                bounds = zip((doc_starts + first).tolist(), ends.tolist(), strict=True)
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(doc_indices[chunk]),
                        "place": position,
                        "core": core_hash,
                        "lead": position - first,
                        "least_shift": position - last,
                        "context": pa.array(
                            [data[a:b].tobytes() for a, b in bounds], pa.binary()
                        ),
                    }
                )

    # Keeping two rows per id and text is enough for duplicate rows to match each other.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    texts = docs.select(row_key(), to_utf8_bytes("text").alias("text")).withColumn(
        "copy_no", row_number
    )
    schema = f"key {ROW_KEY_TYPE}, place int, core bigint, lead int, least_shift int, context binary"
    return (
        texts.filter("copy_no <= 2")
        .join(candidates, "key")
        .mapInArrow(extract_contexts, schema)
    )


def _boundary_runs(
    bucket: pa.Table, shifts_by_row: dict[int, list[int]], window: int
) -> pa.Table:
    """Pack each row's windows at the given shifts, all within one run, into a single output row.

    `text` spans the windows, which start at its `offsets`. `overlap` hashes the bytes common to
    all windows of the run, whether or not this row has them all.
    """
    rows, runs = bucket.take(list(shifts_by_row)), []
    columns = (rows[name].to_pylist() for name in ("place", "lead", "context"))
    for shifts, position, lead, context in zip(
        shifts_by_row.values(), *columns, strict=True
    ):
        overlap_start = lead - shifts[0] // _RUN_SHIFTS * _RUN_SHIFTS
        runs.append(
            {
                "window": window,
                "start": position - shifts[-1],
                "text": context[lead - shifts[-1] : lead - shifts[0] + window],
                "offsets": [shifts[-1] - shift for shift in shifts],
                "overlap": xxh3_64_intdigest(
                    context[overlap_start:][: window - _RUN_SHIFTS + 1]
                )
                >> 1,
            }
        )
    return pa.Table.from_pylist(runs, _MATCH_SCHEMA).add_column(0, "key", rows["key"])


def _search_bucket(bucket: pa.Table, windows: Sequence[int]) -> Iterator[pa.Table]:
    """For each length, yield the first and last core's distinct windows, then the repeated spans."""
    numeric_cols = ("place", "lead", "least_shift", "core")
    positions, leads, min_shifts, core_hashes = (
        bucket[name].to_numpy() for name in numeric_cols
    )
    range_keys = list(
        zip(bucket["head"].to_pylist(), core_hashes.tolist(), strict=True)
    )
    at_boundary = np.isin(core_hashes, [min(range_keys)[1], max(range_keys)[1]])
    null_columns = {
        field.name: pa.nulls(len(bucket), field.type) for field in _MATCH_SCHEMA
    }
    comparisons = find_equal_windows(
        bucket["context"].to_pylist(), leads, min_shifts, windows
    )

    for window, window_comparisons in groupby(
        comparisons, key=lambda comparison: comparison[0]
    ):
        # The windows of one suffix overlap, so its repeated windows form a single span.
        starts, ends = positions.copy(), positions.copy()
        for _, run in groupby(
            window_comparisons, key=lambda comparison: comparison[1] // _RUN_SHIFTS
        ):
            shifts_by_row = defaultdict(list)
            for _, shift, repeated, distinct in run:
                starts[repeated] = positions[repeated] - shift
                ends[repeated] = np.maximum(ends[repeated], starts[repeated] + window)
                for row in distinct[at_boundary[distinct]].tolist():
                    shifts_by_row[row].append(shift)
            if shifts_by_row:
                yield _boundary_runs(bucket, shifts_by_row, window)
        spans = {"window": np.full_like(starts, window), "start": starts, "end": ends}
        yield pa.table({"key": bucket["key"], **null_columns, **spans}).filter(
            starts < ends
        )


def _sort_buckets(
    suffixes: DataFrame, windows: Sequence[int], n_buckets: int
) -> DataFrame:
    """Return repeated spans (`start` to `end`) per `key`, plus `_boundary_runs` with a null `end`."""

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            bucket = pa.Table.from_batches(batches).combine_chunks()
            for matches in _search_bucket(bucket, windows):
                yield from matches.to_batches()

    match_schema = "window int, start int, end int, text binary, offsets array<int>, overlap bigint"
    return (
        suffixes.withColumn(
            "head", F.expr(f"substring(context, lead + 1, {_SPLITTER_BYTES})")
        )
        .repartitionByRange(n_buckets, "head", "core", "key", "place")
        .mapInArrow(sort_bucket, f"key {ROW_KEY_TYPE}, {match_schema}")
    )


def _filter_duplicated(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose value in `column` occurs more than once, however frequent it is."""
    duplicate_values = df.groupBy(column).count().filter("count > 1").select(column)
    return materialized_lookup_join(df, duplicate_values, [column], "inner")


def _find_cross_bucket_spans(runs: DataFrame) -> DataFrame:
    """Return the spans of windows found in multiple buckets. Each bucket emits a window only once."""
    return (
        _filter_duplicated(runs, "overlap")
        .selectExpr("*", "explode(offsets) AS at")
        .selectExpr(
            "key",
            "window",
            "start + at AS start",
            "substr(text, at + 1, window) AS bytes",
        )
        .withColumn("buckets", F.count("*").over(Window.partitionBy("bytes")))
        .filter("buckets > 1")
        .selectExpr("key", "window", "start", "start + window")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans of each window length into sorted `spans` per `key`."""
    window_spec = Window.partitionBy("key", "window").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("key", "window", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("window", "start", "end"))).alias(
                "spans"
            )
        )
    )


def _select_candidate_suffixes(docs: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Per `key`, keep only `suffixes` with a duplicate core and within-document repeats (`echoes`)."""
    result_path = scratch_folder(docs.sparkSession, "wanted")
    suffix_sql = "struct(first, last, place, core)"
    with scratch_scope():
        sampled = materialize(_sample_suffixes(docs, *windows))
        duplicated = _filter_duplicated(
            sampled.filter(f"core <> {_LOCAL_REPEAT_MARKER}"), "core"
        )
        by_key = duplicated.union(
            sampled.filter(f"core = {_LOCAL_REPEAT_MARKER}")
        ).groupBy("key")
        suffixes = F.expr(
            f"collect_set(if(core <> {_LOCAL_REPEAT_MARKER}, {suffix_sql}, NULL)) AS suffixes"
        )
        local_repeats = F.expr(
            f"collect_set(if(core = {_LOCAL_REPEAT_MARKER}, {suffix_sql}, NULL)) AS echoes"
        )
        return materialize(by_key.agg(suffixes, local_repeats), result_path)


def _find_repeated_spans(
    docs: DataFrame, windows: Sequence[int], suffixes_per_bucket: int
) -> DataFrame:
    if not 2 * _SPLITTER_BYTES <= min(windows) <= max(windows) <= 2 * _BLOCK_SIZE:
        raise ValueError(
            f"min_bytes must be from {2 * _SPLITTER_BYTES} to {2 * _BLOCK_SIZE}"
        )
    candidates = _select_candidate_suffixes(docs, windows)
    n_buckets = ceil(
        (candidates.agg(F.sum(F.size("suffixes"))).first()[0] or 1)
        / suffixes_per_bucket
    )
    contexts = _with_contexts(docs, candidates.drop("echoes"), max(windows))
    matches = materialize(_sort_buckets(contexts, windows, n_buckets))
    local_repeats = candidates.select(
        "key", F.inline("echoes"), F.explode(F.lit(windows)).alias("window")
    )
    spans = (
        matches.filter("end IS NOT NULL")
        .select("key", "window", "start", "end")
        .union(_find_cross_bucket_spans(matches.filter("end IS NULL")))
        .union(local_repeats.selectExpr("key", "window", "first", "last + window"))
    )
    return materialize(_merge_spans(spans))


def _remove_spans(text: Column | str, spans: Column, whole_characters: bool) -> Column:
    def remove_from_text(text: bytes, bounds: list[int]) -> bytes:
        segments = (
            text[a:b]
            for a, b in zip([0, *bounds[1::2]], [*bounds[::2], None], strict=True)
        )
        if whole_characters and bounds:
            segments = (
                segment.decode(errors="ignore").encode() for segment in segments
            )
        return b"".join(segments)

    def remove_from_batch(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, texts.to_pylist(), bounds.to_pylist()), pa.binary()
        )

    bounds = F.flatten(
        F.transform(spans, lambda span: F.array(span["start"], span["end"]))
    )
    return apply_arrow_kernel(
        remove_from_batch, "binary", to_utf8_bytes(text), F.coalesce(bounds, F.array())
    )


def mark_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    suffixes_per_bucket: int = 40_000,
    also: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add `repeated_spans` and `kept_bytes` to every row, replacing any columns with these names.

    The spans, from byte `start` up to `end` of the UTF-8 text, are the maximal ranges covered by
    substrings of `min_bytes` bytes that also occur elsewhere: in another row or in the same one,
    including overlaps. Every occurrence is marked, and matches never cross row boundaries.
    `kept_bytes` holds the bytes outside the spans. `also` maps the names of additional span
    columns to their minimum match lengths.

    Null, empty and shorter texts have no spans, and long texts are searched in full. Each row is a
    separate document whatever its id, including null, so duplicate rows match each other. A task
    sorts about `suffixes_per_bucket` suffixes, and needs about `10 * min_bytes` bytes per suffix.
    """
    min_lengths = {"repeated_spans": min_bytes, **(also or {})}
    spans = _find_repeated_spans(
        docs, sorted(set(min_lengths.values())), suffixes_per_bucket
    )

    def select_spans(length: int) -> Column:
        matching = F.filter("repeated_spans", lambda span: span["window"] == length)
        return F.coalesce(
            F.transform(matching, lambda span: span.dropFields("window")), F.array()
        )

    return (
        join_result(docs, spans, "repeated_spans")
        .withColumns(
            {name: select_spans(length) for name, length in min_lengths.items()}
        )
        .withColumn(
            "kept_bytes",
            _remove_spans("text", F.col("repeated_spans"), whole_characters=False),
        )
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, suffixes_per_bucket: int = 40_000
) -> DataFrame:
    """Remove the spans found by `mark_repeats` from the corpus, keeping the same columns.

    A character split by a span boundary is also removed. Rows left with only whitespace are
    dropped. Rows without spans, such as those with a null or empty text, are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    marked = join_result(
        docs, _find_repeated_spans(docs, [min_bytes], suffixes_per_bucket), spans_col
    )
    edited_text = _remove_spans("text", F.col(spans_col), whole_characters=True).cast(
        "string"
    )
    return with_edited_text(marked, F.when(F.isnotnull(spans_col), edited_text)).drop(
        spans_col
    )
