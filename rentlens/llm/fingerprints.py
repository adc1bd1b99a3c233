"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007), using only SQL functions.

A sketch is the sorted array of a text's `size` smallest distinct shingle hashes, which is a uniform
sample of its shingles. With fewer shingles than that, it holds them all and estimates are exact.
Sketching is a column expression and needs no shuffle. Only compare sketches with the same settings.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.corpus import unique_column_name

_HASH_RANGE = 2.0**63
_PART_SHINGLES = 4096


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` reuses it."""
    return F.transform(F.array(value), body)[0]


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds `size`-hash sketches of `shingle_words`-word shingles. Error is O(1 / sqrt(size))."""

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.size < 2 or self.shingle_words < 1:
            raise ValueError("size must be at least 2, and shingle_words at least 1")

    def sketch(self, text: Column | str) -> Column:
        """Compute a text's sketch in chunks, to avoid sorting all of a long text's hashes at once.

        The text is lowercased and split on ASCII whitespace. A text with fewer than `shingle_words`
        words forms a single shingle. Null text or text with no words gives an empty sketch.
        """
        empty = F.array().cast("array<bigint>")

        def sketch_words(words: Column) -> Column:
            last_pos = F.greatest(F.size(words) - self.shingle_words, F.lit(0))

            def hash_shingle(pos: Column) -> Column:
                shingle = (
                    F.get(words, pos + offset) for offset in range(self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

            def add_chunk(acc: Column, start: Column) -> Column:
                positions = F.sequence(
                    start, F.least(start + _PART_SHINGLES - 1, last_pos)
                )
                return self.merge(acc, F.transform(positions, hash_shingle))

            starts = F.sequence(F.lit(0), last_pos, F.lit(_PART_SHINGLES))
            return F.when(
                F.size(words) > 0, F.aggregate(starts, empty, add_chunk)
            ).otherwise(empty)

        words = F.array_remove(F.split(F.lower(text), r"\s"), "")
        return _bind_once(
            F.transform(words, lambda word: F.xxhash64(word)), sketch_words
        )

    def merge(self, a: Column, b: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles.

        Merging the sketches of chunks that overlap by `shingle_words - 1` words gives the sketch
        of the full text.
        """
        return F.slice(F.sort_array(F.array_union(a, b)), 1, self.size)

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Group by `keys` and merge the sketches in each group, including groups with null keys.

        Each task emits only its `size` smallest hashes per group, regardless of group size.
        """
        rank_col = unique_column_name(df, "rank")
        window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(sketch_col))
        return (
            df.select(*keys, F.explode_outer(sketch_col).alias(sketch_col))
            .distinct()
            .withColumn(rank_col, F.row_number().over(window))
            .filter(F.col(rank_col) <= self.size)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(sketch_col)).alias(sketch_col))
        )

    def resemblance(self, a: Column, b: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets, or return 1 if both are empty."""

        def estimate_jaccard(sample: Column) -> Column:
            shared = F.array_intersect(F.array_intersect(a, b), sample)
            return F.when(F.size(sample) == 0, 1.0).otherwise(
                F.size(shared) / F.size(sample)
            )

        return _bind_once(self.merge(a, b), estimate_jaccard)

    def containment(self, a: Column, b: Column) -> Column:
        """Estimate the fraction of `a`'s shingles contained in `b`, or return 1 if `a` is empty.

        If sketch `b` is full, only hashes up to its maximum can be checked against it. The result
        is null if `a` has no hash in that range, as can happen when the second text is much longer.
        """
        in_range = F.filter(
            a, lambda h: F.coalesce(h <= F.get(b, self.size - 1), F.lit(True))
        )
        fraction = F.try_divide(F.size(F.array_intersect(a, b)), F.size(in_range))
        return F.when(F.size(a) == 0, 1.0).otherwise(fraction)

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        estimate = F.try_divide(
            F.lit((self.size - 1) * _HASH_RANGE), F.get(sketch, self.size - 1)
        )
        return F.greatest(estimate, F.size(sketch).cast("double"))


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def from_hex(fingerprint: Column) -> Column:
    """Decode a sketch encoded by `to_hex`."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda h: F.conv(h, 16, 10).cast("bigint"))


def fingerprint_documents(
    docs: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Add `sketch`, its hex `fingerprint` and the estimated `n_shingles` to every row.

    Identical texts get identical fingerprints, and long texts are not truncated. Null, empty and
    blank texts get an empty sketch, the fingerprint "" and zero shingles. Rows are sketched
    independently, so null ids and duplicate rows need no special handling. Existing columns with
    these three names are overwritten.
    """
    sketch = F.col("sketch")
    return docs.withColumn("sketch", sketcher.sketch("text")).withColumns(
        {"fingerprint": to_hex(sketch), "n_shingles": sketcher.distinct_count(sketch)}
    )
