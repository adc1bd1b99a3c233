"""Exact counts of the frequent phrases (word n-grams) in a corpus.

Most phrases occur once, and shuffling them all would move ten times the corpus size. A phrase can
only be frequent if its subphrases are, so bigrams, and then trigrams built from frequent bigrams,
are first counted by hash. Frequent hashes are recorded in a fixed-size bitset prefilter, and only
phrases that pass it are converted to strings and counted. Hash collisions or a saturated prefilter
cause false positives, which cost time but do not affect the counts.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rentlens.llm import ragged
from rentlens.llm.corpus import to_utf8_bytes
from rentlens.sources.scratch import materialize

_IN_WORD, _SPACE, _STOP = range(3)
_BYTE_CLASSES = bytes(
    _STOP if byte in b".,;:!?\n\v\f\r" else _SPACE if byte in b" \t" else _IN_WORD
    for byte in range(256)
)
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Longer phrases skip the hash pass, since few are rare when all their trigrams are frequent.
_MAX_PREFILTER_WORDS = 3
_HASH_BITS = 48
_SLICE_BYTES = 3 << 20


def _dictionary_encode(strings: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct strings, plus each input string's dictionary index and hash."""
    encoded = strings.dictionary_encode()
    dictionary = encoded.dictionary
    indices = encoded.indices.to_numpy()
    hashes = map(xxh3_64_intdigest, dictionary.to_numpy(zero_copy_only=False))
    return (
        dictionary.cast(pa.string()),
        indices,
        np.fromiter(hashes, np.uint64)[indices],
    )


class _WordBatch:
    """Tokenized texts stored as parallel arrays. Each text must end with a phrase delimiter."""

    def __init__(self, rows: pa.RecordBatch):
        data, offsets = ragged.from_binary(rows["text"])
        lowercased = data.tobytes().lower()
        byte_classes = np.frombuffer(lowercased.translate(_BYTE_CLASSES), np.uint8)
        in_word = byte_classes == _IN_WORD
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        word_bytes = np.frombuffer(lowercased, np.uint8)[in_word]
        words = ragged.to_binary(word_bytes, ragged.lengths_to_offsets(ends - starts))
        self.vocabulary, self.ids, self.hashes = _dictionary_encode(words)

        n_words = np.diff(np.searchsorted(starts, offsets))
        self.groups, group_ids, seeds = _dictionary_encode(
            rows["group"].cast(pa.binary())
        )
        self.group_ids = group_ids.repeat(n_words)
        self.seeds = seeds.repeat(n_words)
        self.after_stop = np.zeros(len(starts) + 1, bool)
        self.after_stop[
            np.searchsorted(starts, np.flatnonzero(byte_classes == _STOP))
        ] = True

    def phrases(
        self, max_words: int, prefilters: dict[int, np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate phrase positions and hashes for each length from 1 to `max_words`."""
        positions = np.arange(len(self.ids))
        state = self.seeds
        for length in range(1, max_words + 1):
            if length > 1:
                extendable = np.flatnonzero(
                    (np.diff(positions) == 1) & ~self.after_stop[positions[1:]]
                )
                positions = positions[extendable]
                state = state[extendable]
            state = (
                state ^ state >> 29 ^ self.hashes[positions + length - 1]
            ) * _HASH_MULTIPLIER
            hashes = (state >> 64 - _HASH_BITS).view(np.int64)
            if (bitset := prefilters.get(length)) is not None:
                hits = np.flatnonzero(
                    bitset[(hashes >> 6) % len(bitset)] >> (hashes & 63) & 1
                )
                positions = positions[hits]
                state = state[hits]
                hashes = hashes[hits]
            yield positions, hashes

    def count(self, positions: np.ndarray, length: int) -> pa.Table:
        """Count the `length`-word phrases at `positions` per group and decode them to strings."""
        keys = {f"word_{i}": self.ids[positions + i] for i in range(length)}
        encoded = pa.table({"group": self.group_ids[positions], **keys})
        grouped = encoded.group_by(encoded.column_names, use_threads=False)
        counts = grouped.aggregate([([], "count_all")])
        words = [self.vocabulary.take(counts[name]) for name in keys]
        phrases = (
            pc.binary_join_element_wise(*words, " ")
            if words
            else pa.repeat("", len(counts))
        )
        groups = self.groups.take(counts["group"])
        return pa.table(
            {"group": groups, "phrase": phrases, "count": counts["count_all"]}
        )


def _iter_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_WordBatch]:
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _SLICE_BYTES
        )
        for start, end in pairwise(
            [*np.unique(slice_ids, return_index=True)[1], len(batch)]
        ):
            yield _WordBatch(batch[start:end])


def _build_prefilter(
    texts: DataFrame,
    length: int,
    prefilters: dict[int, np.ndarray],
    min_count: int,
    n_longs: int,
) -> np.ndarray:
    """Build a bitset with the bit set for every frequent phrase of `length` words."""

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _iter_word_batches(batches):
            *_, (_, hashes) = words.phrases(length, prefilters)
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch({"hash": unique_hashes, "count": counts})

    bitmasks = materialize(
        texts.mapInArrow(count_hashes, "hash bigint, count bigint")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
        .groupBy(F.expr(f"hash DIV 64 % {n_longs} AS place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(hash % 64))) AS bits"))
    ).toArrow()
    bitset = np.zeros(n_longs, np.int64)
    bitset[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitset


def count_phrases(
    docs: DataFrame,
    group: Column,
    max_words: int,
    min_count: int,
    prefilter_bytes: int = 8 << 20,
) -> DataFrame:
    """Count phrases of up to `max_words` words that occur at least `min_count` times in a `group`.

    Only A-Z are lowercased. Words are split on spaces and tabs, and phrases never span a line break
    or any of `.,;:!?`. Overlapping occurrences are all counted. The empty phrase is counted once
    per word, so its `count` is the group's total word count.

    Null and empty texts have no words, long texts are not truncated, and duplicate rows are all
    counted. A null group becomes the empty string. Tasks receive two prefilters of
    `prefilter_bytes` bytes each, which work best with at least one byte per frequent bigram.
    """
    if max_words < 1 or min_count < 1 or prefilter_bytes < 8:
        raise ValueError(
            "max_words and min_count must be positive, and sieve_bytes at least 8"
        )
    texts = docs.select(
        F.make_valid_utf8(F.coalesce(group.cast("string"), F.lit(""))).alias("group"),
        F.concat(to_utf8_bytes("text"), F.lit(b".")).alias("text"),
    )
    prefilters = {}
    for length in range(2, min(max_words, _MAX_PREFILTER_WORDS) + 1):
        prefilters[length] = _build_prefilter(
            texts, length, prefilters, min_count, prefilter_bytes // 8
        )

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _iter_word_batches(batches):
            yield from words.count(np.arange(len(words.ids)), 0).to_batches()
            for length, (positions, _) in enumerate(
                words.phrases(max_words, prefilters), 1
            ):
                yield from words.count(positions, length).to_batches()

    return materialize(
        texts.mapInArrow(count_candidates, "group string, phrase string, count bigint")
        .groupBy("group", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
