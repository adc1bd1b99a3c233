"""Feature extraction for the quality classifier: text statistics, hashed words and metadata."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentlens.llm import ragged
from rentlens.llm.factorization import SparseRows
from rentlens.llm.pretokens import LETTER, NUMBER, OTHER, byte_classes, split_bytes

# Every row starts with a bias term and the text statistics. Hashed feature indices follow them.
N_DENSE = 15


def _repeated_line_share(text: bytes) -> float:
    lines = text.split(b"\n")
    return (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(text), 1)


def _count_distinct_trigrams(
    word_ids: np.ndarray, row_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    in_same_text = row_ids[:-2] == row_ids[2:]
    hashes = (word_ids[:-2] * 1_000_003 + word_ids[1:-1]) * 1_000_003 + word_ids[
        2:
    ] & 0xFFFFFFFF
    sorted_keys = np.sort((row_ids[2:] << 32 | hashes)[in_same_text])
    return np.bincount(
        sorted_keys[np.diff(sorted_keys, prepend=-1) > 0] >> 32, minlength=n_texts
    )


def describe(
    texts: pa.Array, metadata: pa.Array, class_table: np.ndarray, n_hashed: int
) -> SparseRows:
    """Extract sparse features from full UTF-8 texts and their lists of metadata hashes.

    Words are lower-cased pre-tokens, including runs of punctuation. Each is weighted by the square
    root of its relative term frequency, so texts have equal weight regardless of length.
    """
    n_texts, (data, offsets) = len(texts), ragged.from_binary(texts)
    class_ids = byte_classes(data, class_table)
    distinct, index, word_offsets = split_bytes(data, offsets, class_ids)
    normalized_words = pc.utf8_lower(
        pc.utf8_trim_whitespace(distinct.cast(pa.string()))
    )
    hashes = np.fromiter(
        map(crc32, normalized_words.cast(pa.binary()).to_pylist()), np.int64
    )
    word_ids = (hashes % n_hashed)[index]
    word_row_ids = ragged.segment_ids(word_offsets)
    term_keys, counts = np.unique(
        word_row_ids * n_hashed + word_ids, return_counts=True
    )
    term_row_ids, term_ids = np.divmod(term_keys, n_hashed)

    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(np.diff(word_offsets), 1)
    term_freqs = counts / n_words[term_row_ids]

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return ragged.segment_sums(mask, offsets, np.int32) / n_bytes

    dense = [
        np.ones(n_texts),
        np.log(n_bytes),
        1 / np.sqrt(n_words),
        np.log(n_bytes / n_words),
        byte_fraction(class_ids == LETTER),
        byte_fraction(class_ids == NUMBER),
        byte_fraction(class_ids == OTHER),
        byte_fraction((data >= ord("A")) & (data <= ord("Z"))),
        byte_fraction(data >= 0x80),
        byte_fraction(data == ord("\n")),
        byte_fraction(data == ord(".")),
        np.bincount(term_row_ids, minlength=n_texts) / n_words,
        np.sqrt(np.bincount(term_row_ids, term_freqs**2, minlength=n_texts)),
        1
        - np.minimum(
            (_count_distinct_trigrams(word_ids, word_row_ids, n_texts) + 2) / n_words, 1
        ),
        np.fromiter(map(_repeated_line_share, texts.to_pylist()), float),
    ]
    meta_hashes, meta_offsets = ragged.from_lists(metadata)
    row_ids = np.concatenate(
        [
            np.arange(n_texts).repeat(N_DENSE),
            term_row_ids,
            ragged.segment_ids(meta_offsets),
        ]
    )
    feature_ids = [
        np.tile(np.arange(N_DENSE), n_texts),
        N_DENSE + term_ids,
        N_DENSE + meta_hashes % n_hashed,
    ]
    values = [
        np.column_stack(dense).ravel(),
        np.sqrt(term_freqs),
        np.ones(len(meta_hashes)),
    ]
    order = np.argsort(row_ids, kind="stable")
    return SparseRows(
        np.concatenate(feature_ids, dtype=np.int32)[order],
        np.concatenate(values, dtype=np.float32)[order],
        ragged.lengths_to_offsets(np.bincount(row_ids, minlength=n_texts)),
    )
