"""Byte-level BPE token counting with rank-synchronous merging.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. In each vectorized
round, every pre-token merges its lowest-ranked pair, and those with no mergeable pair leave the
active set with their final symbol count. The operator requires no shuffle.
"""

import json
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm import ragged
from rentlens.llm.batches import apply_arrow_kernel
from rentlens.llm.byte_alphabet import bytes_to_token, token_to_bytes
from rentlens.llm.corpus import to_utf8_bytes
from rentlens.llm.pretokens import character_classes, split

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable(NamedTuple):
    """The merge rules of a byte-level BPE vocabulary, stored as arrays."""

    byte_symbols: np.ndarray  # the symbol id of each byte
    pairs: (
        np.ndarray
    )  # `left << 32 | right` for each merge, sorted and followed by a sentinel
    ranks: np.ndarray  # the rank of each entry in `pairs`
    products: np.ndarray  # the merged symbol id, indexed by rank
    joinable: (
        np.ndarray
    )  # for each byte pair, whether any merge crosses the boundary between them
    special_tokens: tuple[str, ...]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's merge rank, or `_NO_MERGE` (above all ranks) if it has none."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], _NO_MERGE
        )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalising or stripping is supported"
        )


def read_merges(path: str | Path) -> MergeTable:
    """Load the merge table from a `.json` file saved by the tokenizers library."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_level(config)
    vocab = config["model"]["vocab"]
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    pairs = np.array(
        [vocab[left] << 32 | vocab[right] for left, right in merges] + [1 << 62]
    )
    order = np.argsort(pairs)
    joinable = np.zeros((256, 256), bool)
    for left, right in merges:
        joinable[tuple(token_to_bytes(left[-1] + right[0]))] = True
    return MergeTable(
        byte_symbols=np.array(
            [vocab[c] for c in bytes_to_token(bytes(range(256)))], np.int32
        ),
        pairs=pairs[order],
        ranks=order.astype(np.int32),
        products=np.array([vocab[left + right] for left, right in merges], np.int32),
        joinable=joinable,
        special_tokens=tuple(token["content"] for token in config["added_tokens"]),
    )


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position, from the left, in each run of adjacent ones (as in "aaaa")."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]


def _count_symbols_after_merges(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Return the symbol count of each non-empty sequence after applying all possible merges."""
    symbol_counts = lengths.copy()
    active = np.arange(len(lengths))
    # The merge rank of each symbol paired with the next one in its sequence.
    ranks = table.rank_of(symbols, np.roll(symbols, -1))
    while len(active):
        offsets = ragged.lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = _NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        can_merge = min_ranks != _NO_MERGE
        sequence_ids = ragged.segment_ids(offsets)
        keep_mask = can_merge[sequence_ids]

        positions = _drop_overlaps(
            np.flatnonzero(keep_mask & (ranks == min_ranks[sequence_ids]))
        )
        symbols[positions] = table.products[ranks[positions]]
        ranks[positions] = -1
        keep_mask[positions + 1] = False
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        lengths = (
            lengths - np.bincount(sequence_ids[positions], minlength=len(lengths))
        )[can_merge]
        active = active[can_merge]
        symbol_counts[active] = lengths

        merged = np.flatnonzero(ranks < 0)
        stale = np.concatenate([merged - 1, merged])
        ranks[stale] = table.rank_of(
            symbols[stale], symbols.take(stale + 1, mode="wrap")
        )
    return symbol_counts


def count_batch(
    texts: pa.Array, table: MergeTable, char_classes: np.ndarray
) -> np.ndarray:
    """Count the tokens in each UTF-8 text."""
    passages = texts
    text_offsets = np.arange(len(texts) + 1)
    if table.special_tokens:
        longest_first = sorted(table.special_tokens, key=len, reverse=True)
        split_texts = pc.split_pattern_regex(
            texts.cast(pa.large_string()), "|".join(map(re.escape, longest_first))
        )
        passages = split_texts.flatten()
        text_offsets = split_texts.offsets.to_numpy()
    pretokens = split(passages, char_classes)

    # Split long pre-tokens at boundaries that no merge can cross, to reduce the number of rounds.
    data, offsets = ragged.from_binary(pretokens.distinct)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~table.joinable[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    symbol_counts = _count_symbols_after_merges(
        table.byte_symbols[data], np.diff(boundaries), table
    )

    tokens_per_pretoken = ragged.segment_sums(
        symbol_counts, np.searchsorted(boundaries, offsets)
    )
    tokens_per_passage = ragged.segment_sums(
        tokens_per_pretoken[pretokens.index], pretokens.offsets
    )
    return (
        ragged.segment_sums(tokens_per_passage, text_offsets)
        + np.diff(text_offsets)
        - 1
    )


def token_count(text: Column | str, table: MergeTable) -> Column:
    """Count the tokens in the full text, matching the tokenizers library's default behaviour.

    A special token in the text counts as one token, and none are added. Null and "" return 0.
    """
    char_classes = character_classes()

    def merge_and_count(texts: pa.Array) -> pa.Array:
        return pa.array(count_batch(texts, table, char_classes))

    return apply_arrow_kernel(merge_and_count, "bigint", to_utf8_bytes(text))


def count_tokens(docs: DataFrame, table: MergeTable, limit: int = 512) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) to every row.

    Texts are never truncated, and a null text counts as empty. Rows are processed independently,
    so null ids and duplicates need no special handling. Columns with these names are replaced.
    """
    counts = {
        "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"),
        "n_tokens": token_count("text", table),
    }
    return docs.withColumns(counts).withColumn("over_limit", F.col("n_tokens") > limit)
