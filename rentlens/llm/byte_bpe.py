"""Byte-level BPE encoding with the tokenizers library, and decoding via the byte mapping.

Each task encodes the distinct pre-tokens in its Arrow batches once, then assembles each text's ids
and offsets from the cached results. Neither encoding nor decoding requires a shuffle.
"""

import base64
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models
from tokenizers.pre_tokenizers import ByteLevel

from rentlens.llm import ragged
from rentlens.llm.batches import apply_arrow_kernel
from rentlens.llm.byte_alphabet import bytes_to_token, token_to_bytes
from rentlens.llm.corpus import to_utf8_bytes
from rentlens.llm.pretokens import character_classes, split

_TOKENS_TYPE = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"
_PRETOKENS_PER_CALL = 4096


def load_tiktoken_tokenizer(path: str | Path) -> Tokenizer:
    """Load a `.tiktoken` file as a tokenizer that matches tiktoken with no special tokens.

    Rank files do not list merges, so they are derived: two tokens merge if their concatenation is
    a token, at that token's rank. A pre-token already in the vocabulary is encoded as one token.
    """
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    ranks = {
        bytes_to_token(base64.b64decode(token)): int(rank) for token, _, rank in lines
    }
    merges = [
        (token[:split_idx], token[split_idx:])
        for token in sorted(ranks, key=ranks.get)
        for split_idx in range(1, len(token))
        if token[:split_idx] in ranks and token[split_idx:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


class BatchEncoder:
    """Encodes Arrow batches with a pre-token cache, calling the tokenizer only on cache misses.

    The cache is cleared once it exceeds `memory_tokens` tokens. This does not affect the output.
    """

    def __init__(self, tokenizer: Tokenizer, memory_tokens: int = 2_000_000):
        pre_tokenizer = tokenizer.pre_tokenizer
        is_regex_byte_level = (
            isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        )
        if (
            not is_regex_byte_level
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
        ):
            raise ValueError("only byte-level BPE without normalising is supported")
        # Reuse the model for pre-tokenized input, applying only the byte mapping and BPE merges.
        self.merger = Tokenizer(tokenizer.model)
        self.merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.classes = character_classes()
        self.memory_tokens = memory_tokens
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.counts = np.empty(0, np.int64)
        # Shape (3, n_tokens): each token's id, and its start and end offsets in its pre-token.
        self.tokens = np.empty((3, 0), np.int32)

    def _places(self, pretokens: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct pre-token, encoding and caching any misses."""
        indices = pc.index_in(pretokens, self.known).fill_null(-1).to_numpy().copy()
        uncached = pretokens.filter(indices < 0)
        indices[indices < 0] = len(self.known) + np.arange(len(uncached))
        counts, tokens = [self.counts], [self.tokens]
        for start in range(0, len(uncached), _PRETOKENS_PER_CALL):
            words = uncached[start : start + _PRETOKENS_PER_CALL].to_pylist()
            encoding = self.merger.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.fromiter(
                chain.from_iterable(encoding.offsets), np.int32
            ).reshape(-1, 2)
            tokens.append(np.vstack([encoding.ids, offsets.T], dtype=np.int32))
            counts.append(np.bincount(encoding.word_ids, minlength=len(words)))
        self.known = pa.concat_arrays([self.known, uncached])
        self.counts, self.tokens = np.concatenate(counts), np.hstack(tokens)
        return indices

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode each UTF-8 text as a struct of token `ids`, `starts` and `ends`."""
        if self.tokens.shape[1] > self.memory_tokens:
            self._forget()
        pretokens, inverse, text_offsets = split(texts, self.classes)
        pretokens = pretokens.cast(pa.string())
        cache_indices = self._places(pretokens)[inverse]
        lengths = self.counts[cache_indices]
        token_indices = ragged.concat_ranges(
            ragged.lengths_to_offsets(self.counts)[cache_indices], lengths
        )
        fields = self.tokens.take(token_indices, axis=1)

        char_offsets = ragged.lengths_to_offsets(
            pc.utf8_length(pretokens).to_numpy()[inverse]
        )
        pretoken_starts = char_offsets[:-1] - np.repeat(
            char_offsets[text_offsets[:-1]], np.diff(text_offsets)
        )
        fields[1:] += np.repeat(pretoken_starts.astype(np.int32), lengths)
        offsets = ragged.lengths_to_offsets(lengths)[text_offsets]
        list_arrays = [ragged.to_lists(values, offsets) for values in fields]
        return pa.StructArray.from_arrays(list_arrays, ["ids", "starts", "ends"])


def token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup array from token id to raw bytes, with nulls for unused ids."""
    tokens = {
        i: token_to_bytes(token) for token, i in tokenizer.get_vocab(False).items()
    }
    tokens |= {
        i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()
    }
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())


def decode_batch(id_lists: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes, skipping null and unknown ids."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary))))
    data, offsets = ragged.from_binary(tokens.fill_null(b""))
    list_offsets = ragged.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    return ragged.to_binary(data, offsets[list_offsets])


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize `text` into `tokens`, a struct of the arrays `ids`, `starts` and `ends`.

    Token `i` spans the code points `text[starts[i]:ends[i]]`, so tokens that share a character
    overlap. Special tokens are neither added nor recognized. Text is never truncated, and null or
    empty text produces empty arrays. Rows are encoded independently, so null ids and duplicate
    rows need no special handling. An existing `tokens` column is overwritten.
    """
    encoder = BatchEncoder(tokenizer)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return encoder.encode(texts)

    return docs.withColumn(
        "tokens", apply_arrow_kernel(encode_texts, _TOKENS_TYPE, to_utf8_bytes("text"))
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "tokens.ids"
) -> DataFrame:
    """Decode a column of token id arrays, adding or overwriting `decoded_bytes` and `decoded_text`.

    Token bytes are concatenated before UTF-8 decoding, which restores characters split across
    tokens. If the ids start or end mid-character, the bytes are still exact and the text contains
    U+FFFD. A null array decodes as empty; null and unknown ids are skipped.
    """
    vocabulary = token_bytes(tokenizer)

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return decode_batch(id_lists, vocabulary)

    decoded = df.withColumn(
        "decoded_bytes", apply_arrow_kernel(decode_ids, "binary", F.col(ids_col))
    )
    return decoded.withColumn(
        "decoded_text", F.expr("make_valid_utf8(string(decoded_bytes))")
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one Python worker, using less memory than `encode` then `decode`.

    Adds or overwrites the struct column `round_trip`. `packed_ids` holds the token ids as
    little-endian uint32, the format training data loaders read, and `decoded_bytes` holds the
    decoded result. Edge cases are handled as in `encode`.
    """
    encoder = BatchEncoder(tokenizer)
    vocabulary = token_bytes(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        id_lists = encoder.encode(texts).field("ids")
        ids, offsets = ragged.from_lists(id_lists)
        packed = ragged.to_binary(ids.astype("<u4").view(np.uint8), 4 * offsets)
        fields = [packed, decode_batch(id_lists, vocabulary)]
        return pa.StructArray.from_arrays(fields, ["packed_ids", "decoded_bytes"])

    return_type = "struct<packed_ids: binary, decoded_bytes: binary>"
    return docs.withColumn(
        "round_trip",
        apply_arrow_kernel(encode_and_decode, return_type, to_utf8_bytes("text")),
    )
