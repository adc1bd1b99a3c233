r"""Vectorised pre-tokenization of text batches for byte-level BPE.

The output matches the standard split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a position is a token boundary depends only on the neighbouring characters, so a few array
operations find all boundaries in a batch, without creating a Python object per match.
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from rentlens.llm import ragged

OTHER, LETTER, NUMBER, SPACE = range(4)
# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Unicode has letters, numbers and whitespace only in its first four planes.
_CODE_POINTS = 0x40000


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens.

    Text `i` consists of `distinct[j]` for each `j` in `index[offsets[i]:offsets[i + 1]]`.
    """

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


@cache
def character_classes() -> np.ndarray:
    """Return the class of each code point, using the tokenizers library's Unicode version."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, _CODE_POINTS)]))
    class_table = np.full(_CODE_POINTS, OTHER, np.uint8)
    for class_id, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        runs = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            characters
        )
        class_table[[ord(character) for run, _ in runs for character in run]] = class_id
    return class_table


def byte_classes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    class_ids = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    lead_pos = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_pos] >= 0xE0) + (data[lead_pos] >= 0xF0)
    code_points = data[lead_pos] & (0x7F >> widths)
    for i in (1, 2, 3):
        has_more = widths > i
        code_points[has_more] = (
            code_points[has_more] << 6 | data[lead_pos[has_more] + i] & 0x3F
        )
    class_ids[ragged.concat_ranges(lead_pos, widths)] = np.repeat(
        class_table.take(code_points, mode="clip"), widths
    )
    return class_ids


def _find_boundaries(
    data: np.ndarray, offsets: np.ndarray, class_ids: np.ndarray
) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True

    # Split off the last character of a whitespace run unless it ends the text. An ASCII space
    # then prefixes the next pre-token; any other whitespace character becomes its own pre-token.
    is_space = class_ids == SPACE
    run_ends = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]) + 1
    is_boundary[1:-1] |= class_ids[1:] != class_ids[:-1]
    last_char_pos = run_ends - 1
    while (is_continuation := data[last_char_pos] & 0xC0 == 0x80).any():
        last_char_pos -= is_continuation
    is_boundary[last_char_pos] = True
    is_boundary[run_ends[data[last_char_pos] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    text_ends = offsets[np.searchsorted(offsets, apostrophes, "right")]
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < text_ends]
        for i, byte in enumerate(suffix, 1):
            matches = matches[data[matches + i] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_boundary)


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, class_ids: np.ndarray
) -> Pretokens:
    """Split ragged UTF-8 texts into pre-tokens, given their `byte_classes`."""
    boundaries = _find_boundaries(data, offsets, class_ids)
    encoded = ragged.to_binary(data, boundaries).dictionary_encode()
    return Pretokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def split(texts: pa.Array, class_table: np.ndarray) -> Pretokens:
    """Split UTF-8 texts into pre-tokens, dictionary-encoded so later steps process each only once."""
    data, offsets = ragged.from_binary(texts)
    return split_bytes(data, offsets, byte_classes(data, class_table))
