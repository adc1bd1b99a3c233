"""Checksum validation for well-known key and token formats, used to reject false positives."""

import binascii
import string
from base64 import b64decode
from functools import reduce
from hashlib import sha256
from zlib import crc32

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Bech32 generator (BIP 173), and the OpenPGP CRC-24 initial value and polynomial (RFC 4880).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
_CRC24_START = 0xB704CE
_CRC24_POLYNOMIAL = 0x1864CFB


def _decode_base_n(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )


def ends_in_crc32(token: str) -> bool:
    """Check that a `prefix_body` token ends in the six-digit Base62 CRC-32 of the rest of the body."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == crc32(body[:-6].encode())


def is_base58check(key: str) -> bool:
    """Check that a decoded Base58 key ends in the first 4 bytes of its payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    leading_zeros = len(key) - len(key.lstrip(BASE58[0]))
    data = number.to_bytes(leading_zeros + (number.bit_length() + 7) // 8)
    return sha256(sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(key: str) -> bool:
    """Verify the checksum of a Bech32 string: human-readable part (HRP), separator `1`, data."""
    hrp, _, data = key.lower().rpartition("1")
    hrp_bytes, residue = hrp.encode(), 1
    expanded_hrp = [
        *(byte >> 5 for byte in hrp_bytes),
        0,
        *(byte & 31 for byte in hrp_bytes),
    ]
    for value in (*expanded_hrp, *map(BECH32.index, data)):
        high_bits = residue >> 25
        residue = (residue & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            residue ^= term * (high_bits >> bit & 1)
    return residue == 1


def ends_in_crc24(armor: str) -> bool:
    """Check that a Base64 body is followed by `=` and the Base64-encoded CRC-24 of its data."""
    body, _, encoded_crc = armor.rpartition("=")
    try:
        data = b64decode(body)
        expected = b64decode(encoded_crc)
    except binascii.Error:
        return False
    crc = _CRC24_START
    for byte in data:
        crc ^= byte << 16
        for _ in range(8):
            crc = crc << 1 ^ _CRC24_POLYNOMIAL * (crc >> 23)
    return crc.to_bytes(3) == expected
