"""Mapping between bytes and the printable characters used in byte-level vocabularies."""

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_TO_CHARACTER = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)}
_TO_BYTE = {character: byte for byte, character in _TO_CHARACTER.items()}


def bytes_to_token(token: bytes) -> str:
    """Convert a token's raw bytes to its vocabulary string."""
    return token.decode("latin-1").translate(_TO_CHARACTER)


def token_to_bytes(token: str) -> bytes:
    """Convert a vocabulary string back to raw bytes."""
    return token.translate(_TO_BYTE).encode("latin-1")
