"""Detect and redact passwords, keys and tokens in text, in a map-only pass with no shuffle.

1. One Aho-Corasick automaton searches for the keywords of all rules in a single pass over a text.
2. Each rule's regular expression is evaluated only at its keyword hits, anchored at the hit.
3. For formats with an embedded checksum, a match is accepted only if the checksum is valid.

The automaton scans a normalised copy of the text, lower-cased and with every hexadecimal digit
mapped to `0`. This gives even a bare digest a keyword: a run of zeros. Normalisation can add
false-positive hits, but never causes false negatives.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.batches import apply_arrow_kernel
from rentlens.llm.checksums import (
    BASE58,
    BECH32,
    ends_in_crc24,
    ends_in_crc32,
    is_base58check,
    is_bech32,
)
from rentlens.llm.corpus import to_utf8_bytes

_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)
_SPAN_STRUCT = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "secret_start": pa.int32(),
    }
)
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, secret_start: int>>"


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret.

    Every match of `pattern` must begin with one of the `keywords`. The `secret` capture group, or
    the whole match if there is none, must have at least `min_length` characters and pass the
    `checksum`. Character classes and case folding are ASCII-only.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None


class Span(NamedTuple):
    """A match, in code point offsets. Text before `secret_start` is context, such as a key name."""

    kind: str
    start: int
    end: int
    secret_start: int


# Password assignments, cloud access key ids and long digests, which are detected by pattern alone.
PATTERN_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), "[0-9a-f]+", min_length=24),
)
# Published access token and private key formats that include a checksum.
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        checksum=ends_in_crc32,
    ),
    SecretRule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", checksum=ends_in_crc32),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        f"[xyz]prv[{BASE58}]{{107}}",
        checksum=is_base58check,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        checksum=is_bech32,
    ),
    SecretRule(
        "pgp",
        ("-----BEGIN PGP PRIVATE",),
        r"-----BEGIN PGP PRIVATE KEY BLOCK-----\s++(?:\w++: .{0,200}+\s++)*+"
        r"(?P<secret>[A-Za-z0-9+/\s]++={0,2}\s*=[A-Za-z0-9+/]{4})",
        checksum=ends_in_crc24,
    ),
)
RULES = PATTERN_RULES + CHECKSUM_RULES


def _normalize_for_keywords(text: str) -> str:
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()


class SecretScanner:
    """Scans text using a keyword automaton and the compiled patterns of a set of rules."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        if not rules or not all(rule.keywords and all(rule.keywords) for rule in rules):
            raise ValueError(
                "a scan needs rules, and every rule keywords that are not empty"
            )
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalize_for_keywords(keyword)].add(rule_id)
        self.automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), rule_ids))
        self.automaton.make_automaton()

    def scan(self, text: str) -> list[Span]:
        """Return the secret spans in `text`, sorted by start offset and then by rule order."""
        hits = defaultdict(list)
        for last_pos, (length, rule_ids) in self.automaton.iter(
            _normalize_for_keywords(text)
        ):
            for rule_id in rule_ids:
                hits[rule_id].append(last_pos + 1 - length)
        spans = (
            span
            for i in sorted(hits)
            for span in self._confirm(i, text, sorted(hits[i]))
        )
        return sorted(spans, key=lambda span: span.start)

    def _confirm(self, rule_id: int, text: str, hits: Iterable[int]) -> Iterator[Span]:
        rule = self.rules[rule_id]
        pattern = self.patterns[rule_id]
        prev_end = 0
        group = pattern.groupindex.get("secret", 0)
        for start in hits:
            if start < prev_end or not (match := pattern.match(text, start)):
                continue
            # A match that fails the checksum must not hide a valid token that starts inside it.
            if rule.checksum is None or rule.checksum(match[group]):
                prev_end = match.end()
                if len(match[group]) >= rule.min_length:
                    yield Span(rule.kind, start, match.end(), match.start(group))

    def redact(self, text: str, mask: str) -> str:
        """Replace each secret, or each run of overlapping secrets, with a single `mask`."""
        segments, cursor = [], 0
        for start, end in sorted(
            (span.secret_start, span.end) for span in self.scan(text)
        ):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]])


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, output_col: str = "secrets"
) -> DataFrame:
    """Add or replace `output_col` with the array of `Span`s found in each text.

    Each rule takes its leftmost non-overlapping matches, then drops those that are too short.
    Spans of different kinds may overlap. They are sorted by start offset, then by rule order.
    Null and empty texts have no spans, and long texts are scanned in full. Only `text` is read, so
    duplicate rows get the same spans, and nulls in other columns have no effect.
    """
    scanner = SecretScanner(rules)

    def scan_texts(texts: pa.Array) -> pa.Array:
        spans = [scanner.scan(text.decode()) for text in texts.to_pylist()]
        return pa.array(spans, pa.list_(_SPAN_STRUCT))

    return docs.withColumn(
        output_col, apply_arrow_kernel(scan_texts, _SPANS_TYPE, to_utf8_bytes("text"))
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "<secret>"
) -> DataFrame:
    """Replace every secret detected by `find_secrets` with `mask`, keeping the same columns.

    Key names in assignments are preserved. No rows are dropped, and null text stays null.
    """
    scanner = SecretScanner(rules)

    def redact_texts(texts: pa.Array) -> pa.Array:
        masked = [scanner.redact(text.decode(), mask) for text in texts.to_pylist()]
        return pa.array(masked, pa.string())

    redacted = apply_arrow_kernel(redact_texts, "string", to_utf8_bytes("text"))
    return docs.withColumn("text", F.when(F.isnotnull("text"), redacted))
