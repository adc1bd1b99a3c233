"""Secret scanning tests. All passwords, keys and tokens here are fake and grant no access."""

import re
from base64 import b64encode
from hashlib import sha256
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm import checksums, queries
from rentlens.llm.secret_scan import (
    SecretScanner,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows

SCANNER = SecretScanner()
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    *("password", "PassWD", "secret", "token", "API_KEY", "apikey"),
    *("to\N{KELVIN SIGN}en", "ſecret"),
    *(
        "AKIA",
        "akia",
        "ABCDEFGH",
        "0123456789ab",
        "ABCDEF012345",
        "x",
        "ñ",
        "🙂",
        *"=:\"' \n",
    ),
]


def find_spans_by_regex(text: str) -> list[tuple]:
    """Return the spans found by searching the full text with each pattern."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, length: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base]
        for exponent in reversed(range(length))
    )


def make_token(prefix: str) -> str:
    body = "MadeUpForTheTest".ljust(30, "X")
    return prefix + body + encode_base_n(crc32(body.encode()), checksums.BASE62, 6)


def make_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    checksummed = payload + sha256(sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(checksummed), checksums.BASE58, 111)


CHECKSUMMED_SECRETS = {
    "github": make_token("ghp_"),
    "npm": make_token("npm_"),
    "wallet": make_wallet_key(),
    # Example key from the age specification; all 32 bytes are 0x42.
    "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    # The standard CRC test vector "123456789" with its published CRC-24 check value.
    "pgp": "-----BEGIN PGP PRIVATE KEY BLOCK-----\r\nComment: made up\r\n\r\n"
    + f"{b64encode(b'123456789').decode()}\r\n={b64encode(bytes.fromhex('21cf02')).decode()}",
}


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_prefiltered_scan_matches_full_regex_search(text):
    assert [span[:3] for span in SCANNER.scan(text)] == find_spans_by_regex(text)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('🙂 Token" = "abcdef"', [("assign", 2, 18, 12)]),
        ("token=abcde", []),
        ("secret=token: abcdef", []),
        ("secretoken=abcdef", [("assign", 5, 17, 11)]),
        ("F" + "f" * 24 + " " + "f" * 23, [("hex", 1, 25, 1)]),
        ("AKIA" + "1" * 24, [("access", 0, 28, 0), ("hex", 4, 28, 4)]),
    ],
)
def test_scan_returns_expected_spans(text, spans):
    assert SCANNER.scan(text) == spans


@pytest.mark.parametrize("kind", CHECKSUMMED_SECRETS)
def test_checksummed_formats_require_valid_checksum(kind):
    secret = CHECKSUMMED_SECRETS[kind]
    assert [span[:3] for span in SCANNER.scan(f"ñ {secret}.")] == [
        (kind, 2, 2 + len(secret))
    ]
    for index in (-2, -9):
        assert SCANNER.scan(f"{secret[:index]}7{secret[index + 1 :]}") == []


def test_finds_token_starting_inside_invalid_candidate():
    assert SCANNER.scan("ghp_" + "X" * 33 + make_token("ghp_")) == [
        ("github", 37, 77, 37)
    ]


def test_patterns_match_only_at_keyword_positions():
    rules = [
        SecretRule("late", ["pin"], r"\w+ \d+"),
        SecretRule("early", ["PIN"], r"\w+"),
    ]
    assert SecretScanner(rules).scan("code 1, pin 2") == [
        ("late", 8, 13, 8),
        ("early", 8, 11, 8),
    ]
    with pytest.raises(ValueError, match="keywords"):
        SecretScanner([SecretRule("anything", [], ".")])


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(1, 300_000)} passwd:abcdef"
    long_hex = "0" * 500_000
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, long_text, long_hex]),
        *[(None, "token=123456")] * 2,
    ]
    actual = find_secrets(
        add_conflicting_columns(create_corpus_df(spark, rows), "secrets")
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert_same_rows(
        [(row.doc_id, [span[:3] for span in row.secrets]) for row in actual],
        [(doc_id, find_spans_by_regex(text or "")) for doc_id, text in rows],
    )
    assert find_secrets(create_corpus_df(spark, [])).collect() == []


def test_redaction_masks_only_secrets(spark):
    expected_by_text = {
        None: None,
        "": "",
        "año sin nada": "año sin nada",
        f"ñ token = \"x{'a' * 30}y\", {CHECKSUMMED_SECRETS['npm']}": 'ñ token = "<secret>", <secret>',
    }
    redacted = redact_secrets(
        add_conflicting_columns(create_corpus_df(spark, enumerate(expected_by_text)))
    ).collect()
    assert_conflicting_columns_preserved(redacted)
    assert_same_rows(
        [row[:2] for row in redacted], enumerate(expected_by_text.values())
    )


def test_query_matches_full_regex_search_and_adds_checksummed_spans(
    spark, sample_dir, tmp_path
):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    rows += [(-1, f"{CHECKSUMMED_SECRETS['github']} AKIA{'Z' * 16}"), (-2, None)]
    create_corpus_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        spans = find_spans_by_regex(text or "")
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS]
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        checksummed_span = "github:0:40," if doc_id == -1 else ""
        expected.append(
            (
                doc_id,
                *counts,
                sha256(formatted_spans.encode()).hexdigest(),
                checksummed_span + formatted_spans,
            )
        )
    result_df = queries.secret_spans(spark, str(tmp_path))
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(result_df, expected)
