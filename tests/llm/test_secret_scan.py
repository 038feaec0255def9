"""Tests that the secret scanner matches a plain regex scan and validates embedded checksums.

All credentials in this file are synthetic.
"""

import base64
import hashlib
import random
import re
import string
import zlib

import pytest

from offerlens.llm import checksums
from offerlens.llm.secret_scan import BASE_RULES, find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = (
    (
        "assign",
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([a-z0-9+/_.=-]+)",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def scan_texts(spark, texts, **options):
    secrets_df = find_secrets(
        documents(spark, list(enumerate(texts))), **options
    ).orderBy("doc_id")
    return [[tuple(secret) for secret in row.secrets] for row in secrets_df.collect()]


def searched(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_in_base(number, alphabet):
    return (
        encode_in_base(number // len(alphabet), alphabet)
        + alphabet[number % len(alphabet)]
        if number
        else ""
    )


def make_token_with_checksum(prefix):
    body = "MadeUpForTheTest" + "Z" * 14
    digits = string.digits + string.ascii_uppercase
    checksum = encode_in_base(
        zlib.crc32(body.encode()), digits + string.ascii_lowercase
    )
    return prefix + body + checksum.zfill(6)


def make_wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(41) + b"\x00" + b"\x07" * 32
    payload += hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    base58_alphabet = sorted(set(string.digits + string.ascii_letters) - set("0OIl"))
    return encode_in_base(int.from_bytes(payload), base58_alphabet)


def test_prefiltered_scan_matches_reference_regexes(spark):
    fragments = [
        "password",
        "PassWD",
        "secret",
        "token",
        "api_key",
        "APIKEY",
        "AKIA",
        "akia",
        "ſecret",
    ]
    fragments += [
        "to\u212aen",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "é😀",
        "ab",
        "0123456789ab",
        "ABCDEF12",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, [1] * 19 + [4, 3], k=40)) for _ in range(1500)
    ]
    expected = list(map(searched, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert scan_texts(spark, texts, rules=BASE_RULES) == expected


def test_match_below_min_length_still_consumes_input(spark):
    assert scan_texts(spark, ["secret=token: abcdefgh", "😀 token: abcdefgh"]) == [
        [],
        [("assign", 9, 17)],
    ]


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("github", make_token_with_checksum("ghp_")),
        ("npm", make_token_with_checksum("npm_")),
        ("wallet", make_wallet_key()),
    ],
)
def test_token_requires_valid_checksum(spark, kind, secret):
    mistyped = secret[:20] + ("x" if secret[20] != "x" else "y") + secret[21:]
    assert scan_texts(spark, [f"use {secret}.", f"use {mistyped}."]) == [
        [(kind, 4, 4 + len(secret))],
        [],
    ]


def test_bech32_matches_spec_test_vectors():
    assert checksums.is_bech32("A12UEL5L")
    assert checksums.is_bech32("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not checksums.is_bech32("A12UEL5M")


def test_private_key_match_spans_entire_block(spark):
    def make_key_block(label, body):
        return f"-----BEGIN {label}-----\n{body}\n-----END {label}-----"

    # 0x21CF02 is the published check value for CRC-24/OpenPGP.
    body = base64.b64encode(b"123456789").decode()
    crc = base64.b64encode(b"\x21\xcf\x02").decode()
    texts = [
        make_key_block("PGP PRIVATE KEY BLOCK", f"Comment: made up\n\n{body}\n={crc}"),
        make_key_block("PGP PRIVATE KEY BLOCK", f"\n{body}\n=AAAA"),
        make_key_block("RSA PRIVATE KEY", "TWFkZSB1cA" * 8),
        make_key_block("RSA PRIVATE KEY", "..."),
    ]
    assert scan_texts(spark, texts) == [
        [("pgp", 0, len(texts[0]))],
        [],
        [("pem", 0, len(texts[2]))],
        [],
    ]


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_text(spark):
    row_with_secrets = (77, "x" * 99_999 + f" token={'ab' * 20}XY and AKIA{'Q' * 16}.")
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, row_with_secrets])
    )
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns
    expected = [*EDGE_CASE_ROWS, (77, "x" * 99_999 + " token=# and #.")]
    assert sort_null_safe(redacted_df.select("doc_id", "text")) == sort_null_safe(
        expected
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_returns_empty_list_for_rows_without_secrets(spark, rows):
    secrets_df = find_secrets(with_conflicting_columns(documents(spark, rows)))
    assert sort_null_safe(secrets_df) == sort_null_safe(
        (doc_id, []) for doc_id, _ in rows
    )
