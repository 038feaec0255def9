"""Scan texts for credentials without a shuffle.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex runs only at its
keyword hits, anchored at that position. Formats with an embedded checksum must also pass checksum
validation, which distinguishes real tokens from placeholders in documentation.
"""

import functools
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from offerlens.llm import checksums, runtime


class Rule(NamedTuple):
    """A detection rule for one kind of secret.

    Every match of `pattern` must start with one of the ASCII `keywords`. Keyword matching is
    case-insensitive and treats all hex digits as equivalent. The secret is the first capture group,
    or the full match if there is none. Matches are leftmost and non-overlapping; secrets that are
    shorter than `min_length` or fail `checksum` are then dropped.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None


# Generic patterns without a checksum: assignments, cloud access key ids and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Rule("access", ("AKIA",), "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", ("0" * 24,), "[0-9a-f]+", min_length=24),
)

# Published token and private key formats.
FORMAT_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36,251}\b",
        checksum=checksums.has_crc32_suffix,
    ),
    Rule(
        "npm",
        ("npm_",),
        r"\bnpm_[A-Za-z0-9]{36}\b",
        checksum=checksums.has_crc32_suffix,
    ),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        r"\b[xyzt]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        checksum=checksums.is_base58check,
    ),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        checksum=checksums.is_bech32,
    ),
    Rule(
        "pgp",
        ("-----BEGIN PGP",),
        r"-----BEGIN PGP PRIVATE KEY BLOCK-----(?:(?!-----)[ -~\s])*+"
        r"-----END PGP PRIVATE KEY BLOCK-----",
        checksum=checksums.has_armor_crc24,
    ),
    Rule(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:(?!-----)[ -~\s]){60,}+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
)

RULES = BASE_RULES + FORMAT_RULES

_SECRETS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte for byte in range(256)
).lower()


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, whole_matches: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, an array of (`kind`, `start`, exclusive `end`).

    Offsets are in code points. Secrets are sorted by start, then by rule order; different kinds may
    overlap. Null or empty texts have no secrets, and long texts are scanned in full. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.

    A span covers only the secret by default. With `whole_matches`, it covers the full regex match,
    including, for example, the name the secret is assigned to.
    """

    @arrow_udf(from_arrow_type(_SECRETS_TYPE))
    def scan_texts(texts: pa.Array) -> pa.Array:
        scanner = _get_scanner(tuple(rules))
        return pa.array(
            [scanner.scan(text, whole_matches) for text in texts.to_pylist()],
            _SECRETS_TYPE,
        )

    return runtime.select_texts(docs).select(
        "doc_id", scan_texts("text").alias("secrets")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets in `text` with `mask`, merging overlapping spans and preserving nulls."""

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        scanner = _get_scanner(tuple(rules))
        return pa.array(
            [text and scanner.redact(text, mask) for text in texts.to_pylist()],
            "string",
        )

    runtime.prepare_session(docs.sparkSession)
    return docs.withColumn("text", redact_texts("text"))


class _Scanner:
    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rules_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            # Truncate a rule's keywords to the same length so its hits are ordered by start offset.
            length = min(map(len, rule.keywords))
            for keyword in rule.keywords:
                rules_by_keyword[_normalize_text(keyword[:length])].add(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rules_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_ids))
        self._keywords.make_automaton()

    def scan(
        self, text: str, whole_matches: bool = False
    ) -> list[tuple[str, int, int]]:
        spans = []
        last_match_ends = [0] * len(self._rules)
        for position, rule_id in self._hits(text):
            if position < last_match_ends[rule_id]:
                continue
            if match := self._patterns[rule_id].match(text, position):
                last_match_ends[rule_id] = match.end()
                rule, (start, end) = self._rules[rule_id], match.span(
                    min(match.re.groups, 1)
                )
                if end - start >= rule.min_length and (rule.checksum or bool)(
                    text[start:end]
                ):
                    start, end = match.span() if whole_matches else (start, end)
                    spans.append((start, rule_id, end))
        return [
            (self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(spans)
        ]

    def redact(self, text: str, mask: str) -> str:
        clean_segments, position = [], 0
        for _, start, end in self.scan(text):
            if start >= position:
                clean_segments.append(text[position:start])
            position = max(position, end)
        return mask.join([*clean_segments, text[position:]])

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        for last_position, (length, rule_ids) in (
            self._keywords.iter(_normalize_text(text)) if self._rules else ()
        ):
            for rule_id in rule_ids:
                yield last_position + 1 - length, rule_id


@functools.lru_cache(maxsize=4)
def _get_scanner(rules: tuple[Rule, ...]) -> _Scanner:
    return _Scanner(rules)


def _normalize_text(text: str) -> str:
    """Convert to lowercase ASCII and map all hex digits to 0, preserving code point offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )
