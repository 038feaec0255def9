"""Parse loosely typed JSON into text tokens.

`from_json` can return any value as a string, but that makes `0` and `"0"` indistinguishable. To
preserve types, every string in a document, including keys, is first prefixed with a marker. A token
is then a marked string, the JSON text of a non-string value, or null (JSON null or missing field).
VARIANT also preserves types, but sorts keys and makes normalization several times slower.

These functions take and return SQL expression strings, so they can be composed.
"""

from offerlens.functions.columns import let_expr
from offerlens.functions.text import to_sql_literal, strip

_STRING_MARKER = "~"

# Matches a JSON string after its opening quote. Truncated documents may lack the closing quote.
_STRING_TAIL_PATTERN = r'([^"\\]*+(?:\\.[^"\\]*+)*+"?)'

# Tokens treated as missing values.
_FALSY_TOKENS = ("false", "0", "0.0", "-0.0", _STRING_MARKER, "[]", "{}")

# String representations of booleans used by hosts.
_TRUE_STRINGS = ("1", "true", "yes", "y", "on")
_FALSE_STRINGS = ("0", "false", "no", "n", "off")

_INTEGER_PATTERN = r"r'\A[+-]?[0-9]+\z'"
_DECIMAL_PATTERN = r"r'\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z'"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'damage')"
)


def mark_strings(text: str) -> str:
    """Prefix every string in the JSON text with the marker the parsing functions expect."""
    return (
        f"""regexp_replace({text}, r'"{_STRING_TAIL_PATTERN}', '"{_STRING_MARKER}$1')"""
    )


def unmark_strings(token: str) -> str:
    """Remove string markers from an object or array token to restore plain JSON."""
    return f"""regexp_replace({token}, r'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1')"""


def parse_object(marked_json: str) -> str:
    """Return a map of marked keys to tokens in document order, or null if not a single object."""
    return f"{_parse_single_value(marked_json, 'MAP<STRING, STRING>')}.value"


def is_json(marked_json: str) -> str:
    """Check whether the text is exactly one valid JSON value of any type."""
    return f"{_parse_single_value(marked_json, 'VARIANT')} IS NOT NULL"


def object_members(token: str) -> str:
    """Parse a token known to be an object, skipping the validation in `parse_object`."""
    return f"from_json({token}, 'MAP<STRING, STRING>')"


def array_elements(token: str) -> str:
    """Parse an array token into its element tokens."""
    return f"from_json({token}, 'ARRAY<STRING>')"


def key(name: str) -> str:
    """Return the marked map key for the field `name` as a SQL literal. Any name is allowed."""
    return to_sql_literal(_STRING_MARKER + name)


def get_field(document: str, name: str) -> str:
    """Return the token for a field of a parsed object."""
    return f"{document}[{key(name)}]"


def from_string(text: str) -> str:
    """Convert a string to a token."""
    return f"concat('{_STRING_MARKER}', {text})"


def json_type(token: str) -> str:
    """Return the token's type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    return f"""CASE WHEN {token} IS NULL THEN 'null' WHEN {_is_string(token)} THEN 'string'
        WHEN {is_object(token)} THEN 'object' WHEN {is_list(token)} THEN 'array'
        WHEN {token} IN ('true', 'false') THEN 'boolean' ELSE 'number' END"""


def is_object(token: str) -> str:
    """Check whether the token is a JSON object."""
    return f"startswith({token}, '{{')"


def is_list(token: str) -> str:
    """Check whether the token is a JSON array."""
    return f"startswith({token}, '[')"


def is_truthy(token: str) -> str:
    """Check that the token is not false, zero or empty. Null input returns null."""
    return f"{token} NOT IN {_FALSY_TOKENS}"


def first_truthy(*tokens: str) -> str:
    """Return the first truthy token, falling back to the last token."""
    when_clauses = " ".join(
        f"WHEN {is_truthy(token)} THEN {token}" for token in tokens[:-1]
    )
    return f"CASE {when_clauses} ELSE {tokens[-1]} END"


def strict_string(token: str) -> str:
    """Return the content of a JSON string or key, or null for other types."""
    return f"IF({_is_string(token)}, substr({token}, 2), NULL)"


def strict_boolean(token: str) -> str:
    """Return the value of a JSON boolean, or null for other types."""
    return f"CASE {token} WHEN 'true' THEN true WHEN 'false' THEN false END"


def strict_integer(token: str) -> str:
    """Return the text of a JSON number with no fraction or exponent, otherwise null."""
    return f"IF({token} RLIKE {_INTEGER_PATTERN}, {token}, NULL)"


def strict_number(token: str) -> str:
    """Return a JSON number as a double, else null. A plain cast would accept '1.5d' or 'NaN'."""
    return f"IF({token} RLIKE {_DECIMAL_PATTERN}, double({token}), NULL)"


def to_label(token: str) -> str:
    """Return a string or integer token as plain text, otherwise null."""
    return f"coalesce({strict_string(token)}, {strict_integer(token)})"


def to_integer(token: str, sql_type: str) -> str:
    """Cast a number (truncated), boolean or integer string; return 0 if invalid or out of range."""
    digits = strict_integer(_unwrap_and_trim(token))
    # Exclude the double 2^63, which Spark would cast to the maximum BIGINT.
    truncated = f"try_cast(nullif({strict_number(token)}, pow(2, 63)) AS {sql_type})"
    return f"""coalesce(CASE WHEN {token} = 'true' THEN 1 WHEN {digits} IS NULL THEN {truncated}
        ELSE try_cast({digits} AS {sql_type}) END, 0)"""


def to_double(token: str) -> str:
    """Coerce a number, boolean or decimal string to a finite double, otherwise null."""
    number = f"coalesce({strict_number(_unwrap_and_trim(token))}, double({strict_boolean(token)}))"
    return let_expr("number", number, "IF(abs(number) < double('inf'), number, NULL)")


def to_flag(token: str) -> str:
    """Coerce a boolean, truncated number or boolean-like string to 1 or 0, otherwise null."""
    normalized = f"lower({_unwrap_and_trim(token)})"
    return f"""CASE WHEN {normalized} IN {_TRUE_STRINGS} THEN 1 WHEN {normalized} IN {_FALSE_STRINGS} THEN 0
        ELSE int(abs({strict_number(token)}) >= 1) END"""


def _is_string(token: str) -> str:
    return f"startswith({token}, '{_STRING_MARKER}')"


def _unwrap_and_trim(token: str) -> str:
    """Return a string token's trimmed content, leaving other tokens unchanged."""
    return f"coalesce({strip(strict_string(token))}, {token})"


def _parse_single_value(marked_json: str, sql_type: str) -> str:
    """Parse exactly one `sql_type` value into a struct with a `value` field, otherwise null.

    Spark ignores content after the first value. To detect it, parse the text inside an array,
    followed by a sentinel that is the second element only if there is no trailing content. The
    sentinel's key is unmarked, so it cannot collide with a key in the marked input.
    """
    wrapped_json = f"""concat('{{"pair": [', {marked_json}, ', {{"seal": 1}}]}}')"""
    parsed = f"from_json({wrapped_json}, 'pair ARRAY<{sql_type}>, damage STRING', {_STRICT_JSON_OPTIONS})"
    sentinel = "try_cast(get(parsed.pair, 1) AS MAP<STRING, STRING>)['seal']"
    is_valid = f"parsed.damage IS NULL AND {sentinel} IS NOT NULL"
    return let_expr(
        "parsed", parsed, f"IF({is_valid}, struct(parsed.pair[0] AS value), NULL)"
    )
