"""Filter URLs against allow and block rules using DataFrame operations.

Each rule is indexed by its most selective literal token: the one found in the fewest corpus URLs.
URLs are joined to this index by token, and only the candidate rules' regexes are evaluated.
The cost per URL therefore depends on the number of candidates, not on the total number of rules.

Rules are a DataFrame from `compile_site_rules` or `compile_wildcard_rules`, or a union of those.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    spark_partition_id,
    translate,
    when,
)

from offerlens.functions.columns import named_columns
from offerlens.llm import runtime
from offerlens.operators.joins import lookup_join

VERDICTS = ("allow", "block")

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKEN_PATTERN = "[A-Za-z0-9]+"

# A token next to a wildcard may be a substring of a URL token, so it cannot be an index key.
_WHOLE_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![A-Za-z0-9*])"

# Added to every URL, so rules with no indexable token are evaluated against all URLs.
_CATCH_ALL_TOKEN = ""

# Sentinel added to every URL but no rule, so a left join emits it exactly once per input row.
_ROW_MARKER = "."

_PRECEDENCE_EXPR = "struct(is_site, length(rule), verdict, rule)"
_BEST_MATCH_EXPR = f"max(IF(regexp_like(address, regex), {_PRECEDENCE_EXPR}, NULL))"


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile `verdict`, `host` and `path` into site rules with names like `example.org/en/`.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. A null
    path is treated as empty, and rules without a host are ignored.
    """
    host = _ascii_lower(col("host"))
    path = runtime.text_or_empty("path")
    subdomains = lit(r"\A(?:[^/?]*\.)?")
    end_of_host = lit("(?![^/?])")
    return rules.filter(col("host") != "").select(
        named_columns(
            rule=concat(host, path),
            is_site=lit(True),
            verdict=_validated_verdict(),
            regex=concat(
                subdomains, _escape_regex(host), end_of_host, _escape_regex(path)
            ),
            literal=concat(host, lit(" "), path, lit("*")),
        )
    )


def compile_wildcard_rules(rules: DataFrame) -> DataFrame:
    """Compile `verdict` and `pattern` into rules that match anywhere in the host, path and query.

    Matching is ASCII case-insensitive. `*` matches any text, and `^` matches the boundary of an
    alphanumeric run. Rules without a pattern are ignored.
    """
    # Atomic groups commit to each segment's first match, preventing catastrophic backtracking.
    segments = replace(_escape_regex(col("pattern")), lit(r"\*"), lit(")(?>.*?"))
    boundary = "(?:(?<![a-z0-9])|(?![a-z0-9]))"
    body = replace(segments, lit(r"\^"), lit(boundary))
    return rules.filter(col("pattern") != "").select(
        named_columns(
            rule="pattern",
            is_site=lit(False),
            verdict=_validated_verdict(),
            regex=concat(lit(r"(?is)\A(?>.*?"), body, lit(")")),
            literal="concat('*', pattern, '*')",
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `pattern` for each row of `pages`.

    The verdict comes from the longest matching site rule (reported in `rule`), falling back to the
    longest matching wildcard rule (reported in `pattern`) and then to `default`. Ties go to block
    rules, then to the name that sorts last. A verdict other than allow or block raises an error.

    The host is parsed after the first `://` and ASCII-lowercased; no URL decoding is applied. A
    `url` that is null or has no `://` gets an empty host and path. Null ids and duplicate rows are
    preserved, and other columns are ignored. Empty input produces an empty result.
    """
    _validate_default_verdict(default)
    # Candidate matches are aggregated map-side, so only one row per page is shuffled.
    urls = pages.select("page_id", *_url_parts(), spark_partition_id().alias("origin"))
    return (
        _join_candidate_rules(urls, rules, "left")
        .filter(f"regex IS NOT NULL OR token = '{_ROW_MARKER}'")
        .groupBy(urls.columns)
        .agg(
            *named_columns(
                best=_BEST_MATCH_EXPR, copies=f"count_if(token = '{_ROW_MARKER}')"
            )
        )
        .selectExpr(
            "page_id", "host", "path", "inline(array_repeat(best, int(copies)))"
        )
        .select(
            "page_id",
            "host",
            "path",
            *named_columns(
                rule="IF(is_site, rule, NULL)",
                verdict=coalesce("verdict", lit(default)),
                pattern="IF(is_site, NULL, rule)",
            ),
        )
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the rows of `pages` whose `url` is allowed by `classify_urls`."""
    _validate_default_verdict(default)
    packed = runtime.pack_rows(pages, *_url_parts())
    overrides = (
        _join_candidate_rules(packed.select("address"), rules, "inner")
        .groupBy("address")
        .agg(*named_columns(best=_BEST_MATCH_EXPR))
        .filter(col("best.verdict") != default)
    )
    how = "anti" if default == "allow" else "semi"
    return lookup_join(packed, overrides.select("address"), ["address"], how).select(
        "row.*"
    )


def build_rule_index(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Index each distinct rule by its `token` that occurs in the fewest `address` values."""
    rule_tokens = rules.withColumn(
        "token", explode(_extract_tokens("literal", _WHOLE_TOKEN_PATTERN))
    )
    token_counts = (
        lookup_join(
            _explode_tokens(addresses),
            rule_tokens.select("token").distinct(),
            ["token"],
        )
        .groupBy("token")
        .agg(*named_columns(uses="count(*)"))
    )
    return (
        lookup_join(rule_tokens, token_counts, ["token"], "left")
        .groupBy("rule", "is_site", "verdict", "regex")
        .agg(
            *named_columns(
                token="min_by(token, struct(coalesce(uses, 0), -length(token), token))"
            )
        )
    )


def _join_candidate_rules(urls: DataFrame, rules: DataFrame, how: str) -> DataFrame:
    """Explode each `address` into tokens and join them to the rule index."""
    return lookup_join(
        _explode_tokens(urls),
        build_rule_index(urls.select("address"), rules),
        ["token"],
        how,
    )


def _validate_default_verdict(default: str) -> None:
    if default not in VERDICTS:
        raise ValueError(f"The default must be allow or block, but is {default!r}.")


def _url_parts() -> list[Column]:
    """Extract `host`, `path` and the `address` to match on (the URL without scheme or fragment)."""
    url = runtime.text_or_empty("url")
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = _ascii_lower(host)
    return named_columns(host=host, path=path, address=concat(host, path, query))


def _explode_tokens(addresses: DataFrame) -> DataFrame:
    tokens = array_append(_extract_tokens("address", _TOKEN_PATTERN), _ROW_MARKER)
    return addresses.withColumn("token", explode(tokens))


def _extract_tokens(column_name: str, pattern: str) -> Column:
    tokens = regexp_extract_all(_ascii_lower(col(column_name)), lit(pattern), 0)
    return array_union(tokens, array(lit(_CATCH_ALL_TOKEN)))


def _validated_verdict() -> Column:
    error = raise_error("A URL rule's verdict must be allow or block.")
    return when(col("verdict").isin(*VERDICTS), col("verdict")).otherwise(error)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
