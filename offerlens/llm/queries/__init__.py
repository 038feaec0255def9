"""Predefined corpus queries. Each takes a session and a dataset folder and returns a DataFrame.

The folder contains `documents`, `pages`, `labels` and `benchmark` as `<name>.parquet`. Queries that
write data use a new folder under `spark.checkpoint.dir`. Queries expressible in plain SQL have an
adjacent `.sql` file of the same name, in DuckDB's dialect, which the tests use as a reference.
"""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from offerlens.functions.columns import named_columns
from offerlens.llm import (
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    secret_scan,
    token_shards,
    toxicity,
    url_filter,
    warc_reader,
    warc_writer,
)
from offerlens.session import work_folder
from offerlens.sources.tables import require_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Each rule is (verdict, host, path prefix).
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# URL patterns of non-content pages, applied when no site rule matches.
BLOCKED_PATTERNS = (
    "/wp-admin/",
    "/login^",
    "/checkout^",
    "/cart^",
    "?*^sessionid=",
    "^casino^",
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a dataset folder."""
    require_table(spark, path := f"{folder}/{name}.parquet")
    return spark.read.parquet(path)


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in name order.

    The unpartitioned window processes only one row per source.
    """
    row_index = "row_number() OVER (ORDER BY source NULLS LAST) - 1"
    return (
        docs.select("source")
        .distinct()
        .selectExpr("source", f"({row_index}) % 3 + 1 AS weight")
    )


def write_and_summarize_tokens(
    docs: DataFrame, store: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum.

    `tokenizer_folder` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_folder:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    token_shards.write_tokens(
        docs, store, os.path.join(tokenizer_folder, TOKENIZER_FILE), END_ID
    )
    tokens = token_shards.read_tokens(docs.sparkSession, store)
    return tokens.select(
        "doc_id", "start", "n_tokens", *named_columns(ids_crc32="crc32(ids)")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how many words each document contributes to a corpus-sized mix of up to three epochs."""
    docs = table(spark, folder, "documents")
    return mixing.build_mix_plan(docs, rotating_weights(docs))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a token store and return each document's offset, length and checksum."""
    return write_and_summarize_tokens(
        table(spark, folder, "documents"), work_folder(spark, "tokens")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's generic secrets, and the spans of all secrets.

    Spans cover the full match, so an assignment's span starts at its keyword.
    """

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(
        table(spark, folder, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        *named_columns(
            base_sha256=sha2(format_spans(filter_by_kind(*base_kinds)), 256),
            spans=format_spans(col("secrets")),
        ),
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document that contains a benchmark item, with the item and its position."""
    docs = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify URLs as allowed or blocked by `SITE_RULES`, falling back to `BLOCKED_PATTERNS`."""

    def create_literal_df(rows: Iterable[tuple[str, ...]], *columns: str) -> DataFrame:
        structs = (struct(*map(lit, row)) for row in rows)
        return (
            spark.range(1, numPartitions=1)
            .select(inline(array(*structs)))
            .toDF(*columns)
        )

    sites = create_literal_df(SITE_RULES, "verdict", "host", "path")
    patterns = create_literal_df(
        [("block", pattern) for pattern in BLOCKED_PATTERNS], "verdict", "pattern"
    )
    rules = url_filter.compile_site_rules(sites).union(
        url_filter.compile_wildcard_rules(patterns)
    )
    return url_filter.classify_urls(table(spark, folder, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, at 80 % of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(
        table(spark, folder, "documents"), shingle_words=4
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record."""
    warc_folder = work_folder(spark, "warc")
    warc_writer.write_warc(table(spark, folder, "pages"), warc_folder)
    records = warc_reader.read_warc(spark, warc_folder).drop("payload")
    return warc_reader.resolve_revisits(records).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = table(spark, folder, "documents")
    is_held_out = _assign_fold(5).eqNullSafe(0)
    model = toxicity.train(docs, table(spark, folder, "labels").filter(~is_held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        *named_columns(
            held_out=is_held_out, score="score", predicted="int(score >= 0.5)"
        ),
        "worst_window_start",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on six of seven folds."""
    return language_model.score_documents(
        table(spark, folder, "documents"), _assign_fold(7) != 2
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
