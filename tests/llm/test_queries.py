"""Test the built-in corpus queries and the pipeline on the sample dataset."""

import hashlib
import zlib
from collections import Counter
from importlib import resources

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from offerlens.llm import queries, runtime
from tests.builders import make_df, records
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, tokenize_ascii, with_conflicting_columns
from tests.llm.test_secret_scan import searched


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def find_contaminated_pairs(docs, data_dir):
    items = read_rows(data_dir, "benchmark")
    return {
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"] in d["text"]
    }


@pytest.mark.parametrize(
    ("query", "sql_file"),
    [
        (queries.url_verdicts, "url_verdicts.sql"),
        (queries.near_duplicate_groups, "near_duplicate_groups.sql"),
        (queries.language_model_scores, "unigram_scores.sql"),
    ],
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql_file):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(
                table
            )
        statement = (resources.files(queries) / sql_file).read_text()
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(
        query(spark, sample_folder).select(expected.column_names).toArrow(), expected
    )


def test_source_mix_allocates_all_words_by_rotating_weights(spark, sample_folder):
    docs = read_rows(sample_folder, "documents")
    plan = records(queries.source_mix(spark, sample_folder))
    sizes = {doc["doc_id"]: len(tokenize_ascii(doc["text"])) for doc in docs}
    assert {row["doc_id"]: row["size"] for row in plan} == sizes
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(sorted({d["source"] for d in docs}))
    }
    for source, weight in weights.items():
        rows = [row for row in plan if row["source"] == source]
        assert rows[0]["target"] == pytest.approx(
            sum(sizes.values()) * weight / sum(weights.values())
        )
        sampled_words = sum(row["taken"] for row in rows)
        max_size = max(row["size"] for row in rows)
        assert abs(sampled_words - rows[0]["target"]) <= max_size / 2


def test_secret_spans_are_counted_and_hashed(spark, sample_folder):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_rows(sample_folder, "documents")
    }
    actual = records(queries.secret_spans(spark, sample_folder))
    assert len(actual) == len(texts) and any(row["spans"] for row in actual)
    for row in actual:
        spans = searched(texts[row["doc_id"]], whole_matches=True)
        serialized, counts = ",".join("%s:%d:%d" % span for span in spans), Counter(
            s[0] for s in spans
        )
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == counts[kind] for kind in ("assign", "access", "hex")
        )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake credentials for testing.
    texts = [
        f'😀 Token = "{"ab" * 12}"',
        f"api_key:AKIA{'Q' * 16}",
        "password=short",
        None,
    ]
    docs = make_df(spark, list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (0, 1, 0, 1, "assign:2:35,hex:11:35"),
        (1, 1, 1, 0, "assign:0:28,access:8:28"),
        (2, 0, 0, 0, ""),
        (3, 0, 0, 0, ""),
    ]
    assert sorted(queries.secret_spans(spark, str(tmp_path)).collect()) == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected
    ]


def test_token_checksums_match_tokenizer_output(spark, sample_folder, tokenizer_folder):
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / queries.TOKENIZER_FILE))
    expected, start = [], 0
    for doc in sorted(
        read_rows(sample_folder, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids + [
            queries.END_ID
        ]
        expected.append(
            (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert sorted(queries.token_checksums(spark, sample_folder).collect()) == expected


def test_benchmark_overlaps_include_all_exact_matches(spark, sample_folder):
    matches = {
        (row.doc_id, row.item_id)
        for row in queries.benchmark_overlaps(spark, sample_folder).collect()
    }
    exact_matches = find_contaminated_pairs(
        read_rows(sample_folder, "documents"), sample_folder
    )
    assert exact_matches <= matches and len(matches) < 1.2 * len(exact_matches)


def test_every_page_is_archived(spark, sample_folder):
    sizes = {
        page["page_id"]: len(page["html"].encode())
        for page in read_rows(sample_folder, "pages")
    }
    archived = queries.archived_pages(spark, sample_folder).collect()
    assert sorted((row.page_id, row.payload_bytes) for row in archived) == sorted(
        sizes.items()
    )


def test_toxicity_is_predicted_for_held_out_documents(spark, sample_folder):
    scored = queries.toxicity_scores(spark, sample_folder).filter("held_out")
    labelled = scored.join(queries.table(spark, sample_folder, "labels"), "doc_id")
    confusion = Counter((row.toxic, row.predicted) for row in labelled.collect())
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 0] >= 15 * confusion[0, 1]
    )


def test_each_pipeline_stage_applies_its_transformation(spark, sample_folder):
    docs = queries.table(spark, sample_folder, "documents")
    results = [records(docs)]
    for name, stage in corpus_pipeline.STAGES:
        docs = runtime.store(stage(spark, docs, sample_folder), name)
        results.append(records(docs))
    raw, non_toxic, deduped, clean, mixed, tokens = results
    ids = [Counter(row["doc_id"] for row in rows) for rows in results]
    assert all(
        list(rows[0]) == list(raw[0]) for rows in (non_toxic, deduped, clean, mixed)
    )
    assert all(set(after) < set(before) for before, after in zip(ids, ids[1:5]))

    labels = read_rows(sample_folder, "labels")
    assert sum(
        row["toxic"] == (row["doc_id"] in ids[1]) for row in labels
    ) < 0.03 * len(labels)
    assert len({doc["text"] for doc in deduped}) == len(deduped) > 0.75 * len(non_toxic)
    assert find_contaminated_pairs(
        deduped, sample_folder
    ) and not find_contaminated_pairs(clean, sample_folder)
    words_in, words_out = (
        sum(len(tokenize_ascii(d["text"])) for d in rows) for rows in (clean, mixed)
    )
    assert (
        words_out == pytest.approx(words_in, rel=0.03) and 1 < max(ids[4].values()) <= 3
    )
    assert ids[5] == ids[4] and min(row["start"] for row in tokens) == 0


def test_pipeline_stages_handle_edge_case_rows_and_preserve_columns(
    spark, sample_folder
):
    rows = [(*row, [None, "", "web"][i % 3]) for i, row in enumerate(EDGE_CASE_ROWS)]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, source string")
    )
    *results, tokens = (
        stage(spark, docs, sample_folder) for _, stage in corpus_pipeline.STAGES
    )
    for result in results:
        assert result.columns == docs.columns and set() < set(result.collect()) <= set(
            docs.collect()
        )
    assert tokens.count() == len(rows)


def test_pipeline_runs_on_empty_tables(spark, sample_folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        empty = pq.read_table(f"{sample_folder}/{table}.parquet").slice(0, 0)
        pq.write_table(empty, tmp_path / f"{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
