"""Score documents with a smoothed n-gram model trained on the corpus itself.

The model includes every training n-gram, so it grows with the corpus and stays distributed.
Texts are stored as blocks of tokens. For each n-gram order, blocks send their distinct n-grams and
local counts to hash-range shards and receive the corpus-wide counts. Each block then builds and
traverses the part of the backoff automaton that is reachable from its texts.

Counts are pre-aggregated per block, so frequent words and phrases cannot cause shard skew.
N-grams are identified by 64-bit hashes.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, monotonically_increasing_id

from offerlens.llm import runtime
from offerlens.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    pack_counts,
    raw_bytes,
    run_offsets,
    to_binary,
    unpack_counts,
)
from offerlens.llm.automaton import END, Smoothing, build_automaton, distinct_ngrams
from offerlens.llm.words import split_words
from offerlens.operators.skew import shuffle_partitions

# Upper bound on the average number of n-grams that a Python task aggregates at a time.
SHARD_NGRAMS = 1_000_000

_BLOCK_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, tokens binary, token_hashes binary, "
    "n_tokens long, train_tokens long"
)
_REQUEST_SCHEMA = (
    "shard int, block long, hashes binary, counts binary, large_counts binary"
)
_RESPONSE_SCHEMA = (
    "shard int, block long, counts binary, large_counts binary, known long"
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_documents(
    docs: DataFrame, trains: Column, order: int = 3, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Train on the rows where `trains` is true, and score every row.

    Tokens are the ASCII-lowercased words plus one end token. To score against a trusted corpus,
    pass the union of both corpora with a column that flags the trusted rows.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`
    (corpus-wide), the log10 probabilities `base_score` under add-one unigrams and `score` under
    the model, and the model's `perplexity`.

    Null text is treated as empty and has only the end token. Rows with a null `trains` are held
    out. Duplicate rows are each counted, and null ids are preserved. Without training text, all
    scores are 0. Long texts are scored in full, other columns are ignored, and empty input
    produces empty output.
    """
    if order < 1 or smoothing.strength <= 0:
        raise ValueError(
            "The order and the strength of the smoothing must be positive."
        )
    texts = runtime.select_texts(docs, coalesce(trains, lit(False)).alias("trains"))
    with runtime.Scratch(docs.sparkSession, "language-model") as scratch:
        blocks = scratch.store(
            texts.mapInArrow(_encode_blocks, _BLOCK_SCHEMA).withColumn(
                "block", monotonically_increasing_id()
            )
        )
        total_tokens, train_tokens = _sum_columns(blocks, "n_tokens", "train_tokens")
        responses = [
            scratch.store(_count_corpus_ngrams(blocks, length, total_tokens))
            for length in range(1, order + 1)
        ]
        [vocab_size] = _sum_columns(responses[0], "known")

        def score(block: pa.Table, counts: pa.Table) -> pa.Table:
            return _score_block(
                block, counts, order, train_tokens, vocab_size, smoothing
            )

        counts = functools.reduce(DataFrame.union, responses).groupBy("block")
        scores = (
            blocks.groupBy("block").cogroup(counts).applyInArrow(score, _SCORE_SCHEMA)
        )
        stored_scores = runtime.store(scores, "language-model-scores")
    return stored_scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _sum_columns(rows: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in rows.agg(*map(F.sum, columns)).first()]


def _count_corpus_ngrams(
    blocks: DataFrame, length: int, total_tokens: int
) -> DataFrame:
    """Return corpus-wide counts of each block's n-grams in hash order, per block and shard."""
    num_partitions = shuffle_partitions(blocks)
    shards = num_partitions * (1 + total_tokens // (num_partitions * SHARD_NGRAMS))
    return (
        blocks.select("block", "trains", "tokens", "token_hashes")
        .mapInArrow(
            functools.partial(_build_count_requests, length, shards), _REQUEST_SCHEMA
        )
        .repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(_build_count_responses, _RESPONSE_SCHEMA)
        .withColumn("length", lit(length))
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each batch as one row, with its texts concatenated as indices into `token_hashes`."""
    runtime.reuse_freed_memory()
    for batch in batches:
        words = split_words(pc.ascii_lower(batch["text"]))
        doc_lengths = words.counts + 1
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "trains": pa.ListArray.from_arrays([0, len(batch)], batch["trains"]),
                "tokens": to_binary(np.insert(words.ids + 1, words.offsets, END)),
                "token_hashes": to_binary(
                    np.insert(words.vocabulary_hashes(), END, GOLDEN_RATIO_64)
                ),
                "n_tokens": [doc_lengths.sum()],
                "train_tokens": [doc_lengths[np.asarray(batch["trains"])].sum()],
            }
        )


def _decode_block(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's tokens, token hashes, and the `END` positions that delimit its texts."""
    runtime.reuse_freed_memory()
    tokens = from_binary(block["tokens"], np.int32)
    return (
        tokens,
        from_binary(block["token_hashes"], np.uint64),
        np.flatnonzero(tokens == END),
    )


def _build_count_requests(
    length: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        tokens, token_hashes, boundaries = _decode_block(block)
        hashes, _, ngram_ids = distinct_ngrams(tokens, token_hashes, length)
        train_ngram_ids = ngram_ids[1:][
            np.repeat(np.asarray(block["trains"].flatten()), np.diff(boundaries))
        ]
        counts = np.bincount(
            train_ngram_ids[train_ngram_ids >= 0], minlength=len(hashes)
        )
        shard_ids = ((hashes >> 32) * shards >> 32).astype(np.int32)
        offsets = run_offsets(shard_ids)
        yield pa.record_batch(
            {
                "shard": shard_ids[offsets[:-1]],
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "hashes": to_binary(hashes, offsets),
                **pack_counts(counts, offsets),
            }
        )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    """Sum a shard's n-gram counts and return the totals for each request.

    `known` is the shard's number of distinct training n-grams in the first row, and 0 elsewhere.
    """
    runtime.reuse_freed_memory()
    hash_bytes, byte_offsets = raw_bytes(requests["hashes"])
    hashes = hash_bytes.view(np.uint64)
    sort_indices = hashes.argsort()
    group_offsets = run_offsets(hashes[sort_indices])
    totals = np.add.reduceat(unpack_counts(requests)[sort_indices], group_offsets[:-1])
    corpus_counts = np.empty(len(hashes), np.int64)
    corpus_counts[sort_indices] = np.repeat(totals, np.diff(group_offsets))
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            **pack_counts(corpus_counts, byte_offsets // hashes.itemsize),
            "known": (np.arange(len(requests)) == 0) * np.count_nonzero(totals),
        }
    )


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    order: int,
    train_tokens: int,
    vocab_size: int,
    smoothing: Smoothing,
) -> pa.Table:
    tokens, token_hashes, boundaries = _decode_block(block)
    ngrams = [
        distinct_ngrams(tokens, token_hashes, length) for length in range(1, order + 1)
    ]
    sorted_responses = responses.sort_by(
        [("length", "ascending"), ("shard", "ascending")]
    )
    split_indices = np.cumsum(
        [len(ngram_set.hashes) for ngram_set in ngrams[:-1]], dtype=np.int64
    )
    counts = np.split(unpack_counts(sorted_responses), split_indices)
    unigram_total = train_tokens + vocab_size + 1
    automaton = build_automaton(tokens, ngrams, counts, unigram_total, smoothing)
    token_counts = counts[0][ngrams[0].at[1:]]
    starts = boundaries[:-1]
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "held_out": pc.invert(pc.list_flatten(block["trains"])),
            "n_tokens": np.diff(boundaries),
            "n_known": np.add.reduceat(token_counts > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), train_tokens),
            "base_score": np.add.reduceat(
                np.log10((token_counts + 1) / unigram_total), starts
            ),
            "score": np.add.reduceat(automaton.traverse(tokens[1:]), starts),
        }
    )
