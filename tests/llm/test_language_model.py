"""Test n-gram automaton scores against a reference implementation of the smoothing formula."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from offerlens.llm import language_model
from offerlens.llm.automaton import Smoothing
from offerlens.llm.language_model import score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    tokenize_ascii,
    documents,
    sort_null_safe,
    with_conflicting_columns,
)

BOUNDARY_TOKEN = b" "


def compute_reference_scores(rows, is_train, order, smoothing=Smoothing()):
    def get_ngrams(text):
        tokens = (BOUNDARY_TOKEN, *tokenize_ascii(text), BOUNDARY_TOKEN)
        return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]

    counts, context_counts = Counter(), Counter()
    for ngram in (
        ngram for doc_id, text in rows if is_train(doc_id) for ngram in get_ngrams(text)
    ):
        for start in range(len(ngram)):
            counts[ngram[start:]] += 1
            context_counts[ngram[start:-1]] += 1
    total = context_counts[()] + sum(len(ngram) == 1 for ngram in counts) + 1

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / total
        context_count = context_counts[ngram[:-1]]
        weight = smoothing.strength * max(context_count, 1) ** smoothing.growth
        return (counts[ngram] + weight * probability(ngram[1:])) / (
            context_count + weight
        )

    for doc_id, text in rows:
        ngrams = get_ngrams(text)
        num_in_vocab = sum(ngram[-1:] in counts for ngram in ngrams)
        scores = (
            sum(math.log10(probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, order)
        )
        yield doc_id, not is_train(doc_id), len(ngrams), num_in_vocab, context_counts[
            ()
        ], *scores


def make_sentences(count):
    """Generate Markov chain sentences in which each word strongly predicts the next."""
    rng = random.Random(1)
    for doc_id in range(100, 100 + count):
        walk = [rng.randrange(30)]
        for _ in range(rng.randint(0, 25)):
            walk.append((walk[-1] * 7 + rng.choice([0, 0, 0, 1, 2])) % 31)
        yield doc_id, " ".join(f"W{word}" for word in walk) + f" rare{doc_id}" * (
            doc_id % 9 == 0
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_across_blocks_and_shards(
    spark, small_batches, monkeypatch, order
):
    monkeypatch.setattr(language_model, "SHARD_NGRAMS", 10_000)
    rows = [*make_sentences(90), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = score_documents(docs, col("doc_id") % 3 != 0, order).drop("perplexity")
    reference = compute_reference_scores(
        rows, lambda doc_id: bool(doc_id and doc_id % 3), order
    )
    for actual, expected in zip(
        sort_null_safe(scored), sort_null_safe(reference), strict=True
    ):
        assert actual[:5] == expected[:5] and actual[5:] == pytest.approx(
            expected[5:], rel=1e-9
        )


def test_held_out_scores_exceed_unigram_and_reversed_text_scores(spark):
    rows = list(make_sentences(600))
    reversed_rows = [
        (-doc_id, " ".join(text.split()[::-1])) for doc_id, text in rows[:100]
    ]
    scored = score_documents(
        documents(spark, rows + reversed_rows), col("doc_id") >= 200
    )
    totals = (
        scored.filter("held_out")
        .groupBy(expr("doc_id > 0 AS natural"))
        .sum("score", "base_score")
    )
    (_, reversed_score, _), (_, forward_score, unigram_score) = sorted(totals.collect())
    assert reversed_score < unigram_score < 0.6 * unigram_score < forward_score


def test_handles_empty_table_null_text_and_empty_training_set(spark):
    assert score_documents(documents(spark, []), lit(True)).count() == 0
    [empty] = score_documents(documents(spark, [(1, None)]), lit(True)).collect()
    assert (empty.n_tokens, empty.base_score) == (1, pytest.approx(math.log10(2 / 3)))
    untrained = score_documents(documents(spark, [(1, "a b")]), lit(False))
    assert sort_null_safe(untrained) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
