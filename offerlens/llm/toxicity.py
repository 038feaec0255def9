"""Score document toxicity with a bidirectional GRU over character and word features.

The model is trained in NumPy on a bounded sample of labelled documents. It is at most about 1 MB
and is serialized with the UDF, which scores every window of every text without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from offerlens.functions.columns import named_columns
from offerlens.llm import runtime
from offerlens.llm.window_classifier import Classifier
from offerlens.llm.window_training import TrainingConfig, fit
from offerlens.operators.joins import lookup_join

MAX_EXAMPLES = 4000
MAX_EXAMPLE_BYTES = 12 * 1024**2


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    settings: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Train a classifier on the documents whose `doc_id` has `toxic` set to 1 or 0 in `labels`.

    Distinct, untruncated texts are sampled by hash, up to `max_examples` texts and
    `max_example_bytes` in total. Each class gets half of both limits. Null ids and other label
    values are ignored, null text is treated as empty, and conflicting labels resolve to toxic.
    If either class has no examples, the model predicts a constant score.
    """
    doc_labels = labels.filter("toxic IN (0, 1)").selectExpr(
        "bigint(doc_id) AS doc_id", "toxic"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        *named_columns(toxic="max(toxic) = 1")
    )
    texts = runtime.select_texts(docs).withColumn("lot", xxhash64("text"))
    text_sizes = texts.selectExpr("doc_id", "lot", "octet_length(text) AS bytes")
    class_window = "OVER (PARTITION BY toxic ORDER BY lot)"
    candidates = (
        lookup_join(text_sizes, doc_labels, ["doc_id"])
        .filter(col("bytes") <= max_example_bytes // 2)
        .groupBy("lot", "bytes")
        .agg(*named_columns(toxic="bool_or(toxic)"))
    )
    with runtime.Scratch(docs.sparkSession, "toxicity") as scratch:
        candidates = scratch.store(candidates)
        toxic, non_toxic = (
            candidates.filter(predicate).orderBy("lot").limit(max_examples // 2)
            for predicate in ("toxic", "NOT toxic")
        )
        sampled = (
            toxic.union(non_toxic)
            .withColumn("spent", expr(f"sum(bytes) {class_window}"))
            .filter(col("spent") <= max_example_bytes // 2)
        )
        examples = (
            lookup_join(texts, sampled, ["lot"])
            .select("lot", "text", "toxic")
            .distinct()
        )
        examples = examples.toArrow().sort_by("lot")
    return fit(
        examples["text"].combine_chunks(), np.asarray(examples["toxic"], bool), settings
    )


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `worst_window_start` (a word offset) for each row.

    The score is the maximum over the text's windows and depends only on the text. Ties go to the
    first window. Null text is treated as empty. Null ids and duplicate rows are preserved, and
    other columns are ignored. Empty input produces an empty result.
    """
    return (
        runtime.select_texts(docs)
        .select("doc_id", _predict_toxicity(model))
        .select("doc_id", "judged.*")
    )


def drop_toxic(docs: DataFrame, model: Classifier, threshold: float = 0.5) -> DataFrame:
    """Return the rows of `docs` whose toxicity score is below `threshold`."""
    runtime.prepare_session(docs.sparkSession)
    return docs.filter(_predict_toxicity(model)["score"] < threshold)


def _predict_toxicity(model: Classifier) -> Column:
    @arrow_udf("score double, worst_window_start long")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            model.score(texts), ["score", "worst_window_start"]
        )

    return score_batch(runtime.text_or_empty("text")).alias("judged")
