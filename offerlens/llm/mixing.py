"""Mix sources to target weights using Efraimidis-Spirakis sampling in DataFrame operations.

Each source gets a word budget and first contributes as many complete epochs as fit. To fill the
remainder, each document gets a sampling key, an exponential variate divided by its quality, and
documents are selected in key order until the budget is exhausted. This is weighted sampling
without replacement.

To avoid sorting a whole source in one task, word counts are prefix-summed over narrow key ranges
(bands). Only the band in which the budget runs out is sorted, yielding one cutoff key per source.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from offerlens.functions.columns import named_columns
from offerlens.llm import runtime
from offerlens.llm.words import WORD_PATTERN
from offerlens.operators.joins import lookup_join
from offerlens.operators.skew import shuffle_partitions
from offerlens.session import materialize

MIN_QUALITY = 1e-3

# The density of ln(key) is below 0.37. With this many ranges per unit of ln(key) and per shuffle
# partition, a range holds at most a tenth of a partition, even if there is only one source.
_RANGES_PER_PARTITION = 4


def prose_ratio(text: Column | str = "text") -> Column:
    """Return the fraction of letters and whitespace in a text, as a simple quality weight."""
    non_prose_count = regexp_count(text, lit(r"[^\p{L}\s]"))
    return 1 - try_divide(non_prose_count, char_length(text))


def build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of `docs` (`doc_id`, `source`, `text`) go into the mix.

    A budget of `total_share` times the corpus word count is split across sources by `weights`
    (`source`, `weight`). Each target is capped at `max_epochs` times the source's size, and the
    excess is redistributed to the other sources. A source's sampled word count is within half a
    document of its target. Results are deterministic for a given `seed`.

    Returns `doc_id`, `size` in words, `source_size`, `target`, `taken` words, `source`, `copies`.

    Null text has zero words, and null is a valid source. Sources with no words or no positive
    weight get no budget; multiple weights for a source are summed. `quality` defaults to
    `prose_ratio`, and is set to `MIN_QUALITY` if it is null, NaN or below that minimum. Rows with
    the same id (including null) and text share a sampling key and are selected together as one
    document. Long texts are never truncated. Other columns are ignored, and empty input produces
    empty output.
    """
    keyed_docs = runtime.store(
        docs.select("doc_id", "source", *_sampling_columns(quality, seed)), "mix-draws"
    )
    quotas = _compute_quotas(keyed_docs, weights, total_share, max_epochs)
    return _with_copy_counts(keyed_docs, quotas).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return as many copies of each row as `build_mix_plan` assigns for the same arguments."""
    sampling_cols = _sampling_columns(quality, seed)
    quotas = _compute_quotas(
        materialize(docs.select(sampling_cols)), weights, total_share, max_epochs
    )
    return (
        _with_copy_counts(runtime.pack_rows(docs, *sampling_cols), quotas)
        .select("row", expr("explode(array_repeat(0, int(copies)))"))
        .select("row.*")
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for the source."""
    return expr("coalesce(concat('+', source), '-') AS pool")


def _sampling_columns(quality: Column | None, seed: int) -> list[Column]:
    weight = (prose_ratio() if quality is None else quality).cast("double")
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    exponential = -log((random_bits + 0.5) / 2.0**52)
    word_count = regexp_count(runtime.text_or_empty("text"), lit(WORD_PATTERN)).cast(
        "long"
    )
    key = exponential / greatest(nanvl(weight, lit(0.0)), lit(MIN_QUALITY))
    return [_source_join_key(), *named_columns(size=word_count, key=key)]


def _compute_quotas(
    keyed_docs: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, complete epochs and cutoff key for one extra copy."""
    if total_share < 0 or max_epochs <= 0:
        raise ValueError(
            "total_share must not be negative, and max_epochs must be positive."
        )
    resolution = _RANGES_PER_PARTITION * shuffle_partitions(keyed_docs)
    keyed_docs = keyed_docs.selectExpr(
        "pool", "key", "size", f"floor(ln(key + 1e-300) * {resolution}) AS band"
    )
    bands = materialize(
        keyed_docs.groupBy("pool", "band").agg(*named_columns(size="sum(size)"))
    )
    source_sizes = bands.groupBy("pool").agg(*named_columns(source_size="sum(size)"))
    budgets = materialize(
        _allocate_budget(source_sizes, weights, total_share, max_epochs)
        .withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", expr("target - epochs * source_size"))
    )
    cutoff_bands = (
        bands.join(budgets, "pool")
        .withColumn(
            "room",
            expr("rest + size - sum(size) OVER (PARTITION BY pool ORDER BY band)"),
        )
        .filter("room > 0 AND room <= size")
        .select("pool", "band", "room")
    )
    cutoffs = (
        lookup_join(keyed_docs, cutoff_bands, ["pool", "band"])
        .groupBy("pool", "room", "key")
        .agg(*named_columns(size="sum(size)"))
        .withColumn(
            "middle", expr("sum(size) OVER (PARTITION BY pool ORDER BY key) - size / 2")
        )
        .groupBy("pool")
        .agg(
            *named_columns(
                first_key="min(key)", last_key="max(IF(middle <= room, key, NULL))"
            )
        )
    )
    return budgets.join(cutoffs, "pool", "left")


def _allocate_budget(
    source_sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, up to each source's cap (water-filling).

    Sources saturate in order of cap / weight. Assuming the first k are saturated gives a candidate
    level (words per unit of weight) for the rest, and the maximum over k is the actual level.
    The unpartitioned windows process only one row per source.
    """
    valid_weights = weights.select(
        _source_join_key(), col("weight").cast("double")
    ).filter("weight > 0 AND weight < double('inf')")
    global_window = Window.partitionBy()
    saturation_window = global_window.orderBy(expr("cap / weight"), "pool")
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(global_window) * float(total_share)
    remaining_budget = budget - coalesce(F.sum("cap").over(preceding_window), lit(0.0))
    reverse_window = global_window.orderBy(expr("cap / weight").desc(), desc("pool"))
    return (
        source_sizes.join(
            valid_weights.groupBy("pool").agg(*named_columns(weight="sum(weight)")),
            "pool",
            "left",
        )
        .withColumn(
            "cap", expr("IF(weight IS NULL, 0, source_size)") * float(max_epochs)
        )
        .withColumn("level", remaining_budget / F.sum("weight").over(reverse_window))
        .withColumn(
            "target", least("cap", col("weight") * F.max("level").over(global_window))
        )
        .select("pool", "source_size", "target")
    )


def _with_copy_counts(keyed_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    is_selected = "key < first_key OR key <= last_key"
    return lookup_join(keyed_docs, quotas, ["pool"]).withColumn(
        "copies", expr(f"epochs + IF({is_selected}, 1, 0)")
    )
