"""Benchmark decontamination: find documents with exact or fuzzy matches of test items.

Benchmark items are broadcast to avoid shuffling the documents. The benchmark is split into blocks
of bounded size, and each block is broadcast for one scan of the corpus.
"""

import functools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, pmod, sha1, unhex, xxhash64

from offerlens.llm import runtime
from offerlens.llm.pigeonhole import Matcher
from offerlens.operators.joins import lookup_join

ERROR_RATE = 0.1
MIN_ITEM_CHARS = 20

# The index of a block takes about 60 bytes per character in each task.
BLOCK_CHARS = 4_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the best match for each document and benchmark item (`item_id`, `text`) it contains.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space. An
    item of normalised length n matches if it is within `error_rate` * n insertions, deletions and
    substitutions of a substring of the document. Every matching pair is found.

    Returns `doc_id`, `item_id`, the edit `distance`, and `start` and exclusive `end` as code point
    offsets into the document. Ties are broken by the earliest occurrence.

    Null text is treated as empty. Items shorter than `min_item_chars` are too short to indicate
    copying and never match. Items are deduplicated, while null ids and duplicate documents pass
    through. Long texts are searched in full, and other columns are ignored. If either input is
    empty, the result is empty.
    """
    return _find_matches(
        runtime.select_texts(docs), benchmark, error_rate, min_item_chars, block_chars
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows of `docs` whose own text contains a benchmark item; see `find_contamination`."""
    runtime.prepare_session(docs.sparkSession)
    text = runtime.text_or_empty("text")
    digest = unhex(sha1(text)).alias("digest")
    texts = docs.select(digest, text.alias("text"))
    matches = _find_matches(texts, benchmark, error_rate, min_item_chars, block_chars)
    contaminated = matches.select("digest").distinct()
    return lookup_join(
        runtime.pack_rows(docs, digest), contaminated, ["digest"], "anti"
    ).select("row.*")


def _find_matches(
    texts: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    min_chars: int,
    block_chars: int,
) -> DataFrame:
    """Return the benchmark matches in `texts`, keyed by its first column."""
    if not 0 <= error_rate < 0.5:
        raise ValueError(
            f"error_rate must be at least 0 and below 0.5, but is {error_rate}."
        )
    schema = f"{' '.join(texts.dtypes[0])}, item_id long, distance long, start long, end long"
    block_matches = []
    for block in _iter_benchmark_blocks(benchmark, block_chars):
        items = texts.sparkSession.sparkContext.broadcast(block)
        search = functools.partial(_search_batches, items, error_rate, min_chars)
        block_matches.append(
            runtime.store(texts.mapInArrow(search, schema), "contamination")
        )
        items.destroy()
    return functools.reduce(DataFrame.union, block_matches)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[pa.Table]:
    """Yield the distinct items, hash-partitioned into blocks of about `block_chars` characters."""
    items = (
        benchmark.filter("text <> ''")
        .select(col("item_id").cast("long"), "text")
        .distinct()
    )
    total_chars = items.agg(F.sum(char_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_chars / block_chars)
    for block_id in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()


def _search_batches(
    items: Broadcast,
    error_rate: float,
    min_chars: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    item_ids = items.value["item_id"].combine_chunks()
    matcher = Matcher(items.value["text"].to_pylist(), error_rate, min_chars)
    for batch in batches:
        if matches := matcher.search(batch["text"].to_pylist()):
            doc_indices, item_indices, *match_columns = map(pa.array, zip(*matches))
            names = [batch.schema.names[0], "item_id", "distance", "start", "end"]
            yield pa.record_batch(
                [
                    batch[0].take(doc_indices),
                    item_ids.take(item_indices),
                    *match_columns,
                ],
                names,
            )
