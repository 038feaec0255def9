"""Tests that token IDs round-trip losslessly through grammar compression and storage."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from offerlens.llm import encoding, grammar
from offerlens.llm.token_shards import Shard, read_tokens, write_tokens
from tests.builders import records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    sort_null_safe,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_folder):
    return str(tokenizer_folder / "word_bpe_49k.json")


def ids_of(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 30),
    st.sampled_from([3, 70_000]),
    st.data(),
)
def test_expand_restores_any_slice_of_compressed_sequence(
    pattern, repeats, num_terminals, data
):
    ids = np.array(pattern * repeats, np.int64)
    compressed = grammar.compress(ids, num_terminals)
    start, stop = (data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert compressed.expand().tolist() == ids.tolist()
    assert compressed.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_compress_replaces_all_frequent_pairs_starting_with_most_frequent():
    rng = random.Random(1)
    phrases = rng.choices([[7, 8], [1, 2, 3], [4], [5, 6, 5]], [9, 2, 2, 1], k=4000)
    compressed = grammar.compress(np.concatenate(phrases), 10)
    assert compressed.rules[0].tolist() == [7, 8] and compressed.lengths[0] == 2
    assert (
        max(Counter(pairwise(compressed.sequence.tolist())).values()) < grammar.MIN_USES
    )


def test_compress_shrinks_repetitive_input_and_caps_rules_at_symbol_limit():
    compressed_repeats = grammar.compress(np.tile(np.arange(500), 2000), 500)
    assert len(compressed_repeats.sequence) + compressed_repeats.rules.size < 1200
    noise = np.random.default_rng(1).integers(0, 150, 400_000)
    compressed_noise = grammar.compress(noise, 2**16 - 4096)
    assert len(compressed_noise.rules) == 4096 and np.array_equal(
        compressed_noise.expand(), noise
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer(tokenizer_folder, monkeypatch, name, by_word):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_WORDS", 300)
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / name))
    encoder = encoding.Encoder(tokenizer.to_str())
    rng = random.Random(1)
    fragments = [
        *"aeΣİß1.'! \t\n\x0b\x1c\x85\u00a0\u2028\u0301\u0338語😀\x00",
        "'s",
    ] * 9
    fragments += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "~",
        *[" Ta", " J\u030c", "a, ", "s. "] * 5,
    ]
    assert encoder.works_by_word == by_word
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(100)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def make_pre_tokenizer_options(pattern):
    splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return {"pre_tokenizer": pre_tokenizers.Sequence([splitter, byte_level])}


@pytest.mark.parametrize(
    "parts, added",
    [
        ({}, []),
        ({}, ["ab"]),
        ({"normalizer": normalizers.NFKD()}, []),
        ({"normalizer": normalizers.BertNormalizer()}, []),
        (
            {"normalizer": normalizers.NFC()}
            | make_pre_tokenizer_options(r"\p{Lu}?\p{Ll}+|\S"),
            [],
        ),
        (make_pre_tokenizer_options(r"\p{L}{1,5}|\S"), []),
    ],
    ids=[
        "as given",
        "added word",
        "decomposing",
        "without accents",
        "camel case",
        "short pieces",
    ],
)
def test_encoder_matches_tokenizer_on_unicode_letters_and_marks(
    tokenizer_file, parts, added
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(2)
    tokenizer.add_tokens(added)
    for name, component in parts.items():
        setattr(tokenizer, name, component)
    chars = [
        *filter(str.isalpha, map(chr, range(0x600))),
        *"abstéñßJÜΣİ.'$1\u030c" * 150,
    ]
    texts = ["".join(rng.choices(chars, k=rng.randint(1, 9))) for _ in range(8000)]
    ids, offsets = encoding.Encoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_all_rows_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer_file, small_batches
):
    rows = EDGE_CASE_ROWS + [(100 + i * 37 % 61, make_text(i)) for i in range(61)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    store_path = str(tmp_path / "a store")
    write_tokens(docs_df, store_path, tokenizer_file, end_id=1)
    stored_rows = records(read_tokens(spark, store_path).orderBy("start"))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert sort_null_safe(
        (row["doc_id"], ids_of(row)) for row in stored_rows
    ) == sort_null_safe(
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row["doc_id"] for row in stored_rows] == [None, None, *non_null_ids]
    lengths = [len(ids_of(row)) for row in stored_rows]
    assert [(row["start"], row["n_tokens"]) for row in stored_rows] == [
        (sum(lengths[:i]), length) for i, length in enumerate(lengths)
    ]
    filtered_rows = records(
        read_tokens(spark, store_path, doc_ids=(6, 111)).orderBy("start")
    )
    assert filtered_rows == [
        row for row in stored_rows if 6 <= (row["doc_id"] or 0) <= 111
    ]


def test_shard_loads_without_spark_and_detects_corruption(
    spark, tmp_path, tokenizer_file
):
    store_path = tmp_path / "store"
    write_tokens(
        documents(spark, [(1, "one two " * 900), (2, "three")]),
        str(store_path),
        tokenizer_file,
        1,
    )
    [shard_path] = store_path.glob("*.tokens")
    shard_bytes = shard_path.read_bytes()
    assert len(shard_bytes) < 300
    # Simulate an orphaned partial file from a lost task.
    (store_path / "part-000000-lost.tokens").write_bytes(shard_bytes[:50])
    [_, second_row] = records(read_tokens(spark, str(store_path)))
    assert Shard.from_bytes(shard_bytes).ids_of(1).tolist() == ids_of(second_row)
    with pytest.raises(ValueError, match="damaged"):
        Shard.from_bytes(shard_bytes[:40] + b"\xff" + shard_bytes[41:])
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), str(store_path), tokenizer_file, 1)


def test_empty_input_writes_empty_store(spark, tmp_path, tokenizer_file):
    write_tokens(documents(spark, []), str(tmp_path / "store"), tokenizer_file, 1)
    assert read_tokens(spark, str(tmp_path / "store")).collect() == []
