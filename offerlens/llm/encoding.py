"""Encode texts as token ids using a tokenizer definition from the `tokenizers` library."""

import functools
import itertools
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from offerlens.llm.alphabet import Alphabet
from offerlens.llm.arrays import lengths_to_offsets
from offerlens.llm.words import Words, split_words

# Every batch scans the whole word cache. Above this size, the scan costs more than caching saves.
MAX_REMEMBERED_WORDS = 600_000

_TEXT_BATCH_SIZE = 64
_SEPARATOR = " ~ "
_PROBE_WORDS = ("It", "'s", "42", "7", "--", "!", "Été", "e", "́x", "語", "end.")


class Encoder:
    """Encodes whole texts, without truncation, padding or added special tokens.

    Many tokenizers drop whitespace and never merge across it. For those, each distinct word is
    tokenized once and cached, which produces the same ids several times faster. Normalisation and
    pre-tokenization dominate the cost of a cache miss, so letter-only words are normalised with a
    lookup table and passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_limit = max(self._tokenizer.get_vocab().values()) + 1
        self._id_type = np.min_scalar_type(self.id_limit)
        self.works_by_word = self._ignores_white_space()
        self._alphabet = Alphabet(self._tokenizer)
        self._memory = self._tokenize_words(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self.works_by_word:
            return self._tokenize(texts.to_pylist())
        words = split_words(texts.cast(pa.string()))
        parts = split_words(self._alphabet.plain_forms(words.vocabulary))
        encoded = _concat_word_token_ids(
            _concat_word_token_ids(self._ids_of(parts.vocabulary), parts), words
        )
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, tokenizing and caching any misses.

        Frequent words tend to be cached first, so a full cache evicts its newer half.
        """
        if len(self._memory) > MAX_REMEMBERED_WORDS:
            self._memory = self._memory[: MAX_REMEMBERED_WORDS // 2]
        vocab_indices = pc.index_in(self._memory["word"], value_set=vocabulary)
        hits = vocab_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(vocabulary)), hits)
        cached_ids = self._memory["ids"].filter(vocab_indices.is_valid())
        is_alpha = self._alphabet.covers(vocabulary.take(misses))
        alpha_words = vocabulary.take(misses[is_alpha])
        other_words = vocabulary.take(misses[~is_alpha])
        new_entries = pa.concat_tables(
            [self._tokenize_letters(alpha_words), self._tokenize_words(other_words)]
        )
        self._memory = (
            pa.concat_tables([self._memory, new_entries])
            if len(new_entries)
            else self._memory
        )
        ids = pa.concat_arrays(cached_ids.chunks + new_entries["ids"].chunks)
        return ids.take(
            np.concatenate([hits, misses[is_alpha], misses[~is_alpha]]).argsort()
        )

    def _tokenize_letters(self, vocabulary: pa.Array) -> pa.Table:
        """Fast path of `_tokenize_words` for words covered by the alphabet."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in map(
            self._alphabet.for_model, vocabulary.to_numpy(zero_copy_only=False)
        ):
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        id_lists = pa.ListArray.from_arrays(offsets, np.array(ids, self._id_type))
        return pa.table({"word": vocabulary, "ids": id_lists})

    def _tokenize_words(self, vocabulary: pa.Array) -> pa.Table:
        """Return a table of each `word` and its token `ids`.

        Each batch of words is joined into one text to amortise the tokenizer's per-text overhead.
        """
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        separator_ids = self._tokenize([_SEPARATOR])[0]
        id_chunks = [separator_ids[:0]]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(words), _TEXT_BATCH_SIZE):
            batch = words[start : start + _TEXT_BATCH_SIZE]
            ids = self._tokenize([_SEPARATOR.join(["", *batch, ""])])[0]
            is_separator = ids == (separator_ids[0] if len(separator_ids) == 1 else -1)
            offsets = np.flatnonzero(is_separator)
            if len(offsets) == len(batch) + 1:
                ids = ids[~is_separator]
                offsets = offsets - np.arange(len(offsets))
            else:
                ids, offsets = self._tokenize(batch)
            id_chunks.append(ids)
            lengths.append(offsets[1:] - offsets[:-1])
        ids = pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(id_chunks)
        )
        return pa.table({"word": vocabulary, "ids": ids})

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.empty(0, self._id_type)]
        lengths = []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, ids))
            id_chunks.append(
                np.fromiter(itertools.chain.from_iterable(ids), self._id_type)
            )
        return np.concatenate(id_chunks), lengths_to_offsets(np.array(lengths))

    def _ignores_white_space(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added_tokens):
            return False
        expected_ids = self._tokenize(list(_PROBE_WORDS))[0]
        separators = (*string.whitespace, "  ", "\n\n")
        probes = (sep + sep.join(_PROBE_WORDS) + sep for sep in separators)
        return all(
            np.array_equal(self._tokenize([probe])[0], expected_ids) for probe in probes
        )


def _concat_word_token_ids(ids: pa.ListArray, words: Words) -> pa.ListArray:
    """Build each text's token ids from the `ids` of the vocabulary entries it contains."""
    word_token_ids = ids.take(words.ids)
    return pa.ListArray.from_arrays(
        word_token_ids.offsets.take(words.offsets), word_token_ids.values
    )


@functools.lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so its word cache is reused across tasks."""
    return Encoder(definition)
