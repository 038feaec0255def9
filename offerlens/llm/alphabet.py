"""A fast path for normalisation and pre-tokenization, built by probing the tokenizer.

These two steps dominate the cost of tokenizing a word. For alphabetic words they only map each
letter independently, so a lookup table can replace them. Any input for which the probes do not
confirm this falls back to the tokenizer.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from offerlens.llm.arrays import raw_bytes, to_binary

# Letters in the Latin, Greek and Cyrillic Unicode blocks.
_CANDIDATE_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PROBE_TEMPLATES = ("{0}", "{0}{0}", "a{0}a", "{0}a{0}")


class Alphabet:
    """A tokenizer's context-independent letter mappings and word boundary characters.

    The mapping is empty if the tokenizer splits runs of letters or has an added token whose
    matching depends on them.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        has_conflict = any(
            token.content[0].isalpha() or token.single_word for token in added_tokens
        )
        self._spellings = {} if has_conflict else self._letter_spellings()
        self._letters = "".join(map(chr, self._spellings))
        self._is_break = np.array([self._ends_a_word(chr(byte)) for byte in range(256)])
        self._small = np.array(
            [self._small_form(byte) for byte in range(256)], np.uint8
        )

    def covers(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that contain only letters in this alphabet."""
        return self._bytes_after_letters(words) == 0

    def for_model(self, word: str) -> str:
        """Normalise a covered word to the form the tokenizer would pass to its model."""
        return word.translate(self._spellings)

    def plain_forms(self, words: pa.Array) -> pa.Array:
        """Rewrite `Word.` as `word .`, preserving token ids, so that variants share a base word."""
        content, offsets = raw_bytes(words)
        content = np.pad(content, (0, 1))
        starts = offsets[:-1]
        ends = offsets[1:]
        splits = ends - self._bytes_after_letters(words)
        is_separable = (starts < splits) & (
            (splits == ends) | self._is_break[content[splits]]
        )
        word_starts = starts[is_separable]
        splits = splits[is_separable & (splits < ends)]
        content[word_starts] = self._small[content[word_starts]]
        spaced = np.insert(content, splits, ord(" "))
        return to_binary(spaced, offsets + splits.searchsorted(offsets)).view(
            pa.string()
        )

    def _bytes_after_letters(self, words: pa.Array) -> np.ndarray:
        return pc.binary_length(pc.utf8_ltrim(words, self._letters)).to_numpy()

    def _pieces(self, word: str) -> list[str]:
        word = (
            word if self._normalizer is None else self._normalizer.normalize_str(word)
        )
        if self._splitter is None:
            return [word]
        return [piece for piece, _ in self._splitter.pre_tokenize_str(word)]

    def _letter_spellings(self) -> dict[int, str]:
        char_map = {}
        for letter in _CANDIDATE_LETTERS:
            normalized = "".join(self._pieces(letter))
            if all(
                self._pieces(probe.format(letter)) == [probe.format(normalized)]
                for probe in _PROBE_TEMPLATES
            ):
                char_map[ord(letter)] = normalized
        letters = "".join(map(chr, char_map))
        return (
            char_map if self._pieces(letters) == [letters.translate(char_map)] else {}
        )

    def _ends_a_word(self, char: str) -> bool:
        return char in string.punctuation + string.digits and all(
            self._pieces(f"a{suffix}") == self._pieces("a") + self._pieces(suffix)
            for suffix in (char, char * 2, f"{char}s")
        )

    def _small_form(self, byte: int) -> int:
        [lowercase] = bytes([byte]).lower()
        return (
            lowercase
            if self._spellings.get(lowercase) == self._spellings.get(byte)
            else byte
        )
