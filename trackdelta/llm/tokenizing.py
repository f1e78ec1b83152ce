"""Encode full texts as token ids, using a tokenizer in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trackdelta.llm.batches import split_words

_MAX_CACHE_SIZE = 1_000_000
_ENCODE_BATCH_SIZE = 256

# A plain word is a run of Latin-1 letters with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"

# Synthetic text that detects whether a tokenizer is sensitive to case, whitespace, or context across word boundaries.
_PROBE_TEXT = f" The cat, the DOG's  tail.\n\nÉté 12 fois;\tNew York!? (so) it is: {_LETTERS}{_PUNCTUATION} "


class TextEncoder:
    """Encodes batches of texts without adding special tokens.

    If the tokenizer ignores case and whitespace, a word has the same ids in any context, so each distinct word is
    encoded once and cached. Otherwise the full texts are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._word_by_word = np.array_equal(
            self._encode_words(probe)[0], self._ids(probe).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as a ragged array of flat values and offsets."""
        if self._word_by_word:
            return self._encode_words(texts)
        ids = self._ids(texts)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    def _ids(self, texts: pa.Array) -> pa.LargeListArray:
        ids = [
            encoding.ids
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts.slice(start, _ENCODE_BATCH_SIZE)
                .to_numpy(zero_copy_only=False)
                .tolist(),
                add_special_tokens=False,
            )
        ]
        return pa.array(ids, pa.large_list(pa.uint32()))

    def _stem_ids(self, stems: pa.Array) -> pa.LargeListArray:
        """Encode letter-only strings. If tokens have an end-of-word suffix, join many into one text for speed."""
        if self._ends_word.any():
            batches = pa.ListArray.from_arrays(
                [*range(0, len(stems), _ENCODE_BATCH_SIZE), len(stems)], stems
            )
            ids = self._ids(pc.binary_join(batches, " ")).flatten()
            end_offsets = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
            if len(end_offsets) == len(stems):
                return pa.LargeListArray.from_arrays(
                    np.concatenate([[0], end_offsets]), ids
                )
        return self._ids(stems)

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = self._ids(self._known)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.string())
        is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain,
            pc.utf8_lower(pc.ascii_rtrim(distinct_words, _PUNCTUATION)),
            distinct_words,
        )
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(distinct_words, _LETTERS), "")
        cache_indices = (
            self._remember(pa.concat_arrays([stems, suffixes])).reshape(2, -1).T
        )
        ids = self._known_ids.take(
            cache_indices[dict_encoded.indices.to_numpy()].ravel()
        )
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[2 * offsets]

    def _remember(self, parts: pa.Array) -> np.ndarray:
        """Encode and cache any uncached ``parts``, and return the cache index of every part."""
        if len(self._known) > _MAX_CACHE_SIZE:
            self._forget()
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, parts]).dictionary_encode()
        self._known = dict_encoded.dictionary
        uncached = self._known[n_cached:]
        is_stem = pc.match_substring_regex(uncached, f"^[{_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        ids = pa.concat_arrays(
            [
                self._ids(uncached.filter(~is_stem)),
                self._stem_ids(uncached.filter(is_stem)),
            ]
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, ids.take(np.argsort(is_stem, kind="stable").argsort())]
        )
        return dict_encoded.indices.to_numpy()[n_cached:]
