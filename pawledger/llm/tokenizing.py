"""Encode text as token ids using a vocabulary file from the `tokenizers` library.

Throughout this package, a token id sequence is a binary value of little-endian unsigned 32-bit integers.
Spark can slice, concatenate and checksum this format natively, and a trainer can memory-map it directly.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterable
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, length, lit
from tokenizers import Tokenizer

from pawledger.llm.arrays import (
    TOKENIZED_SLICE_BYTES,
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    row_sums,
)
from pawledger.llm.columns import convert_in_slices, sanitize_text
from pawledger.llm.words import split_words

ID_TYPE = "<u4"
ID_BYTES = 4
WORD_CACHE_SIZE = 800_000

_token_id = attrgetter("id")
_LOWERCASE_LETTERS = "".join(
    letter
    for letter in map(chr, range(256))
    if letter.isalpha() and letter == letter.lower()
)
_LOWERCASE_WORD_PATTERN = f"^[{_LOWERCASE_LETTERS}]+$"
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_PROBE_TEXT = (
    f" It's 12  Words,\tor\n\nFEWER: Café b2b \r\n{_LOWERCASE_LETTERS} "
    + " ".join(f"Ab{mark}{mark}cd" for mark in string.punctuation)
)


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir, filename))


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a sequence."""
    return (length(ids) / ID_BYTES).cast("long")


def broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast[str]:
    """Read a vocabulary file on the driver and broadcast it, so executors do not need a local copy."""
    return spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )


def token_ids(
    spark: SparkSession, text: Column | str, tokenizer_path: str, end_id: int
) -> Column:
    """Tokenize the full text without adding the tokenizer's special tokens, then append `end_id`.

    A null or empty text produces just `end_id`.
    """
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    ids = convert_in_slices(
        sanitize_text(text),
        lambda: TextEncoder(tokenizer_bc.value).encode,
        "binary",
        TOKENIZED_SLICE_BYTES,
    )
    return concat(ids, lit(end_id.to_bytes(ID_BYTES, "little")))


class TextEncoder:
    """Encodes batches of texts within one task.

    A tokenizer that lowercases, drops whitespace and splits on punctuation gives a word the same ids
    regardless of context. Each distinct word is then encoded once and cached, which is several times faster.
    A probe text detects whether the tokenizer qualifies; if not, texts are encoded whole. `cache_size`
    limits the number of cached words to bound memory use, and never affects the output.
    """

    def __init__(self, tokenizer_json: str, cache_size: int = WORD_CACHE_SIZE):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode().lower() for token in added_tokens]
        self._known = _WordTokenCache(self._tokenizer, cache_size)
        probe = pa.array([_PROBE_TEXT])
        self._by_word = self._encode_by_word(probe).equals(
            _encode_texts(self._tokenizer, probe)
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each text."""
        return (
            self._encode_by_word(texts)
            if self._by_word
            else _encode_texts(self._tokenizer, texts)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        words, word_counts = split_words(_normalize_texts(texts, self._special))
        encoded = self._known.ids_of(words.dictionary.cast(pa.string()))
        ids, lengths = flatten_binary(encoded.take(words.indices), ID_TYPE)
        return binary_array(ids, row_sums(lengths, word_counts))


class _WordTokenCache:
    """Arrow-backed cache of token ids per word, populated from the tokenizer on a cache miss.

    Normalization and pre-tokenization dominate the tokenizer's runtime. For a word of lowercase Latin letters
    they reduce to a per-character mapping, so such words are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer, capacity: int):
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._spelling = {
            ord(letter): self._as_model_sees(letter) for letter in _LOWERCASE_LETTERS
        }
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def ids_of(self, unique_words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each word. The input must not contain duplicates."""
        if len(self._words) > self._capacity:
            self._forget_rare_words()
        # Build the hash table from the requested words, which is cheaper than building it from the much larger cache.
        request_indices = (
            pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[request_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        is_lowercase = pc.match_substring_regex(
            unique_words.take(misses), _LOWERCASE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        cache_indices[np.concatenate([misses[is_lowercase], misses[~is_lowercase]])] = (
            len(self._words) + np.arange(len(misses))
        )
        self._learn(
            unique_words.take(misses[is_lowercase]),
            unique_words.take(misses[~is_lowercase]),
        )
        self._uses[cache_indices] += 1
        return self._ids.take(cache_indices)

    def _learn(self, lowercase_words: pa.Array, other_words: pa.Array) -> None:
        normalized = (
            " ".join(lowercase_words.to_numpy(zero_copy_only=False))
            .translate(self._spelling)
            .split(" ")[: len(lowercase_words)]
        )
        lowercase_ids = _pack_token_ids(
            map(_token_id, tokens)
            for tokens in map(self._tokenizer.model.tokenize, normalized)
        )
        self._words = pa.concat_arrays([self._words, lowercase_words, other_words])
        self._ids = pa.concat_arrays(
            [self._ids, lowercase_ids, _encode_texts(self._tokenizer, other_words)]
        )
        self._uses = np.pad(self._uses, (0, len(lowercase_words) + len(other_words)))

    def _forget_rare_words(self) -> None:
        top_indices = np.sort(
            np.argsort(-self._uses, kind="stable")[: self._capacity // 2]
        )
        self._words, self._ids, self._uses = (
            self._words.take(top_indices),
            self._ids.take(top_indices),
            self._uses[top_indices],
        )

    def _as_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.BinaryArray:
    return _pack_token_ids(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts.to_pylist()
    )


def _pack_token_ids(sequences: Iterable[Iterable[int]]) -> pa.BinaryArray:
    ids, offsets = array("I"), [0]
    for sequence in sequences:
        ids.extend(sequence)
        offsets.append(len(ids))
    return binary_array(np.asarray(ids, ID_TYPE), np.diff(offsets))


def _normalize_texts(texts: pa.Array, special_tokens: list[bytes]) -> pa.Array:
    """Lowercase A-Z and separate punctuation from the preceding letter to reduce the number of distinct words.

    An uppercase letter before a non-ASCII character is preserved, since it may compose with a combining mark
    differently than its lowercase form. Texts where this could create or break a special token are left unchanged.
    """
    content, lengths = flatten_binary(texts)
    next_bytes = np.roll(content, -1)
    is_letter = (content | 0x20) - ord("a") < 26
    lowercased = content | (is_letter & (next_bytes < 0x80)) * np.uint8(0x20)
    word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:])
    space_positions = word_ends[_IS_PUNCTUATION[next_bytes[word_ends]]] + 1
    added_spaces = np.diff(
        np.searchsorted(space_positions, lengths_to_offsets(lengths))
    )
    normalized = binary_array(
        np.insert(lowercased, space_positions, ord(" ")), lengths + added_spaces
    ).view(pa.string())
    for token in filter(content.tobytes().lower().__contains__, special_tokens):
        normalized = pc.if_else(
            pc.match_substring(pc.ascii_lower(texts), token), texts, normalized
        )
    return normalized
