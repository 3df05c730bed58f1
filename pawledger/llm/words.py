"""Word splitting and word n-gram hashing for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pawledger.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened, dictionary-encoded words and each text's word count."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten().dictionary_encode(), pc.list_value_length(words).fill_null(
        0
    ).to_numpy().astype(np.int64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, with A-Z lowercased, and each text's word count."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return hashes[words.indices.to_numpy()], word_counts


def ngram_hashes(
    hashed_words: np.ndarray, starts: np.ndarray, ngram_sizes: np.ndarray | int
) -> np.ndarray:
    """Return signed 64-bit hashes of the word n-grams with the given start offsets and sizes."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(np.max(ngram_sizes, initial=0)):
        mixed = (
            hashes + hashed_words.take(starts + offset, mode="clip")
        ) * _GOLDEN_RATIO
        np.copyto(hashes, mixed ^ (mixed >> np.uint64(32)), where=ngram_sizes > offset)
    return hashes.view(np.int64)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words as sorted hashes, and the size of each set.

    A shorter text produces a single shingle of all its words; a text with no words produces none.
    """
    hashed_words, word_counts = word_hashes(texts)
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    ngram_sizes = np.repeat(np.minimum(word_counts, shingle_size), shingle_counts)
    shingles = ngram_hashes(
        hashed_words,
        concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts),
        ngram_sizes,
    )
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    text_indices = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    unique_indices, _ = find_runs(text_indices, shingles)
    return shingles[unique_indices], np.bincount(
        text_indices[unique_indices], minlength=len(shingle_counts)
    )
