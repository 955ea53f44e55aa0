"""Represent texts as sets of hashed word n-grams (shingles)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tieout.llm.tasks import lengths_to_offsets, apply_text_udf, mix64
from tieout.llm.words import TokenizedTexts

# Number of values in a MinHash signature. Each uses its own hash function and is truncated to two bytes.
NUM_PERMUTATIONS = 256
MINHASH_VALUE_BYTES = 2

SHINGLE_TYPE = "<u4"

_MULTIPLIERS = (mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)
_SHINGLE_BATCH_SIZE = 1024
_SKETCH_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "size": pa.int32(),
        "signature": pa.binary(),
        "shingles": pa.binary(),
    }
)


def sketch(text: Column | str, ngram_size: int) -> Column:
    """Return a struct of ``digest``, ``size``, ``signature`` and 32-bit ``shingles`` for the full text's shingle set.

    Words are lowercased runs of letters, digits and underscores. A text with fewer than ``ngram_size`` words
    forms a single shingle, and a text with no words uses the raw text as its shingle. Null is treated as empty.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_sketch, _iter_shingle_sets(texts, ngram_size)), _SKETCH_TYPE
        )

    return apply_text_udf(
        sketch_batch, "digest binary, size int, signature binary, shingles binary", text
    )


def _iter_shingle_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit shingle hashes of each text in ascending order."""
    tokenized = TokenizedTexts.of(texts)
    word_bytes = tokenized.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[tokenized.numbers]
    word_counts = np.bincount(tokenized.rows, minlength=len(texts))
    # Zero-pad short texts to the length of one shingle.
    hashes = np.insert(
        hashes, np.repeat(np.cumsum(word_counts), (ngram_size - word_counts).clip(0)), 0
    )
    offsets = lengths_to_offsets(word_counts.clip(ngram_size))
    for row in np.flatnonzero(word_counts == 0):
        hashes[offsets[row]] = xxh3_64_intdigest(texts[row].as_py().encode())

    ngram_hashes = np.zeros(len(hashes) - ngram_size + 1, np.uint64)
    for step in range(ngram_size):
        ngram_hashes = mix64(ngram_hashes + hashes[step : step + len(ngram_hashes)])
    for start, end in pairwise(offsets):
        shingles = np.sort(ngram_hashes[start : end - ngram_size + 1])
        yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _compute_sketch(shingles: np.ndarray) -> tuple[bytes, int, bytes, bytes]:
    # MinHash and exact comparison use different halves of each hash, so a false match requires both to collide.
    high_halves = (shingles >> 32).astype(np.uint32)
    minhashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        hashed = (
            _MULTIPLIERS[:, None] * high_halves[start : start + _SHINGLE_BATCH_SIZE]
        )
        minhashes = np.minimum(minhashes, hashed.min(axis=1))
    signature = minhashes.astype(f"<u{MINHASH_VALUE_BYTES}").tobytes()
    return (
        xxh3_128_digest(shingles.tobytes()),
        len(shingles),
        signature,
        shingles.astype(SHINGLE_TYPE).tobytes(),
    )
