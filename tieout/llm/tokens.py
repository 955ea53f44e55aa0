"""Tokenize documents and split them into chunks that fit a model's context window."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tieout.functions.text import WHITESPACE
from tieout.llm.fragments import FragmentEncoder
from tieout.llm.tasks import (
    lengths_to_offsets,
    to_flat_buffer,
    map_arrow_batches,
    from_flat_buffer,
    slices,
)

CHUNK_SCHEMA = "piece int, start long, length long, ids binary"

# The tokenizer's encoding objects are large, so limit the number of words per call.
WORDS_PER_CALL = 2_000

# A byte-level tokenizer always splits between a letter and one of these.
PUNCTUATION = ".,;:!?"


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, *, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into chunks of at most ``max_length`` tokens.

    Returns ``doc_id, piece, start, length, ids``. ``start`` is the chunk's token offset in the document, and
    ``ids`` holds little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library, which adds no special tokens here. Only
    documents longer than ``max_length`` are split, and only their first chunk can be short, so the end of a
    document always has a full context.

    A null or empty text yields only ``end_id``. Every row is encoded, even if its id is null or duplicated,
    and other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    texts_df = documents.select("doc_id", "text")
    schema = StructType([texts_df.schema[0], *StructType.fromDDL(CHUNK_SCHEMA)])

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch[1]):
                ids, offsets = _load_encoder(definition).encode(
                    batch[1][row_slice], end_id
                )
                doc_index, chunk_index, start, length = _compute_chunk_spans(
                    np.diff(offsets), max_length
                )
                packed_ids = from_flat_buffer(ids, lengths_to_offsets(length)).cast(
                    pa.binary()
                )
                yield pa.record_batch(
                    [
                        batch[0][row_slice].take(doc_index),
                        chunk_index,
                        start,
                        length,
                        packed_ids,
                    ],
                    schema.names,
                )

    return map_arrow_batches(texts_df, chunk_batches, schema)


def _compute_chunk_spans(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, chunk index, start offset and length of each chunk."""
    chunk_counts = -(-doc_lengths // max_length)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = (
        np.arange(len(doc_index)) - lengths_to_offsets(chunk_counts)[doc_index]
    )
    end = (
        doc_lengths[doc_index]
        - (chunk_counts[doc_index] - 1 - chunk_index) * max_length
    )
    start = np.maximum(end - max_length, 0)
    return doc_index, chunk_index.astype(np.int32), start, end - start


class _CachingEncoder:
    """Tokenizer wrapper that encodes each distinct word only once, if the definition guarantees identical output."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _splits_at_word_boundaries(json.loads(definition))
        self.by_fragment = FragmentEncoder(self._ask_tokenizer)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_flat_buffer(texts)
        can_split = (
            _find_word_boundaries(data)
            if self.by_word
            else np.zeros_like(data[1:], bool)
        )
        return self.by_fragment.encode(data, offsets, can_split, end_id)

    def _ask_tokenizer(self, fragments: pa.Array) -> pa.Array:
        words = fragments.cast(pa.large_string())
        packed_ids = []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            packed_ids += [
                struct.pack(f"<{len(encoding)}I", *encoding.ids)
                for encoding in encodings
            ]
        return pa.array(packed_ids, pa.large_binary())


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Return whether the tokenizer always splits where whitespace or punctuation follows a word, in any context."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & {*WHITESPACE, *PUNCTUATION}
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points between UTF-8 bytes.

    These are at word ends, before punctuation that follows a word, and after a single line feed before a word.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    word_ends = _find_word_ends(data)
    boundaries = word_ends | is_letter[:-1] & np.logical_or.reduce(
        [data[1:] == ord(char) for char in PUNCTUATION]
    )
    boundaries[1:] |= word_ends[:-1] & (data[1:-1] == ord("\n")) & is_letter[2:]
    return boundaries


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions between UTF-8 bytes where a space or line feed follows non-whitespace."""
    word_ends = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    multibyte_ends = np.flatnonzero(word_ends & (data[:-1] > 0x7F))
    last_two_bytes = data[multibyte_ends - 1].astype(int) << 8 | data[multibyte_ends]
    word_ends[multibyte_ends] = ~np.isin(
        last_two_bytes, [int.from_bytes(space.encode()[-2:]) for space in WHITESPACE]
    )
    return word_ends
