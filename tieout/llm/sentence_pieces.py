"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

A text starts as one symbol per character. Every adjacent pair that forms a piece enters a priority queue,
ordered by that piece's score and then by position. The best pair is merged and its two new pairs are enqueued,
until the queue is empty. No merge spans two characters that are never adjacent in a piece, so a batch is split
at those boundaries and only its distinct fragments are merged. Each batch is then validated against the
sentencepiece library, which also supplies the vocabulary, the normaliser and the decoder.
"""

from __future__ import annotations

import heapq
import sys
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from tieout.errors import SourceError
from tieout.llm.fragments import ID_TYPE, FragmentEncoder
from tieout.llm.tasks import (
    lengths_to_offsets,
    to_flat_buffer,
    apply_text_udf,
    prepare_workers,
    from_flat_buffer,
)

# Fragments of up to this many characters use vectorised merging; longer ones are merged individually with a heap.
LONGEST_IN_STEP = 64

# Sentinel rank for a pair that does not form a piece. Higher scores have lower ranks.
NO_MERGE = np.iinfo(np.int32).max


def encode(
    text: Column | str, model_file: str, *, add_end: bool = True, check: bool = True
) -> Column:
    """Encode the full text as ``array<int>`` token ids. Null is treated as empty and yields only the EOS id.

    With ``check``, the job fails if the result differs from the sentencepiece library's. This happens with
    unigram models, or when a text contains a user-defined symbol.
    """
    model = Path(model_file).read_bytes()
    return apply_text_udf(
        lambda texts: _load_vocabulary(model).encode(texts, add_end, check),
        "array<int>",
        text,
    )


def decode(ids: Column | str, model_file: str) -> Column:
    """Decode an array of token ids to text. Control ids and nulls produce no text."""
    model = Path(model_file).read_bytes()
    prepare_workers()

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _load_vocabulary(model).decode(id_lists)

    return arrow_udf(decode_batch, "string")(
        coalesce(array_compact(ids), array()).cast("array<int>")
    )


def round_trip(
    documents: DataFrame, model_file: str, *, check: bool = True
) -> DataFrame:
    """Encode each text with an EOS id and decode it again, returning ``doc_id, ids, decoded``.

    Each input row produces one output row, even if its id is null or duplicated. Null text is treated as
    empty, and other columns are ignored.
    """
    model = Path(model_file).read_bytes()

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _load_vocabulary(model).encode(texts, add_end=True, check=check)
        return pa.StructArray.from_arrays(
            [ids, _load_vocabulary(model).decode(ids)], ["ids", "decoded"]
        )

    result_col = apply_text_udf(
        encode_and_decode, "ids array<int>, decoded string", "text"
    )
    return documents.select("doc_id", result_col.alias("coded")).select(
        "doc_id", "coded.*"
    )


class _Vocabulary:
    """Lookup arrays for a model's pieces. A symbol is either a piece id or the vocabulary size plus a code point."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(i): i
            for i in range(self.size)
            if not any(fn(i) for fn in reserved_checks)
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.byte_ids = np.array(byte_ids) if processor.is_byte(byte_ids[0]) else None

        chars = sorted({char for piece in pieces for char in piece})
        symbols = {char: self.size + ord(char) for char in chars} | pieces
        self.symbol_of = np.arange(
            self.size, self.size + sys.maxunicode + 1, dtype=np.int32
        )
        self.symbol_of[[ord(char) for char in chars]] = [
            symbols[char] for char in chars
        ]
        self._index_neighbours({pair for piece in pieces for pair in pairwise(piece)})
        self._index_merges(pieces, symbols)
        self.by_fragment = FragmentEncoder(self._merge_fragments)

    def _index_neighbours(self, bigrams: set[tuple[str, str]]) -> None:
        code_points = np.array(
            [[ord(left), ord(right)] for left, right in bigrams], int
        ).reshape(-1, 2)
        alphabet = np.unique(code_points)
        self.letter_of = np.zeros(sys.maxunicode + 1, np.uint16)
        self.letter_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self.never_joined = np.ones((len(alphabet) + 1,) * 2, bool)
        self.never_joined[tuple(self.letter_of[code_points].T)] = False

    def _index_merges(self, pieces: dict[str, int], symbols: dict[str, int]) -> None:
        _, ranks = np.unique(
            [-self.library.get_score(i) for i in range(self.size)], return_inverse=True
        )
        self.merges = {
            symbols[piece[:split]] << 32
            | symbols[piece[split:]]: (int(ranks[piece_id]), piece_id)
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        table = sorted((pair, *merge) for pair, merge in self.merges.items()) + [
            (sys.maxsize, NO_MERGE, 0)
        ]
        self.pairs, self.pair_ranks, self.pair_pieces = np.array(table).T.copy()

    def encode(self, texts: pa.Array, add_end: bool, check: bool) -> pa.Array:
        raw_texts = texts.to_pylist()
        normalised = [self.library.normalize(text) for text in raw_texts]
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4")
        char_ids = self.letter_of[code_points]
        ids, offsets = self.by_fragment.encode(
            code_points,
            lengths_to_offsets(list(map(len, normalised))),
            self.never_joined[char_ids[:-1], char_ids[1:]],
            self.library.eos_id() if add_end else None,
        )
        if check:
            expected = self.library.encode(raw_texts, add_eos=add_end, num_threads=1)
            for text, expected_ids, (start, end) in zip(
                raw_texts, expected, pairwise(offsets), strict=True
            ):
                if ids[start:end].tolist() != expected_ids:
                    raise SourceError(
                        f"This model does not encode by plain merges: {text[:80]!r}"
                    )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        texts = [
            self.library.decode(ids[start:end].tolist()) or ""
            for start, end in pairwise(offsets)
        ]
        return pa.array(texts, pa.string())

    def _merge_fragments(self, fragments: pa.Array) -> pa.Array:
        code_points, offsets = to_flat_buffer(fragments, "<u4")
        symbols = self.symbol_of[code_points].astype(np.int64)
        lengths = np.diff(offsets)
        # Merge each fragment within its own slice of the array, marking vacated positions with -1.
        for length in np.unique(lengths[lengths > 1]):
            positions = offsets[:-1][lengths == length, None] + np.arange(length)
            if length <= LONGEST_IN_STEP:
                symbols[positions] = self._merge_in_step(symbols[positions])
            else:
                symbols[positions] = [
                    self._merge_by_heap(row.tolist()) for row in symbols[positions]
                ]
        ids, counts = self._spell_out(symbols)
        return from_flat_buffer(ids, lengths_to_offsets(counts)[offsets])

    def _merge_in_step(self, symbols: np.ndarray) -> np.ndarray:
        """Apply vectorised BPE to equal-length fragments (one per row), with one merge per row in each iteration."""
        result = np.full_like(symbols, -1)
        rows = np.arange(len(symbols))
        candidates = self._entries(symbols[:, :-1], symbols[:, 1:])
        while len(rows) and (width := symbols.shape[1]) > 1:
            best_pos = self.pair_ranks[candidates].argmin(axis=1)
            best_merge = candidates[np.arange(len(rows)), best_pos]
            can_merge = self.pair_ranks[best_merge] != NO_MERGE
            result[rows[~can_merge], :width] = symbols[~can_merge]

            keep_mask = can_merge[:, None] & (np.arange(width) != best_pos[:, None])
            rows = rows[can_merge]
            best_pos = best_pos[can_merge]
            merged_ids = self.pair_pieces[best_merge[can_merge]]
            symbols = symbols[keep_mask].reshape(len(rows), width - 1)
            candidates = candidates[keep_mask[:, :-1]].reshape(len(rows), width - 2)
            symbols[np.arange(len(rows)), best_pos] = merged_ids
            for left in (best_pos - 1, best_pos):
                row = np.flatnonzero((left >= 0) & (left < width - 2))
                candidates[row, left[row]] = self._entries(
                    symbols[row, left[row]], symbols[row, left[row] + 1]
                )
        result[rows, : symbols.shape[1]] = symbols
        return result

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge table, or the final sentinel index if it does not form a piece."""
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, indices, len(self.pairs) - 1)

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply BPE to one fragment of any length using a heap, skipping entries made stale by earlier merges."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_pos[left] < end:
                pair = symbols[left] << 32 | symbols[next_pos[left]]
                if pair in self.merges:
                    heapq.heappush(heap, (self.merges[pair][0], left, pair))

        for position in range(end):
            push_candidate(position)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if right < end and symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = self.merges[pair][1], -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols

    def _spell_out(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their count per symbol. Out-of-vocabulary characters fall back to UTF-8 bytes."""
        if self.byte_ids is None:
            raise SourceError(
                "Only SentencePiece models with byte fallback are supported"
            )
        is_oov = symbols >= self.size
        code_points = (symbols[is_oov] - self.size).astype("<u4")
        counts = (symbols >= 0).astype(np.int64)
        counts[is_oov] += np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        ids = np.repeat(symbols, counts)
        ids[ids >= self.size] = self.byte_ids[
            np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), "u1")
        ]
        return ids.astype(ID_TYPE), counts


@lru_cache(maxsize=2)
def _load_vocabulary(model: bytes) -> _Vocabulary:
    return _Vocabulary(model)
