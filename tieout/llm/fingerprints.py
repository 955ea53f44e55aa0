"""Similarity digests from statistically improbable features, based on Roussev (2010).

Each sliding window over a text's bytes gets an entropy score, and some scores are much rarer in a corpus than others.
A window is selected as a feature if it is the rarest in enough of the neighbourhoods that contain it. Selection is local,
so a passage yields the same features at any offset. The features are inserted into a sequence of small Bloom filters,
and the similarity of two texts is measured by how many more bits their filters share than expected by chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.tasks import (
    lengths_to_offsets,
    map_arrow_batches,
    apply_text_udf,
    mix64,
    slices,
)

WINDOW_SIZE = 32
NEIGHBOURHOOD_SIZE = 32
MIN_POPULARITY = 8

# Entropy scores range from 0 (one repeated byte) to this value (all bytes distinct).
ENTROPY_SCALE = 1000

# Windows below this score are separator lines and padding: rare, but not evidence of a common source.
MIN_ENTROPY_SCORE = 200

FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160

# Shared bits count only beyond this many standard deviations above the overlap expected by chance.
CHANCE_MARGIN = 2.0

# The number of bytes scored per chunk, and the overlap needed on each side to select the chunk's features.
SLAB = 1 << 17
OVERLAP_SIZE = WINDOW_SIZE + NEIGHBOURHOOD_SIZE

_POSITION_BITS = 20
_FRACTION_BITS = 6


@dataclass(frozen=True)
class EntropyHistogram:
    """Window counts per entropy score for a corpus. Digests are comparable only if built with the same histogram."""

    windows: tuple[int, ...]

    @classmethod
    def measure(cls, documents: DataFrame) -> EntropyHistogram:
        """Build the histogram from every window of every ``text``. With no documents, all scores are equally rare."""

        def count_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(ENTROPY_SCALE + 1, np.int64)
            for texts in (
                batch[0][part] for batch in batches for part in slices(batch[0])
            ):
                for _, scores, is_window in _TextBuffer(texts).slabs():
                    counts += np.bincount(
                        scores[OVERLAP_SIZE:][:SLAB][is_window[OVERLAP_SIZE:][:SLAB]],
                        minlength=len(counts),
                    )
            yield pa.record_batch(
                {"grade": np.flatnonzero(counts), "windows": counts[counts > 0]}
            )

        partial_counts = map_arrow_batches(
            documents.select("text"), count_windows, "grade long, windows long"
        )
        totals = dict(partial_counts.groupBy("grade").agg(F.sum("windows")).collect())
        return cls(tuple(totals.get(score, 0) for score in range(ENTROPY_SCALE + 1)))

    def ranks(self) -> np.ndarray:
        """Return the rank of each entropy score, rarest first. Scores below ``MIN_ENTROPY_SCORE`` rank last."""
        order = np.lexsort(
            (self.windows, np.arange(ENTROPY_SCALE + 1) < MIN_ENTROPY_SCORE)
        )
        return np.argsort(order).astype(np.uint32)


def fingerprint(text: Column | str, histogram: EntropyHistogram) -> Column:
    """Return the base64-encoded digest of a whole text: one 256-byte Bloom filter for about every 4 kB.

    Equal texts have equal digests. Null is treated as empty, and a text shorter than a window is zero-padded
    to the window size, so that it has one feature and matches no other text.
    """
    return apply_text_udf(
        lambda texts: _encode_base64(_compute_digests(texts, histogram)), "string", text
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of features that two digests share: 1 if they are equal, 0 if either is null."""

    def compare_batch(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist(), strict=True)
        return pa.array(
            [_digest_similarity(*map(base64.b64decode, pair)) for pair in pairs],
            pa.float64(),
        )

    return apply_text_udf(compare_batch, "double", left, right)


def compare_texts(
    text: Column | str, others: Sequence[Column | str], histogram: EntropyHistogram
) -> Column:
    """Return a struct of the ``fingerprints`` of ``text`` and ``others``, and its similarity (``likeness``) to each of them.

    Equivalent to ``fingerprint`` followed by ``likeness``, in one pass that digests each distinct text once per batch.
    """

    def compare_batch(*columns: pa.Array) -> pa.Array:
        digests = _compute_digests(pa.concat_arrays(columns), histogram)
        num_rows = len(columns[0])
        digests_by_row = [digests[row::num_rows] for row in range(num_rows)]
        offsets = np.arange(num_rows + 1, dtype=np.int32) * len(columns)
        fingerprints = pa.ListArray.from_arrays(
            offsets,
            _encode_base64([digest for row in digests_by_row for digest in row]),
        )
        similarities = pa.array(
            [
                [_digest_similarity(first, other) for other in rest]
                for first, *rest in digests_by_row
            ],
            pa.list_(pa.float64()),
        )
        return pa.StructArray.from_arrays(
            [fingerprints, similarities], ["fingerprints", "likeness"]
        )

    return apply_text_udf(
        compare_batch,
        "fingerprints array<string>, likeness array<double>",
        text,
        *others,
    )


def compute_entropy_scores(content: np.ndarray) -> np.ndarray:
    """Return the entropy score of every sliding window over a byte array.

    Entropy falls as the sum of c log c over the byte counts c grows. Sliding by one byte changes two counts,
    so that sum is a running total, kept in fixed-point integers to give exactly the same score at any offset.
    """
    preceding_matches, following_matches = np.zeros((2, len(content)), np.uint8)
    for distance in range(1, WINDOW_SIZE):
        is_equal = (content[distance:] == content[:-distance]).view(np.uint8)
        preceding_matches[distance:] += is_equal
        following_matches[:-distance] += is_equal
    counts = np.arange(WINDOW_SIZE + 1)
    terms = counts * np.log(counts.clip(1))
    term_increments = np.diff(
        np.rint(terms / terms[-1] * (ENTROPY_SCALE << _FRACTION_BITS))
    ).astype(np.int32)
    deltas = term_increments.take(preceding_matches)
    deltas[WINDOW_SIZE:] -= term_increments.take(following_matches[:-WINDOW_SIZE])
    return ENTROPY_SCALE - (
        np.cumsum(deltas, dtype=np.int32)[WINDOW_SIZE - 1 :] >> _FRACTION_BITS
    )


class _TextBuffer:
    """Texts concatenated into one buffer. Windows that span two texts are masked, which separates their neighbourhoods."""

    def __init__(self, texts: pa.Array):
        padded = [
            (text or b"").ljust(WINDOW_SIZE, b"\0")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        self.content = np.frombuffer(
            b"".join([bytes(OVERLAP_SIZE), *padded, bytes(OVERLAP_SIZE)]), np.uint8
        )
        self.offsets = OVERLAP_SIZE + lengths_to_offsets(list(map(len, padded)))
        self.is_window = np.zeros(len(self.content), bool)
        self.is_window[OVERLAP_SIZE:-OVERLAP_SIZE] = True
        self.is_window[self.offsets[1:, None] - np.arange(1, WINDOW_SIZE)] = False

    def slabs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each overlapping chunk's start offset, entropy scores, and mask of the windows that lie within one text."""
        for start in range(0, len(self.content) - 2 * OVERLAP_SIZE, SLAB):
            scores = compute_entropy_scores(
                self.content[start : start + SLAB + 2 * OVERLAP_SIZE]
            )
            yield start, scores, self.is_window[start : start + len(scores)]

    def features(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of windows that are rarest (leftmost on ties) in at least ``MIN_POPULARITY`` neighbourhoods."""
        feature_positions = []
        for start, scores, is_window in self.slabs():
            sort_keys = ranks.take(scores) << _POSITION_BITS | np.arange(
                len(scores), dtype=np.uint32
            )
            rolling_min = np.where(is_window, sort_keys, np.iinfo(np.uint32).max)
            span = 1
            while span < NEIGHBOURHOOD_SIZE:
                rolling_min = np.minimum(rolling_min[:-span], rolling_min[span:])
                span = 2 * span
            run_bounds = np.flatnonzero(
                np.concatenate([[True], rolling_min[1:] != rolling_min[:-1], [True]])
            )
            positions = rolling_min[
                run_bounds[:-1][np.diff(run_bounds) >= MIN_POPULARITY]
            ].astype(np.int64) % (1 << _POSITION_BITS)
            feature_positions.append(
                start
                + positions[
                    (positions >= OVERLAP_SIZE) & (positions < OVERLAP_SIZE + SLAB)
                ]
            )
        return np.concatenate(feature_positions)

    def hashes(self, positions: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, WINDOW_SIZE, 8):
            hashes = mix64(hashes + uint64_view[positions + offset] + 1)
        return hashes


def _compute_digests(texts: pa.Array, histogram: EntropyHistogram) -> list[bytes]:
    dict_encoded = texts.dictionary_encode()
    buffer = _TextBuffer(dict_encoded.dictionary)
    positions = buffer.features(histogram.ranks())
    text_indices = np.searchsorted(buffer.offsets, positions, "right") - 1
    hashes = buffer.hashes(positions)
    first_seen = np.sort(
        np.unique(hashes + text_indices.astype(np.uint64), return_index=True)[1]
    )
    text_indices = text_indices[first_seen]
    hashes = hashes[first_seen]

    counts = np.bincount(text_indices)
    filter_offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
    filter_indices = (
        filter_offsets[text_indices]
        + (np.arange(len(text_indices)) - lengths_to_offsets(counts)[text_indices])
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    filters = np.packbits(bits, axis=1)
    digests = [filters[start:end].tobytes() for start, end in pairwise(filter_offsets)]
    return [digests[index] for index in dict_encoded.indices.to_numpy()]


def _encode_base64(digests: Sequence[bytes]) -> pa.Array:
    return pa.array(list(map(base64.b64encode, digests)), pa.string())


def _digest_similarity(left: bytes, right: bytes) -> float:
    """Sum each filter's chance-adjusted overlap with its best match in the other digest, and divide by the total set bits."""
    if not left or not right:
        return 0.0
    if left == right:
        return 1.0
    filter_arrays = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in (left, right)
    )
    shorter, longer = sorted(filter_arrays, key=len)
    short_bits = _count_set_bits(shorter)
    long_bits = _count_set_bits(longer)
    matched_bits = 0.0
    best_for_longer = np.zeros(len(longer))
    for bloom_filter, set_bits in zip(shorter, short_bits, strict=True):
        max_overlap = np.minimum(set_bits, long_bits)
        expected_overlap = set_bits * long_bits / FILTER_BITS
        std_dev = np.sqrt(
            expected_overlap
            * (1 - set_bits / FILTER_BITS)
            * (1 - long_bits / FILTER_BITS)
        )
        cutoff = np.minimum(expected_overlap + CHANCE_MARGIN * std_dev, max_overlap - 1)
        overlap = (
            max_overlap
            * np.maximum(_count_set_bits(bloom_filter & longer) - cutoff, 0)
            / (max_overlap - cutoff)
        )
        matched_bits = matched_bits + overlap.max()
        best_for_longer = np.maximum(best_for_longer, overlap)
    return min(
        1.0,
        float(
            (matched_bits + best_for_longer.sum())
            / (short_bits.sum() + long_bits.sum())
        ),
    )


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=float)
