import random
from collections import defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose
from tieout.llm.fragments import resolve_tokenizer_path
from tieout.llm.packing import (
    best_fit_decreasing,
    lower_bound,
    pack,
    packing_summary,
    sequences,
)
from tieout.llm.tokens import _CachingEncoder, tokenize_and_chunk


@pytest.fixture(scope="module")
def byte_level():
    return _CachingEncoder(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )


def assert_contiguous_offsets(rows, capacity):
    chunks_by_sequence = defaultdict(list)
    for row in rows:
        chunks_by_sequence[row.sequence_id].append((row.offset, row.length))
    for chunks in map(sorted, chunks_by_sequence.values()):
        end_offsets = list(accumulate(length for _, length in chunks))
        assert [offset for offset, _ in chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
    return len(chunks_by_sequence)


def optimal_bin_count(lengths, capacity):
    for num_bins in range(1, len(lengths) + 1):
        for bins in product(
            *(range(min(num_bins, index + 1)) for index in range(len(lengths)))
        ):
            if np.bincount(bins, lengths).max() <= capacity:
                return num_bins


@settings(deadline=None, max_examples=200)
@given(
    st.integers(2, 30).flatmap(
        lambda c: st.tuples(
            st.just(c), st.lists(st.integers(1, c), min_size=1, max_size=6)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case[0], np.array(case[1])
    bins = best_fit_decreasing(lengths, capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        -(-lengths.sum() // capacity)
        <= lower_bound(lengths, capacity)
        <= optimal_bin_count(lengths, capacity)
    )
    assert optimal_bin_count(lengths, capacity) <= bins.max() + 1


@pytest.mark.parametrize(
    ("lengths", "bound"),
    [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6), ([], 0)],
)
def test_dual_feasible_functions_tighten_total_length_bound(lengths, bound):
    assert lower_bound(np.array(lengths, int), 100) == bound


def test_best_fit_assigns_chunk_to_fullest_bin_that_fits():
    assert best_fit_decreasing(np.array([70, 45, 45, 10]), 100).tolist() == [0, 1, 1, 1]


def test_exchange_rounds_reduce_fragmentation_from_small_partitions(table):
    rng = random.Random(3)
    chunks_df = table("length long", *[(rng.randint(1, 100),) for _ in range(2000)])
    baseline_df, repacked_df = (
        pack(chunks_df, 100, partition_pieces=100, exchanges=rounds)
        for rounds in (0, 4)
    )
    assert assert_contiguous_offsets(
        repacked_df.collect(), 100
    ) < assert_contiguous_offsets(baseline_df.collect(), 100)
    summary = packing_summary(repacked_df).first()
    assert summary.tokens / 100 <= summary.sequences - summary.gap <= summary.sequences
    lengths_by_certificate = defaultdict(list)
    for row in repacked_df.collect():
        lengths_by_certificate[row.certificate, row.lower_bound].append(row.length)
    assert all(
        lower_bound(np.array(lengths), 100) == bound
        for (_, bound), lengths in lengths_by_certificate.items()
    )


def test_handles_invalid_lengths_duplicates_and_column_name_conflicts(table):
    lengths = [None, 0, -1, 11, 10, 10, 5, 5, 5, 5]
    rows = pack(
        table(
            "length int, number string, offset string",
            *[(n, "mine", "old") for n in lengths]
        ),
        10,
    ).collect()
    assert {row.number for row in rows} == {"mine"}
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, -1, 11}
    assert (
        assert_contiguous_offsets(
            [row for row in rows if row.sequence_id is not None], 10
        )
        == 4
    )


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_chunks_match_reference_tokenizer(table, vocabulary):
    texts = [*EDGE_CASE_TEXTS, prose(1, 3000)]
    tokenizer_path = resolve_tokenizer_path(vocabulary)
    rows = tokenize_and_chunk(
        table(DOCUMENTS_SCHEMA, *enumerate(texts)),
        tokenizer_path,
        max_length=16,
        end_id=2,
    ).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in enumerate(texts):
        chunks = sorted(row for row in rows if row.doc_id == doc_id)
        ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [chunk.start for chunk in chunks] == [
            0,
            *accumulate(chunk.length for chunk in chunks[:-1]),
        ]
        assert 0 < chunks[0].length <= 16 and all(
            chunk.length == 16 for chunk in chunks[1:]
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab sT7.,!?'\n\n\té\u00a0日", "<|endoftext|>"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_splitting_and_caching_preserve_token_ids(byte_level, texts):
    ids, offsets = byte_level.encode(pa.array(texts), end_id=2)
    expected = [
        [*byte_level.tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_sequences_contain_each_chunk_at_its_offset(table):
    documents_df = table(DOCUMENTS_SCHEMA, *[(n, prose(n, 5 + n)) for n in range(30)])
    packed_df = pack(
        tokenize_and_chunk(
            documents_df,
            resolve_tokenizer_path("byte_bpe_50k.json"),
            max_length=64,
            end_id=2,
        ),
        64,
    )
    sequences_by_id = {row.sequence_id: row for row in sequences(packed_df).collect()}
    for chunk in packed_df.collect():
        sequence = sequences_by_id[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert (chunk.doc_id, chunk.offset) in zip(
            sequence.doc_ids, sequence.offsets, strict=True
        )
