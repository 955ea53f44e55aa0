from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, collect_by_id, prose
from tieout import SourceError
from tieout.llm import fragments, sentence_pieces
from tieout.llm.fragments import resolve_tokenizer_path


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model):
    return sentence_pieces._Vocabulary(Path(model).read_bytes())


@pytest.fixture
def unused(model):
    """Return a vocabulary with an empty cache, so every fragment goes through BPE merging."""
    return sentence_pieces._Vocabulary(Path(model).read_bytes())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text() | st.text(" eatn\r;=-", max_size=300), min_size=1, max_size=5)
)
def test_bpe_merges_match_sentencepiece(vocabulary, texts):
    assert vocabulary.encode(
        pa.array(texts), False, check=False
    ).to_pylist() == vocabulary.library.encode(texts)


def test_heap_only_merges_match_sentencepiece(unused, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "LONGEST_IN_STEP", 0)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [prose(2, 500)]
    assert unused.encode(
        pa.array(texts), False, check=False
    ).to_pylist() == unused.library.encode(texts)


def test_token_ids_are_correct_when_fragment_cache_is_full(unused, monkeypatch):
    monkeypatch.setattr(fragments, "REMEMBERED_BYTES", 20_000)
    for text in [*map(prose, range(20))] * 2:
        assert unused.encode(pa.array([text]), False, check=False).to_pylist() == [
            unused.library.encode(text)
        ]
    assert (
        0
        < unused.by_fragment._fragments.nbytes + unused.by_fragment._ids.nbytes
        <= 20_000
    )


def test_raises_on_mismatch_with_sentencepiece(unused, monkeypatch):
    monkeypatch.setattr(unused, "_merge_in_step", lambda symbols: symbols)
    with pytest.raises(SourceError, match="plain merges"):
        unused.encode(pa.array(["unmerged"]), False, check=True)


def test_round_trip_handles_edge_case_and_very_long_texts(table, model):
    texts = [*EDGE_CASE_TEXTS, prose(1, 200_000), "er" * 50_000]
    tokenizer = SentencePieceProcessor(model_file=model)
    rows = collect_by_id(
        sentence_pieces.round_trip(
            table(DOCUMENTS_SCHEMA, *enumerate(texts)), model, check=False
        )
    )
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_eos=True)
        assert (rows[doc_id].ids, rows[doc_id].decoded) == (ids, tokenizer.decode(ids))


def test_encode_and_decode_column_functions_round_trip(table, model):
    texts_df = table("text string", ("Grüße 🙂",), (None,))
    decoded_df = texts_df.select(
        sentence_pieces.decode(
            sentence_pieces.encode("text", model, add_end=False), model
        )
    )
    assert [row[0] for row in decoded_df.collect()] == ["Grüße 🙂", ""]
    null_ids_df = table("ids array<int>", (None,), ([None, 2],))
    assert [
        row[0]
        for row in null_ids_df.select(sentence_pieces.decode("ids", model)).collect()
    ] == ["", ""]
