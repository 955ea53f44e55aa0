import re
from collections import Counter

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tieout.llm.voters import find_terms, extract_terms
from tieout.llm.words import TokenizedTexts

TEXTS = st.lists(
    st.none() | st.text("aaabbÉß日7_ \n .—🙂\x00", max_size=60), min_size=1, max_size=6
)


def decode_words(tokenized):
    return list(
        zip(
            tokenized.rows.tolist(),
            tokenized.vocabulary.take(tokenized.numbers).to_pylist(),
            strict=True,
        )
    )


def reference_words(text):
    return re.findall(r"\w+", (text or "").lower())


def reference_terms(text):
    words = set(reference_words(text))
    prefix_counts = Counter(
        word[:end] for word in words for end in range(4, min(len(word), 9))
    )
    return words | {
        prefix + "*" * n
        for prefix, count in prefix_counts.items()
        for n in range(1, min(count, 3) + 1)
    }


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_preserves_word_order_and_text_boundaries(texts):
    expected = [
        (row, word) for row, text in enumerate(texts) for word in reference_words(text)
    ]
    assert (
        decode_words(TokenizedTexts.of(pa.array(["before", *texts], pa.string())[1:]))
        == expected
    )


@settings(deadline=None)
@given(TEXTS)
@example(["Walk walks walked walking walkers WALKS", "walk", "abcdefghijk abcdefghijz"])
def test_terms_match_brute_force(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()))
    expected = sorted(
        (row, term) for row, text in enumerate(texts) for term in reference_terms(text)
    )
    assert (
        sorted(
            pair for terms in extract_terms(tokenized) for pair in decode_words(terms)
        )
        == expected
    )

    query_terms = sorted({term for _, term in expected})[::2] + ["absent*"]
    matches = [
        (row, query_terms[term_index])
        for row, term_index in zip(*find_terms(tokenized, query_terms), strict=True)
    ]
    assert sorted(matches) == [pair for pair in expected if pair[1] in query_terms]
