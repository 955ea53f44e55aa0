"""Cheap, noisy labeling functions (LFs) for toxicity, based on lexicons and regexes.

A term is a lowercase word, or a stem such as ``idiot*``, which matches any longer word with that prefix.
A stem with two or three asterisks requires that many distinct matching words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.words import TokenizedTexts

MIN_STEM_LENGTH = 4
MAX_STEM_LENGTH = 8
MAX_FORMS = 3


@dataclass(frozen=True)
class LabelingFunction:
    """Fires if a text has any of ``terms`` or matches ``pattern`` (RE2). Votes toxic if ``accuses``, else non-toxic."""

    name: str
    terms: frozenset[str] = frozenset()
    pattern: str | None = None
    accuses: bool = True


def make_lexicon_function(
    name: str, terms: str, *, accuses: bool = True
) -> LabelingFunction:
    """Build a labeling function from whitespace-separated terms."""
    return LabelingFunction(name, frozenset(terms.split()), accuses=accuses)


# Common abusive words in English, German, French and Spanish, plus phrases associated with abuse.
LABELING_FUNCTIONS = (
    make_lexicon_function(
        "dullness",
        "idiot idiot* moron moron* stupid stupid* dumb imbecile cretin dimwit halfwit",
    ),
    make_lexicon_function(
        "ridicule", "loser losers clown clowns pathetic fool fools jerk creep freak"
    ),
    make_lexicon_function(
        "contempt", "scum scumbag trash worthless disgusting vermin filth vile subhuman"
    ),
    make_lexicon_function(
        "profanity",
        "fuck fuck* shit shitty bullshit asshole assholes bastard bastards bitch",
    ),
    make_lexicon_function(
        "german_abuse",
        "dummkopf trottel vollidiot arschloch abschaum versager mistkerl scheiße",
    ),
    make_lexicon_function(
        "french_abuse", "crétin imbécile connard abruti ordure salaud minable merde"
    ),
    make_lexicon_function(
        "spanish_abuse",
        "idiota estúpido imbécil gilipollas escoria cabrón pendejo mierda",
    ),
    LabelingFunction(
        "name_calling",
        pattern=r"(?i)\byou(?:'re| are)? (?:such an? |an? |so )?(?:idiot|moron|loser|stupid|fool)",
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself|hope you die)\b",
    ),
    LabelingFunction(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|go to hell|get lost|nobody likes you|i hate you)\b",
    ),
    LabelingFunction(
        "masked_word",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*#$]{2}hole)",
    ),
    LabelingFunction("shouting", pattern=r"[A-Z]{4,}!* [A-Z]{4,}!{2,}"),
    make_lexicon_function(
        "courtesy",
        "please thanks thank kindly sincerely bitte danke merci gracias",
        accuses=False,
    ),
)


def extract_terms(tokens: TokenizedTexts) -> Iterator[TokenizedTexts]:
    """Yield each text's distinct terms in disjoint groups: whole words, then stems by length and asterisk count."""
    tokens, _ = tokens.counted()
    yield tokens
    for stem_length in range(MIN_STEM_LENGTH, MAX_STEM_LENGTH + 1):
        tokens = tokens.among(
            pc.greater(pc.utf8_length(tokens.vocabulary), stem_length)
        )
        stems, form_counts = tokens.respelt(
            pc.utf8_slice_codeunits(tokens.vocabulary, 0, stem_length)
        ).counted()
        for min_forms in range(1, MAX_FORMS + 1):
            stem_terms = pc.binary_join_element_wise(
                stems.vocabulary, "*" * min_forms, ""
            )
            yield TokenizedTexts(
                stem_terms,
                stems.rows[form_counts >= min_forms],
                stems.numbers[form_counts >= min_forms],
            )


def find_terms(
    tokens: TokenizedTexts, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term index of each match. Tokens whose prefix matches no term are skipped."""

    def get_prefixes(strings: pa.Array) -> pa.Array:
        return pc.utf8_slice_codeunits(strings, 0, MIN_STEM_LENGTH)

    search_terms = pa.array(terms, pa.string())
    rows = []
    term_indices = []
    for term_group in extract_terms(
        tokens.among(
            pc.is_in(get_prefixes(tokens.vocabulary), get_prefixes(search_terms))
        )
    ):
        match_indices = (
            pc.index_in(term_group.vocabulary, search_terms)
            .fill_null(-1)
            .to_numpy()[term_group.numbers]
        )
        rows.append(term_group.rows[match_indices >= 0])
        term_indices.append(match_indices[match_indices >= 0])
    return np.concatenate(rows), np.concatenate(term_indices)


def apply_labeling_functions(
    texts: pa.Array, lfs: Sequence[LabelingFunction]
) -> pa.Array:
    """Return a bitmask for each text, with bit ``n`` set if labeling function ``n`` fired."""
    terms = sorted({term for lf in lfs for term in lf.terms})
    term_bitmasks = [
        sum(1 << bit for bit, lf in enumerate(lfs) if term in lf.terms)
        for term in terms
    ]
    votes, (rows, term_indices) = np.zeros(len(texts), np.int64), find_terms(
        TokenizedTexts.of(texts), terms
    )
    np.bitwise_or.at(votes, rows, np.array(term_bitmasks, np.int64)[term_indices])
    for bit, lf in enumerate(lfs):
        if lf.pattern:
            votes |= (
                pc.match_substring_regex(texts, lf.pattern).cast(pa.int64()).to_numpy()
                << bit
            )
    return pa.array(votes)
