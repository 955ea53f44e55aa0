"""Learn word lists (by greedy set cover) and a linear classifier from the terms in a bounded sample of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, when, zeroifnull

from tieout.llm.label_model import sigmoid
from tieout.llm.tasks import (
    lengths_to_offsets,
    map_arrow_batches,
    apply_text_udf,
    slices,
)
from tieout.llm.voters import find_terms, extract_terms
from tieout.llm.words import TokenizedTexts

# Minimum number of positive texts (target 1) that a term must occur in to be a candidate.
MIN_SUPPORT = 3

# A term is added to a word list only if at least this fraction of the texts it newly covers are positive.
MIN_PRECISION = 0.75

# Scale of the length feature. Length has little effect up to this many distinct words.
TYPICAL_WORD_COUNT = 200

# Prior log odds for a text with no matching terms.
PRIOR_BIAS = -3.0

L1_PENALTY = 0.1
L2_PENALTY = 0.1
ITERATIONS = 1000


@dataclass(frozen=True)
class TrainingExamples:
    """A sparse document-term matrix with a ``target`` in [0, 1]. Text ``rows[n]`` contains term ``columns[n]``."""

    terms: tuple[str, ...]
    # Number of candidate terms evaluated, used to correct for multiple comparisons.
    considered: int
    target: np.ndarray
    words: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def collect(
        cls, sample: DataFrame, max_terms: int, extra_terms: Sequence[str] = ()
    ) -> TrainingExamples:
        """Collect a materialised, bounded ``key, text, target`` sample, using its most predictive terms as features."""
        num_texts, num_positives = sample.agg(
            count("*"), zeroifnull(F.sum("target"))
        ).first()
        base_rate = (num_positives + 0.5) / (num_texts + 1)
        precision = col("marked") / col("texts")
        log_likelihood_ratio = col("texts") * (
            _kl_divergence_term(precision, base_rate)
            + _kl_divergence_term(1 - precision, 1 - base_rate)
        )
        term_counts = map_arrow_batches(
            sample.select("text", "target"),
            _count_terms,
            "term string, texts long, marked double",
        )
        frequent_terms = (
            term_counts.groupBy("term")
            .agg(
                F.sum("texts").alias("texts"),
                F.round(F.sum("marked"), 6).alias("marked"),
            )
            .filter(col("marked") > MIN_SUPPORT - 0.5)
            .persist()
        )
        ranked_terms = frequent_terms.filter(
            precision > base_rate + (1 - base_rate) / 4
        ).orderBy(log_likelihood_ratio.desc(), "term")
        terms = tuple(
            dict.fromkeys(
                [
                    *(row.term for row in ranked_terms.limit(max_terms).collect()),
                    *extra_terms,
                ]
            )
        )
        num_candidates = frequent_terms.count()
        frequent_terms.unpersist()

        features = apply_text_udf(
            lambda texts: _extract_features(texts, terms),
            "words long, terms array<int>",
            "text",
        )
        table = (
            sample.select("key", "target", features.alias("found"))
            .toArrow()
            .sort_by("key")
        )
        return cls(
            terms,
            num_candidates,
            table["target"].to_numpy(),
            *_features_to_numpy(table["found"].combine_chunks()),
        )

    def cover(self, sample_mask: np.ndarray) -> frozenset[str]:
        """Build a word list for the texts in ``sample_mask`` by greedily adding the most predictive term.

        Terms are scored only on uncovered texts, which excludes neutral words from heavily duplicated positive texts.
        """
        is_uncovered = sample_mask.astype(float)
        selected_terms = []
        base_rate = (is_uncovered @ self.target + 0.5) / (is_uncovered.sum() + 1)
        while self.terms:
            doc_freq = np.bincount(
                self.columns, is_uncovered[self.rows], len(self.terms)
            )
            positives = np.bincount(
                self.columns, (is_uncovered * self.target)[self.rows], len(self.terms)
            )
            precision = (positives / np.maximum(doc_freq, 1)).clip(1e-9, 1 - 1e-9)
            log_likelihood_ratio = positives * np.log(precision / base_rate) + (
                doc_freq - positives
            ) * np.log((1 - precision) / (1 - base_rate))
            is_eligible = (precision >= MIN_PRECISION) & (
                log_likelihood_ratio > math.log(self.considered + 1)
            )
            if not is_eligible.any():
                break
            best_index = np.where(is_eligible, log_likelihood_ratio, 0).argmax()
            selected_terms.append(self.terms[best_index])
            is_uncovered[self.rows[self.columns == best_index]] = 0
        return frozenset(selected_terms)


@dataclass(frozen=True)
class TermClassifier:
    """Logistic regression on term presence and text length, since long texts contain some terms by chance."""

    terms: tuple[str, ...]
    weights: np.ndarray
    length_weight: float
    bias: float

    @classmethod
    def fit(cls, examples: TrainingExamples) -> TermClassifier:
        """Minimise cross-entropy against the soft targets using accelerated projected gradient descent.

        Weights are constrained so that terms can only raise the score and length can only lower it. Benign words
        therefore get no negative weight, and a text is never flagged just for being longer than the training texts.
        """
        rows = examples.rows
        columns = examples.columns
        num_texts = len(examples.target)
        num_terms = len(examples.terms)
        dense = np.column_stack([-_length_feature(examples.words), np.ones(num_texts)])
        # Upper-bound the curvature along each weight to get step sizes that are always stable.
        row_sums = np.bincount(rows, minlength=num_texts) + np.abs(dense).sum(axis=1)
        curvature = (
            np.append(
                np.bincount(columns, row_sums[rows], num_terms),
                row_sums @ np.abs(dense),
            )
            / 4
        )
        lower_bounds, prior = (
            np.append(np.zeros(num_terms + 1), bias) for bias in (-np.inf, PRIOR_BIAS)
        )

        weights = lookahead = prior
        for step in range(ITERATIONS):
            errors = (
                sigmoid(
                    np.bincount(rows, lookahead[columns], num_texts)
                    + dense @ lookahead[num_terms:]
                )
                - examples.target
            )
            gradient = np.append(
                np.bincount(columns, errors[rows], num_terms) + L1_PENALTY,
                errors @ dense,
            )
            updated = np.maximum(
                lookahead
                - (gradient + L2_PENALTY * (lookahead - prior))
                / (curvature + L2_PENALTY),
                lower_bounds,
            )
            weights, lookahead = updated, updated + step / (step + 3) * (
                updated - weights
            )

        nonzero = np.flatnonzero(weights[:num_terms])
        return cls(
            tuple(examples.terms[index] for index in nonzero),
            weights[nonzero],
            *weights[num_terms:].tolist(),
        )

    def score(self, text: Column | str) -> Column:
        """Return the positive-class probability for the full text. Null is treated as empty."""
        return apply_text_udf(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        word_counts, rows, columns = _features_to_numpy(
            _extract_features(texts, self.terms)
        )
        term_logits = np.bincount(rows, self.weights[columns], len(texts))
        return pa.array(
            sigmoid(
                self.bias
                - self.length_weight * _length_feature(word_counts)
                + term_logits
            )
        )


def _extract_features(texts: pa.Array, terms: Sequence[str]) -> pa.Array:
    """Return a struct per text with its number of distinct ``words`` and the indices of the ``terms`` it contains."""
    words, _ = TokenizedTexts.of(texts).counted()
    rows, term_indices = find_terms(words, terms)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
        np.int32
    )
    matches = pa.ListArray.from_arrays(
        offsets, term_indices[np.lexsort((term_indices, rows))]
    )
    return pa.StructArray.from_arrays(
        [np.bincount(words.rows, minlength=len(texts)), matches], ["words", "terms"]
    )


def _features_to_numpy(features: pa.Array) -> tuple[np.ndarray, ...]:
    word_counts, terms = features.flatten()
    return tuple(
        array.to_numpy()
        for array in (word_counts, terms.value_parent_indices(), terms.flatten())
    )


def _length_feature(word_counts: np.ndarray) -> np.ndarray:
    return np.log1p(word_counts / TYPICAL_WORD_COUNT)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[row_slice] for batch in batches for row_slice in slices(batch[0])
    ):
        target = batch[1].to_numpy()
        for terms in extract_terms(TokenizedTexts.of(batch[0])):
            doc_freq = np.bincount(terms.numbers, minlength=len(terms.vocabulary))
            positives = np.bincount(
                terms.numbers, target[terms.rows], len(terms.vocabulary)
            ).astype(float)
            yield pa.record_batch(
                {"term": terms.vocabulary, "texts": doc_freq, "marked": positives}
            ).filter(doc_freq > 0)


def _kl_divergence_term(observed: Column, expected: float) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
