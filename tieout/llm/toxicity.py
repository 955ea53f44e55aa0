"""Toxicity scoring with weak supervision.

1. Labeling functions (LFs) based on lexicons and regexes vote on every document. If some documents are labeled,
   extra lexicons are induced from different subsets of them, to cover abuse in languages the given LFs miss.
2. A generative label model is fitted on the votes over the whole corpus. It estimates each LF's accuracy and
   which LFs make correlated errors, and converts a document's votes into a probabilistic label.
3. A linear classifier is trained on those labels. It learns per-term weights, including for terms that appear in
   no LF but co-occur with LF terms. Only this classifier is used for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, lit, xxhash64

from tieout.functions.text import null_to_empty
from tieout.llm.label_model import LabelModel, VotePatterns
from tieout.llm.tasks import apply_text_udf
from tieout.llm.term_classifier import TrainingExamples, TermClassifier
from tieout.llm.voters import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    apply_labeling_functions,
)
from tieout.operators.joins import join_null_safe
from tieout.storage.scratch import Store, workspace

TOXICITY_THRESHOLD = 0.5

# The labeled texts are split into this many folds, and each induced lexicon holds out a different one.
NUM_INDUCED_LEXICONS = 5

# Vote pattern counts are collected to the driver, and n labeling functions can produce up to 2**n patterns.
MAX_LABELING_FUNCTIONS = 22


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, the label model fitted on their votes, and the classifier trained on its labels."""

    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel
    classifier: TermClassifier

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame | None = None,
        *,
        lfs: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
        max_examples: int = 12_000,
        max_terms: int = 2_000,
    ) -> ToxicityModel:
        """Train on ``documents`` and optional ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

        Votes are counted over all documents. The induced lexicons and the classifier are fitted on distinct texts
        sampled by hash, at most ``max_examples`` each of labeled and unlabeled, with at most ``max_terms`` terms.

        Null text is treated as empty. Label rows containing a null are ignored, and conflicting labels are
        averaged. If there are no documents, or no toxic ones, the model classifies nothing as toxic.
        """
        if len(lfs) + NUM_INDUCED_LEXICONS > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"At most {MAX_LABELING_FUNCTIONS - NUM_INDUCED_LEXICONS} voters can be given"
            )
        with workspace(documents.sparkSession, "toxicity") as store:
            sample_df = store(_sample_examples(documents, labels, max_examples, store))
            labeled_df = sample_df.filter(col("target").isNotNull())
            lfs = (
                *lfs,
                *_induce_lexicons(TrainingExamples.collect(labeled_df, max_terms)),
            )
            votes_toxic = np.array([lf.accuses for lf in lfs])
            label_model = LabelModel.fit(
                _count_vote_patterns(documents, labeled_df, lfs), votes_toxic
            )

            def compute_posterior(texts: pa.Array) -> pa.Array:
                return pa.array(
                    label_model.posterior(
                        _unpack_vote_bits(
                            apply_labeling_functions(texts, lfs).to_numpy(), len(lfs)
                        )
                    )
                )

            training_df = store(
                sample_df.withColumn(
                    "target", apply_text_udf(compute_posterior, "double", "text")
                )
            )
            known_terms = sorted(
                {term for lf in lfs if lf.accuses for term in lf.terms}
            )
            return cls(
                lfs,
                label_model,
                TermClassifier.fit(
                    TrainingExamples.collect(training_df, max_terms, known_terms)
                ),
            )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic, based only on that text. Null is treated as empty."""
        return self.classifier.score(text)

    def accuracies(self) -> dict[str, float]:
        """Return each labeling function's accuracy when it fires, as estimated by the label model."""
        lf_precisions = zip(
            self.voters, self.label_model.precisions.tolist(), strict=True
        )
        return {
            lf.name: precision if lf.accuses else 1 - precision
            for lf, precision in lf_precisions
        }

    def dependencies(self) -> dict[tuple[str, str], float]:
        """Return the correlation of each pair of labeling functions that the label model treats as dependent."""
        return {
            (self.voters[parent].name, self.voters[child].name): float(
                self.label_model.correlations[parent, child]
            )
            for child, parent in enumerate(self.label_model.parents)
            if parent >= 0
        }


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns. Null and empty texts are kept."""
    return documents.filter(model.score("text") < threshold)


def _sample_examples(
    documents: DataFrame, labels: DataFrame | None, max_examples: int, store: Store
) -> DataFrame:
    """Return ``key, text, target`` for the distinct labeled and unlabeled texts with the lowest hashes."""
    texts = documents.select("doc_id", null_to_empty("text").alias("text")).withColumn(
        "key", xxhash64("text")
    )
    if labels is None:
        with_targets = texts.withColumn("target", lit(None).cast("double"))
    else:
        targets = labels.groupBy("doc_id").agg(
            avg(col("toxic").cast("int")).alias("target")
        )
        with_targets = join_null_safe(texts.drop("text"), targets.dropna(), ["doc_id"])
    keys = store(with_targets.groupBy("key").agg(avg("target").alias("target")))
    is_labeled = isnotnull("target")
    labeled_keys, unlabeled_keys = (
        keys.filter(condition).orderBy("key").limit(max_examples)
        for condition in (is_labeled, ~is_labeled)
    )
    sample_df = texts.join(broadcast(labeled_keys.union(unlabeled_keys)), "key")
    return sample_df.select("key", "text", "target").dropDuplicates(["key"])


def _induce_lexicons(examples: TrainingExamples) -> list[LabelingFunction]:
    folds = np.arange(len(examples.target)) % NUM_INDUCED_LEXICONS
    induced_lfs = [
        LabelingFunction(f"drawn_{fold}", examples.cover(folds != fold))
        for fold in range(NUM_INDUCED_LEXICONS)
    ]
    return [lf for lf in induced_lfs if lf.terms]


def _count_vote_patterns(
    documents: DataFrame, labeled_df: DataFrame, lfs: Sequence[LabelingFunction]
) -> VotePatterns:
    texts = documents.select("text").unionByName(
        labeled_df.select("text", "target"), allowMissingColumns=True
    )
    votes = apply_text_udf(
        lambda batch: apply_labeling_functions(batch, lfs), "long", "text"
    )
    counts_df = (
        texts.select(votes.alias("votes"), F.round("target", 1).alias("label"))
        .groupBy("votes", "label")
        .count()
    )
    table = counts_df.toArrow().sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    patterns, label, weight = (column.to_numpy() for column in table.columns)
    return VotePatterns(_unpack_vote_bits(patterns, len(lfs)), weight, label)


def _unpack_vote_bits(patterns: np.ndarray, num_lfs: int) -> np.ndarray:
    return (patterns[:, None] >> np.arange(num_lfs) & 1).astype(bool)
