"""Model fitting on distinct feature vectors, weighted by count.

With discrete features, any number of rows aggregates to a bounded table of distinct feature vectors and their
counts. The data is read once, the solver iterates on that table alone, and the fit does not depend on
how the rows were partitioned. Predictions are plain column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, when

from tieout.storage.scratch import checkpoint
from tieout.storage.tables import create_small_df

SEED = 7


def indicator(condition: Column) -> Column:
    """Return 1.0 where ``condition`` is true and 0.0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression, whose predictions are column expressions over the same features."""

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[Column], label: Column, reg_param: float
    ) -> LogisticModel:
        """Fit the model. One all-zero example per label keeps the fit defined for single-class or empty input."""
        examples = df.select(
            array(*features).alias("pattern"), indicator(label).alias("label")
        )
        zero_examples = [([0.0] * len(features), value) for value in (0.0, 1.0)]
        examples = examples.union(
            create_small_df(
                df.sparkSession, zero_examples, "pattern array<double>, label double"
            )
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=reg_param, standardization=False, maxIter=25
        )
        model = estimator.fit(_count_distinct_examples(examples))
        return cls(
            float(model.intercept), tuple(map(float, model.coefficients.toArray()))
        )

    def log_odds(self, features: Sequence[Column]) -> Column:
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, features, strict=True)
        )
        return sum(terms, lit(self.intercept))

    def probability(self, features: Sequence[Column]) -> Column:
        return 1 / (1 + exp(-self.log_odds(features)))


def cluster_patterns(patterns: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster the distinct values of the array column ``pattern`` with weighted k-means, returning ``pattern, cluster``."""
    pattern_counts = _count_distinct_examples(patterns.select("pattern"))
    if pattern_counts.count() <= 1:
        return pattern_counts.select("pattern", lit(0).alias("cluster"))
    estimator = KMeans(
        k=num_clusters, weightCol="count", predictionCol="cluster", seed=SEED
    )
    return (
        estimator.fit(pattern_counts)
        .transform(pattern_counts)
        .select("pattern", "cluster")
    )


def _count_distinct_examples(examples: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct example and add a ``features`` vector column.

    Feature cardinality bounds the result's size. A single sorted partition makes sums and seeding deterministic.
    """
    counts = (
        examples.groupBy(examples.columns)
        .count()
        .repartition(1)
        .sortWithinPartitions(examples.columns)
    )
    return checkpoint(counts).withColumn("features", array_to_vector(col("pattern")))
