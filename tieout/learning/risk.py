"""Failure risk prediction for rows that a load may drop or corrupt.

Load failures are specific to each group: one site truncates long names, another corrupts accented characters.
A row's risk is therefore learnt from its group's failure rates: overall, on rows with the same traits, and on rows
with no traits, which are the clearest signal of a group-wide fault.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    rint,
    when,
    zeroifnull,
)

from tieout.functions.status import any_of
from tieout.learning.models import LogisticModel, indicator
from tieout.operators.joins import join_null_safe
from tieout.storage.scratch import materialise

# A group's failure rate is smoothed with this many pseudo-observations at its prior rate.
PRIOR_WEIGHT = 4.0
PRIOR_RATE = 0.2

# Log-odds are clipped to this limit and, for fitting, rounded to the nearest 0.5.
LOG_ODDS_LIMIT = 4.0
REG_PARAM = 1e-4


def predict_failure_risk(
    df: DataFrame, group_col: str, failed: Column, trait_cols: Sequence[str]
) -> DataFrame:
    """Return the rows where ``failed`` is null, with a ``risk`` predicted by a model trained on the labelled rows.

    ``trait_cols`` names boolean columns that flag conditions a load may mishandle.
    """
    df = materialise(df.fillna(False, list(trait_cols)), "traits")
    flags = {name: col(name) for name in trait_cols}
    flags["no_trait"] = ~any_of(flags.values())

    is_labelled = failed.isNotNull()
    segments = {"everyone": lit(True)} | flags
    labelled_filters = {
        name: in_segment & is_labelled for name, in_segment in segments.items()
    }
    failed_filters = {
        name: in_segment & failed for name, in_segment in segments.items()
    }
    group_counts = df.groupBy(group_col).agg(
        *[
            count_if(condition).alias(f"seen_{name}")
            for name, condition in labelled_filters.items()
        ],
        *[
            count_if(condition).alias(f"lost_{name}")
            for name, condition in failed_filters.items()
        ],
    )
    group_counts = materialise(group_counts, "history")
    totals = group_counts.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in group_counts.columns[1:]]
    ).first()
    global_rates = {
        name: (totals[f"lost_{name}"] + 1) / (totals[f"seen_{name}"] + 2)
        for name in segments
    }
    odds = {name: rate / (1 - rate) for name, rate in global_rates.items()}

    def compute_prior_rate(name: str) -> Column:
        """Return the group's failure rate, adjusted by the trait's odds ratio across all groups."""
        scaled_rate = col("group_rate") * (odds[name] / odds["everyone"])
        return scaled_rate / (scaled_rate + 1 - col("group_rate"))

    def compute_smoothed_rate(name: str, prior_rate: Column) -> Column:
        """Return the segment's smoothed failure rate, leaving out the row's own label to avoid target leakage."""
        failures = (
            col(f"lost_{name}")
            - indicator(failed_filters[name])
            + PRIOR_WEIGHT * prior_rate
        )
        return failures / (
            col(f"seen_{name}") - indicator(labelled_filters[name]) + PRIOR_WEIGHT
        )

    rates_df = join_null_safe(df, group_counts, [group_col]).withColumn(
        "group_rate", compute_smoothed_rate("everyone", lit(PRIOR_RATE))
    )
    trait_rates = [
        when(flag, compute_smoothed_rate(name, compute_prior_rate(name)))
        for name, flag in flags.items()
    ]
    no_trait_rate = compute_smoothed_rate("no_trait", col("group_rate"))
    rates_df = rates_df.withColumns(
        {"trait_rate": array_max(array(trait_rates)), "plain_rate": no_trait_rate}
    )

    log_odds = [
        _clipped_log_odds(col(name))
        for name in ("group_rate", "trait_rate", "plain_rate")
    ]
    trait_features = [indicator(col(name)) for name in trait_cols]
    binned_log_odds = [rint(value * 2) / 2 for value in log_odds]
    model = LogisticModel.fit(
        rates_df.filter(is_labelled),
        binned_log_odds + trait_features,
        failed,
        REG_PARAM,
    )
    return rates_df.filter(~is_labelled).select(
        *df.columns, model.probability(log_odds + trait_features).alias("risk")
    )


def _clipped_log_odds(rate: Column) -> Column:
    return greatest(
        least(log(rate / (1 - rate)), lit(LOG_ODDS_LIMIT)), lit(-LOG_ODDS_LIMIT)
    )
