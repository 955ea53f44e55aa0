"""Audit a destination that keeps changing after the initial load, using its change data capture (CDC) feed.

A change feed has the destination's keys and values, plus ``change_id``, ``changed_at`` and ``is_delete``.
Changes are applied in (``changed_at``, ``change_id``) order, regardless of out-of-order or duplicate delivery.
In the ``Sides`` passed to these operators, ``actual`` is the initial load snapshot, with one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    explode,
    lead,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tieout.functions.status import (
    STATUS_COUNT_COLUMNS,
    MATCH,
    STATUS_COLUMN,
    derive_status,
)
from tieout.operators.compare import Sides
from tieout.operators.joins import join_null_safe
from tieout.operators.salting import salted_join
from tieout.operators.scoring import score
from tieout.operators.timeline import with_nearest_value
from tieout.storage.scratch import materialise

CHANGE_ORDER = ("changed_at", "change_id")


def state_after_change(sides: Sides, changes: DataFrame) -> Column:
    """Return a key's state after a change: the content token of its values, or null after a delete."""
    return when(~col("is_delete"), sides.content(changes))


def latest_change(sides: Sides, changes: DataFrame) -> Column:
    """Aggregate a group to its latest change, as a struct of ``changed_at``, ``change_id``, ``state``."""
    return F.max(
        struct(*CHANGE_ORDER, state_after_change(sides, changes).alias("state"))
    )


def classify_state(expected_state: Column, actual_state: Column) -> Column:
    """Derive the status from the expected and actual content tokens. A null token means that side has no row."""
    return derive_status(
        expected_state.isNotNull(),
        actual_state.isNotNull(),
        expected_state == actual_state,
    )


def get_expected_states(sides: Sides, row_id: str) -> DataFrame:
    """Return each origin row's id, keys and expected content token (``wanted``)."""
    return sides.expected.select(
        row_id, *sides.keys, sides.content(sides.expected).alias("wanted")
    )


def get_loaded_states(sides: Sides) -> DataFrame:
    """Return each destination key with its content token (``state``) as of the initial load."""
    return sides.actual.select(*sides.keys, sides.content(sides.actual).alias("state"))


def compute_discrepancy_intervals(
    sides: Sides, changes: DataFrame, row_id: str
) -> DataFrame:
    """Return each origin row's contiguous intervals in one non-MATCH status, from ``opened_at`` to ``closed_at``.

    ``opened_at`` is null if the interval began at the initial load, and ``closed_at`` is null if it is still open.
    A change is joined only to the rows whose status it affects: all rows with its key for an insert or delete,
    and otherwise the rows that expect the old or the new values.
    """
    keys = list(sides.keys)
    expected_state = col("wanted")
    state = col("state")
    previous_state = col("before")
    expected_df = materialise(get_expected_states(sides, row_id), "wanted")
    loaded_df = materialise(get_loaded_states(sides), "loaded")

    state_history = changes.groupBy(*keys, "changed_at").agg(
        latest_change(sides, changes)["state"].alias("state")
    )
    state_history = with_nearest_value(
        state_history, keys, ["changed_at"], struct(state), "previous"
    )
    state_history = join_null_safe(
        state_history, loaded_df.select(*keys, struct(state).alias("loaded")), keys
    )
    wildcard = lit(None).cast("string")
    affected_states = when(
        previous_state.isNull() | state.isNull(), array(wildcard)
    ).otherwise(array(previous_state, state))
    transitions = (
        state_history.withColumn("before", coalesce("previous", "loaded")["state"])
        .filter(~previous_state.eqNullSafe(state))
        .select(
            *keys,
            explode(affected_states).alias("audience"),
            col("changed_at").alias("opened_at"),
            state,
        )
    )
    exploded_expected_df = expected_df.withColumn(
        "audience", explode(array(wildcard, expected_state))
    )
    change_events = salted_join(
        exploded_expected_df, transitions, [*keys, "audience"], "inner"
    )

    events = change_events.unionByName(
        join_null_safe(expected_df, loaded_df, keys), allowMissingColumns=True
    )
    intervals = events.select(
        row_id, classify_state(expected_state, state).alias(STATUS_COLUMN), "opened_at"
    )
    intervals = with_nearest_value(
        intervals,
        [row_id],
        ["opened_at"],
        col("opened_at"),
        "closed_at",
        following=True,
    )
    return intervals.filter(col(STATUS_COLUMN) != MATCH)


def compute_daily_scorecards(sides: Sides, changes: DataFrame) -> DataFrame:
    """Return the end-of-day scorecard for each ``audit_date`` with at least one change.

    To avoid running one audit per day, each state of a key adds its counts on the day it takes effect and
    subtracts them on the day it is replaced. A running sum of these daily deltas then gives every scorecard.
    """
    keys = list(sides.keys)
    change_date = col("changed_at").cast("date").alias("since")
    states = changes.groupBy(*keys, change_date).agg(
        latest_change(sides, changes)["state"].alias("state")
    )
    # A key has at most one state per day, so window partition size is bounded by the number of days.
    states = states.unionByName(
        get_loaded_states(sides), allowMissingColumns=True
    ).withColumn(
        "until",
        lead("since").over(Window.partitionBy(keys).orderBy(asc_nulls_first("since"))),
    )

    origin_counts = sides.expected.groupBy(
        *keys, sides.content(sides.expected).alias("state")
    ).count()
    origin_counts = materialise(origin_counts, "wanted")
    states = join_null_safe(
        states, origin_counts.withColumnRenamed("count", "agreeing"), [*keys, "state"]
    )
    states = join_null_safe(
        states, origin_counts.groupBy(keys).agg(F.sum("count").alias("owners")), keys
    )
    key_exists = col("state").isNotNull()
    match_count = zeroifnull("agreeing")
    expected_count = zeroifnull("owners")
    count_deltas = {
        "matches": match_count,
        "mismatches": expected_count - match_count,
        "missing": -expected_count,
    }
    count_deltas["extra"] = (expected_count == 0).cast("long")

    boundaries = states.select(
        "*", posexplode(array("since", "until")).alias("is_end", "audit_date")
    )
    sign = (
        when(~key_exists, 0)
        .when(col("is_end") == 0, 1)
        .when(col("until").isNotNull(), -1)
        .otherwise(0)
    )
    deltas_df = boundaries.select(
        "audit_date",
        *[(sign * delta).alias(name) for name, delta in count_deltas.items()],
    )
    initial_missing_counts = origin_counts.select(col("count").alias("missing"))
    deltas_by_day = deltas_df.unionByName(
        initial_missing_counts, allowMissingColumns=True
    ).groupBy("audit_date")

    # An unpartitioned window is safe here because it processes only one row per day.
    cumulative_window = Window.orderBy(asc_nulls_first("audit_date"))
    totals = deltas_by_day.agg(
        *[
            F.sum(F.sum(name)).over(cumulative_window).alias(name)
            for name in STATUS_COUNT_COLUMNS
        ]
    )
    return score(totals.filter(col("audit_date").isNotNull()), ["audit_date"])
