"""Longitudinal analysis of patient visits. Duplicate deliveries of a visit are counted once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    product,
    struct,
    when,
)

from cohortstats.functions.columns import column
from cohortstats.functions.dates import MICROS_PER_DAY, micros_between
from cohortstats.functions.tails import chi_square_p_value
from cohortstats.operators.records import drop_exact_duplicates
from cohortstats.operators.running import max_aggregate, with_running_aggregates


@dataclass(frozen=True)
class Timeline:
    """Column names for a visit's patient ID, timestamp and unique visit ID, which is the tiebreaker."""

    person: str
    time: str
    visit: str

    @property
    def order(self) -> list[str]:
        """The sort keys for a patient's visits."""
        return [self.time, self.visit]

    def placed(self) -> Column:
        """Return a predicate that is true when the patient ID and timestamp are both non-null."""
        return column(self.person).isNotNull() & column(self.time).isNotNull()

    def stamped(self, value: Column) -> Column:
        """Build a struct of ``time``, ``visit`` and ``value``, so that its maximum holds the latest value."""
        return struct(
            column(self.time).alias("time"),
            column(self.visit).alias("visit"),
            value.alias("value"),
        )


def transitions(visits_df: DataFrame, level_col: str, timeline: Timeline) -> DataFrame:
    """Compute the count, distinct patients and mean days for each level transition between consecutive visits."""
    previous_visit = col("_previous")
    valid_df = visits_df.filter(timeline.placed())
    lagged_df = with_running_aggregates(
        drop_exact_duplicates(
            valid_df, timeline.visit, [timeline.person, timeline.time, level_col]
        ),
        [timeline.person],
        timeline.order,
        before={"_previous": max_aggregate(timeline.stamped(column(level_col)))},
        sized_by=valid_df,
    )
    return (
        lagged_df.filter(previous_visit.isNotNull())
        .groupBy(
            previous_visit["value"].alias("from_level"),
            column(level_col).alias("to_level"),
        )
        .agg(
            count("*").alias("transition_count"),
            count_distinct(timeline.person).alias("patient_count"),
            avg(
                micros_between(previous_visit["time"], timeline.time) / MICROS_PER_DAY
            ).alias("avg_days"),
        )
    )


def compute_time_to_event(
    visits_df: DataFrame, grade_col: str, group_col: str, timeline: Timeline
) -> DataFrame:
    """Compute time to event for patients whose first graded visit has grade 0, using that visit's ``group_col``.

    ``day`` is the number of whole days to the first grade above 0 (an ``event``), or to the last visit if censored.
    """
    visit_time = column(timeline.time)
    first_visit = col("_first")
    return (
        visits_df.filter(timeline.placed() & column(grade_col).isNotNull())
        .groupBy(timeline.person)
        .agg(
            F.min(timeline.stamped(struct(grade_col, group_col))).alias("_first"),
            F.min(when(column(grade_col) > 0, visit_time)).alias("_onset"),
            F.max(visit_time).alias("_last"),
        )
        .filter(first_visit["value"][grade_col] == 0)
        .select(
            timeline.person,
            first_visit["value"][group_col].alias(group_col),
            floor(
                micros_between(first_visit["time"], coalesce("_onset", "_last"))
                / MICROS_PER_DAY
            )
            .cast("int")
            .alias("day"),
            col("_onset").isNotNull().alias("event"),
        )
    )


def kaplan_meier(durations_df: DataFrame, group_col: str) -> DataFrame:
    """Estimate each group's survival curve from ``compute_time_to_event``, with a row per event or censoring day."""
    # The windows process one row per day, regardless of the number of patients.
    day_window = Window.partitionBy(group_col).orderBy("day")
    exit_count = col("event_count") + col("censored_count")
    return (
        durations_df.groupBy(group_col, "day")
        .agg(
            count_if("event").alias("event_count"),
            count_if(~col("event")).alias("censored_count"),
        )
        .withColumn("at_risk", F.sum(exit_count).over(day_window.orderBy(desc("day"))))
        .withColumn(
            "survival",
            product(1 - col("event_count") / col("at_risk")).over(day_window),
        )
        .select(
            group_col, "day", "at_risk", "event_count", "censored_count", "survival"
        )
    )


def log_rank_tests(
    durations_df: DataFrame, group_col: str, baseline: str, other_groups: Sequence[str]
) -> DataFrame:
    """Run a log-rank test of each of ``other_groups`` against ``baseline`` on ``compute_time_to_event`` output.

    Returns each group's observed events, its expected events under the null hypothesis of equal survival,
    the log-rank statistic with its ``p_value``, and Peto's estimate of the ``hazard_ratio``.
    """
    is_non_baseline = column(group_col) != baseline
    exit_count = col("count")
    comparisons = when(is_non_baseline, array(column(group_col))).otherwise(
        lit(list(other_groups))
    )
    daily_df = (
        durations_df.filter(column(group_col).isin(baseline, *other_groups))
        .groupBy(group_col, "day")
        .agg(count("*").alias("count"), count_if("event").alias("events"))
        .withColumn("_comparison", explode(comparisons))
        .groupBy("_comparison", "day")
        .agg(
            F.sum(exit_count).alias("ending"),
            F.sum(exit_count * is_non_baseline.cast("int")).alias("own_ending"),
            F.sum("events").alias("events"),
            F.sum(col("events") * is_non_baseline.cast("int")).alias("own_events"),
        )
    )
    at_risk_window = Window.partitionBy("_comparison").orderBy(desc("day"))
    at_risk = F.sum("ending").over(at_risk_window)
    return (
        daily_df.withColumns(
            {"n": at_risk, "share": F.sum("own_ending").over(at_risk_window) / at_risk}
        )
        .groupBy(col("_comparison").alias(group_col))
        .agg(
            expr("sum(own_events) AS event_count"),
            expr("sum(events * share) AS expected_count"),
            expr(
                "sum(events * share * (1 - share) * try_divide(n - events, n - 1)) AS variance"
            ),
        )
        .selectExpr(
            "* EXCEPT (variance)",
            "exp(try_divide(event_count - expected_count, variance)) AS hazard_ratio",
            "try_divide(pow(event_count - expected_count, 2), variance) AS chi2_statistic",
        )
        .withColumn("p_value", chi_square_p_value(col("chi2_statistic"), lit(1)))
    )
