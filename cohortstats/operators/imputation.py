"""Alternatives to global mean imputation, and a sensitivity analysis of missing-data methods."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cohortstats.functions.columns import sum_columns, column, nested_literal
from cohortstats.functions.dates import MICROS_PER_DAY, micros_between
from cohortstats.operators.cleaning import (
    CleaningRules,
    fill_missing_values,
    fill_numeric_nulls,
)
from cohortstats.operators.lookup import Lookup
from cohortstats.operators.moments import cohort_moments
from cohortstats.operators.quantiles import (
    with_cumulative_counts,
    medians,
    value_counts,
)
from cohortstats.operators.records import drop_exact_duplicates
from cohortstats.operators.running import max_aggregate, with_running_aggregates
from cohortstats.operators.visits import Timeline
from cohortstats.session import run_concurrently


def _fill_and_count(
    frame: DataFrame, replacements: Mapping[str, Column], count_column: str
) -> DataFrame:
    filled_count = sum_columns(
        (column(name).isNull() & value.isNotNull()).cast("int")
        for name, value in replacements.items()
    )
    return fill_numeric_nulls(
        frame.withColumn(count_column, filled_count), replacements
    )


def fill_group_medians(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str], min_values: int = 5
) -> DataFrame:
    """Fill nulls with the exact median of the row's group, and add ``filled_count``.

    Groups with fewer than ``min_values`` non-null values fall back to the global median.
    """
    group_counts = with_cumulative_counts(value_counts(frame, columns, by), by)
    pooled_counts = group_counts.groupBy("variable", "value").agg(
        F.sum("count").alias("count")
    )
    median_aliases = {name: f"_median_{index}" for index, name in enumerate(columns)}
    group_medians = (
        medians(group_counts, by)
        .filter(col("n") >= min_values)
        .groupBy(*by)
        .agg(
            *[
                F.max(when(col("variable") == name, col("median"))).alias(
                    median_aliases[name]
                )
                for name in columns
            ]
        )
    )
    lookup, global_medians = run_concurrently(
        frame.sparkSession,
        [
            lambda: Lookup.computed(group_medians),
            lambda: {
                row.variable: row.median
                for row in medians(with_cumulative_counts(pooled_counts)).collect()
            },
        ],
    )
    replacements = {
        name: coalesce(median_aliases[name], lit(global_medians.get(name)))
        for name in columns
    }
    return _fill_and_count(lookup.join(frame, by), replacements, "filled_count").drop(
        *median_aliases.values()
    )


def forward_fill(
    visits: DataFrame, columns: Sequence[str], timeline: Timeline, max_days: int = 180
) -> DataFrame:
    """Forward-fill nulls with the person's most recent prior reading, if it is at most ``max_days`` old.

    Only observed readings are carried forward. Visits with a null person or time are neither filled nor
    used to fill others. Returns deduplicated visits, each with its ``carried_count``.
    """
    reading_aliases = {name: f"_last_{index}" for index, name in enumerate(columns)}
    last_readings = {
        reading_aliases[name]: max_aggregate(
            when(column(name).isNotNull(), timeline.stamped(column(name)))
        )
        for name in columns
    }
    keyed_visits = visits.withColumn(
        "_alone", when(~timeline.placed(), column(timeline.visit))
    )
    deduplicated = drop_exact_duplicates(
        keyed_visits, timeline.visit, keyed_visits.columns
    )
    history = with_running_aggregates(
        deduplicated,
        [timeline.person, "_alone"],
        timeline.order,
        before=last_readings,
        sized_by=keyed_visits,
    )
    replacements = {}
    for name in columns:
        reading = col(reading_aliases[name])
        age_micros = micros_between(reading["time"], timeline.time)
        replacements[name] = when(
            age_micros <= max_days * MICROS_PER_DAY, reading["value"]
        )
    return _fill_and_count(history, replacements, "carried_count").drop(
        "_alone", *reading_aliases.values()
    )


def moments_by_method(
    observed: DataFrame, rules: CleaningRules, required: Sequence[str], outcome: str
) -> DataFrame:
    """Compute ``cohort_moments`` for each mean-imputed variable under three missing-data methods.

    The ``method`` 'mean_fill' includes imputed values, 'available' uses only observed values, and
    'complete_case' uses only rows where every ``required`` column is non-null.
    """
    is_complete = (
        sum_columns(column(name).isNull().cast("int") for name in required) == 0
    )
    variants, variant_labels = {}, {}
    for name in rules.mean_filled:
        variant_labels[name] = {"variable": name, "method": "mean_fill"}
        for method, value in (
            ("available", column(name)),
            ("complete_case", when(is_complete, column(name))),
        ):
            variants[f"_{method}_{name}"] = value
            variant_labels[f"_{method}_{name}"] = {"variable": name, "method": method}
    label = nested_literal(
        variant_labels, "map<string, struct<variable: string, method: string>>"
    )[col("variable")]
    moments = cohort_moments(
        fill_missing_values(observed.withColumns(variants), rules),
        list(variant_labels),
        outcome,
    )
    return moments.withColumns(
        {"variable": label["variable"], "method": label["method"]}
    )
