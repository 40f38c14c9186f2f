"""Streaming jobs on the feed of follow-up exams.

Every job deduplicates by exam id, no matter how late or how often an exam is delivered. This rules out
a watermark, so all seen ids stay in the state store. Use RocksDB for any sizeable feed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from cohortstats.functions.columns import column
from cohortstats.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    utc_date,
    utc_period_start,
)
from cohortstats.heart import EXAMS
from cohortstats.operators.cleaning import FillValues
from cohortstats.operators.mean_tests import t_tests
from cohortstats.operators.moments import (
    aggregate_moments_array,
    pivot_moments_by_outcome,
)
from cohortstats.operators.reshape import round_columns
from cohortstats.operators.sites import with_region
from cohortstats.operators.strata import roll_up_totals, with_rates_and_means
from cohortstats.sources.batches import BatchTable, UpsertTable
from cohortstats.streaming.runner import (
    deduplicate_stream,
    publish_batches,
    build_stream_writer,
)
from cohortstats.study import Study


def score_and_route(
    feed: DataFrame,
    study: Study,
    fill_values: FillValues,
    sites_df: DataFrame,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean and score each exam, add its site's ``health_region``, and append it to a Parquet table."""
    enriched_df = with_region(
        study.score(deduplicate_stream(feed, EXAMS.visit, feed.columns), fill_values),
        sites_df,
        study.site,
    )
    return (
        build_stream_writer(enriched_df, output_path, trigger_interval)
        .format("parquet")
        .start(output_path)
    )


def daily_risk_rates(
    feed: DataFrame,
    study: Study,
    fill_values: FillValues,
    daily_table: BatchTable,
    quarantine_table: BatchTable,
    late_after_hours: int = 168,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the disease rate of on-time exams per exam date and risk level in ``daily_table``.

    Late and undated exams are written to ``quarantine_table`` with a ``reason``. Lateness is computed
    from each exam's event time and ``received_at``, so it does not depend on arrival order.
    """
    is_late = (
        micros_between(EXAMS.time, "received_at") > late_after_hours * MICROS_PER_HOUR
    )
    reason = when(column(EXAMS.time).isNull(), "undated").when(is_late, "late")
    group_keys = ["exam_date", "risk_level"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_df.persist()
        quarantine_table.write(
            batch_df.withColumn("reason", reason).dropna(subset="reason"), batch_id
        )
        counts_df = (
            batch_df.dropna(subset=EXAMS.time)
            .withColumn("exam_date", utc_date(EXAMS.time))
            .groupBy(*group_keys)
            .agg(
                count_if(~is_late).alias("total_count"),
                count_if(~is_late & (column(study.outcome) == 1)).alias(
                    "disease_count"
                ),
                count_if(is_late).alias("late_count"),
            )
        )
        if batch_id > 0:
            counts_df = roll_up_totals(
                counts_df.union(
                    daily_table.read([batch_id - 1]).select(*counts_df.columns)
                ),
                group_keys,
            )
        return with_rates_and_means(counts_df).select(
            *group_keys,
            "total_count",
            "disease_count",
            "disease_rate_pct",
            "late_count",
        )

    scored_df = study.score(
        deduplicate_stream(feed, EXAMS.visit, feed.columns), fill_values
    )
    return publish_batches(
        scored_df, daily_table, "append", trigger_interval, process_batch
    )


def stream_t_tests(
    feed: DataFrame,
    study: Study,
    results_table: BatchTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish the healthy-versus-diseased t-tests after each batch. The aggregation state holds only the moments."""
    exams_df = deduplicate_stream(
        study.observe(feed), EXAMS.visit, [*study.measured, study.outcome]
    )

    def compute_t_tests(moments_df: DataFrame, batch_id: int) -> DataFrame:
        tests_df = t_tests(
            pivot_moments_by_outcome(moments_df, study.measured, study.outcome)
        )
        return round_columns(tests_df, {4: ["t_statistic"], 6: ["p_value"]}).select(
            "variable",
            "n_no_disease",
            "n_disease",
            "mean_no_disease",
            "mean_disease",
            "t_statistic",
            "p_value",
        )

    return publish_batches(
        aggregate_moments_array(exams_df, study.measured, [study.outcome]),
        results_table,
        "complete",
        trigger_interval,
        compute_t_tests,
    )


def patient_state(
    feed: DataFrame,
    study: Study,
    fill_values: FillValues,
    patients_table: UpsertTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each patient's latest and peak risk. The aggregates are commutative, so arrival order does not matter."""
    scored_df = study.score(feed.filter(EXAMS.placed()), fill_values)
    is_high_risk = col("risk_level") == study.risk.levels.labels[-1]
    latest_exam = F.max(EXAMS.stamped(col("risk_score")))
    state_df = (
        deduplicate_stream(
            scored_df,
            EXAMS.visit,
            [EXAMS.person, EXAMS.time, "risk_score", "risk_level"],
        )
        .groupBy(EXAMS.person)
        .agg(
            count("*").alias("exam_count"),
            latest_exam["visit"].alias("latest_exam_id"),
            latest_exam["time"].alias("latest_exam_time"),
            latest_exam["value"].alias("latest_risk_score"),
            F.max("risk_score").alias("peak_risk_score"),
            F.min(when(is_high_risk, column(EXAMS.time))).alias("first_high_time"),
        )
    )
    return publish_batches(state_df, patients_table, "update", trigger_interval)


def quality_alerts(
    feed: DataFrame,
    study: Study,
    monitored_col: str,
    weekly_table: UpsertTable,
    min_exams: int = 3,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the counts of missing readings per site and week of arrival.

    ``alert`` is true while a week has at least ``min_exams`` exams and ``monitored_col`` is null in over half of them.
    """
    reading_cols = list(dict.fromkeys([*study.cleaning.zero_is_missing, monitored_col]))
    exam_count = col("exam_count")
    counts_df = (
        deduplicate_stream(
            study.observe(feed), EXAMS.visit, [study.site, "received_at", *reading_cols]
        )
        .groupBy(
            study.site, utc_period_start("received_at", "week").alias("week_start")
        )
        .agg(
            count("*").alias("exam_count"),
            *[
                count_if(column(name).isNull()).alias(f"missing_{name}")
                for name in reading_cols
            ],
        )
        .withColumn(
            "alert",
            (exam_count >= min_exams)
            & (2 * col(f"missing_{monitored_col}") > exam_count),
        )
    )
    return publish_batches(counts_df, weekly_table, "update", trigger_interval)
