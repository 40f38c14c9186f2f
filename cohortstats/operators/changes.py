"""Change data capture (CDC) for corrections, enrolments and withdrawals.

A change has a ``change_id``, a ``changed_at`` timestamp, an ``is_delete`` flag and the columns of a full
record. Changes may arrive duplicated or out of order: the latest by time, then by id, takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct

from cohortstats.operators.lookup import split_by_bloom_filter
from cohortstats.operators.records import drop_exact_duplicates
from cohortstats.operators.running import (
    max_aggregate,
    with_running_aggregates,
    min_aggregate,
    total,
)
from cohortstats.sources.workspace import stage

CHANGE_ORDER = ("changed_at", "change_id")


def get_latest_changes(
    changes: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key, with the record ``columns``."""
    payload = [name for name in columns if name != key]
    latest = F.max(struct(*CHANGE_ORDER, "is_delete", *payload))
    return changes.groupBy(key).agg(latest.alias("_latest")).select(key, "_latest.*")


def version_history(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history: one row per record version, with its validity period and end reason."""
    payload = [name for name in columns if name != key]
    version_count = total((~col("is_delete")).cast("int"))
    # Sort newest first, so the "before" aggregates cover the later changes.
    ordered = with_running_aggregates(
        drop_exact_duplicates(
            changes, "change_id", [key, "changed_at", "is_delete", *payload]
        ),
        [key],
        [desc(name) for name in CHANGE_ORDER],
        before={
            "_next": min_aggregate(struct(*CHANGE_ORDER, "is_delete")),
            "_later_versions": version_count,
        },
        overall={"_versions": version_count},
        sized_by=changes,
    )
    return ordered.filter(~col("is_delete")).select(
        "change_id",
        key,
        expr("int(_versions - _later_versions) AS version"),
        expr("changed_at AS valid_from"),
        expr("_next.changed_at AS valid_to"),
        expr(
            "CASE _next.is_delete WHEN true THEN 'withdrawal' WHEN false THEN 'correction' END AS ended_by"
        ),
        *payload,
    )


def with_record_as_of(
    events: DataFrame,
    time: str,
    originals: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """As-of join each event to the ``record`` that was current for its key at its ``time``.

    The record is the latest change up to that time, as a struct of its time, id, ``is_delete`` and ``columns``,
    falling back to the key's single row in ``originals``, with a null time and id. It is null if neither exists,
    or if the event's key or time is null. Events and records are unioned into one timeline per key, which
    avoids joining each event to every change for its key. Keys without events need no timeline.
    """
    initial_records = originals.select(key, *columns, lit(False).alias("is_delete"))
    versions = drop_exact_duplicates(
        changes, "change_id", [key, "changed_at", "is_delete", *columns]
    )
    records = versions.unionByName(initial_records, allowMissingColumns=True).select(
        key,
        col("changed_at").alias(time),
        struct(*CHANGE_ORDER, "is_delete", *columns).alias("_record"),
    )
    events = stage(events)
    _, records = split_by_bloom_filter(records, events, [key])
    timeline = stage(events.unionByName(records, allowMissingColumns=True))
    is_event = col("_record").isNull()
    is_unmatchable = is_event & (col(key).isNull() | col(time).isNull())
    # Break ties between events with the same timestamp, so a large group of them can be split across tasks.
    order = [time, is_event, *events.drop(key, time).columns]
    enriched = with_running_aggregates(
        timeline.filter(~is_unmatchable),
        [key],
        order,
        before={"record": max_aggregate(col("_record"))},
    )
    return (
        enriched.filter(is_event)
        .unionByName(timeline.filter(is_unmatchable), allowMissingColumns=True)
        .drop("_record")
    )
