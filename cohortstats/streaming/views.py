"""Materialised views of the study table, maintained incrementally by applying each version's delta.

The state holds only integers: row counts, and the sum of the values' mantissas per binary exponent.
Retracting a row therefore exactly reverses its insertion, whereas a running sum of doubles would retain
rounding error after an extreme outlier is corrected. The state does not grow with the row count.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from cohortstats.functions.columns import column, round_half_up
from cohortstats.operators.cleaning import collect_fill_values
from cohortstats.operators.reshape import melt
from cohortstats.operators.stratification import risk_score
from cohortstats.sources.batches import BatchTable
from cohortstats.sources.files import child
from cohortstats.sources.study_table import StudyTable
from cohortstats.sources.workspace import releasing
from cohortstats.streaming.runner import build_stream_writer
from cohortstats.study import Study


def _weighted_count_if(condition: Column) -> Column:
    return F.sum(when(condition, col("weight")).otherwise(0))


def _to_scaled_integers(df: DataFrame) -> DataFrame:
    """Encode each ``value`` as integer ``units`` of 2 ** ``scale``, multiplied by its weight. Nulls get a null scale."""
    scale_expr = (
        "IF(value IS NULL, NULL, greatest(int(floor(log2(abs(value)))) - 53, -1074))"
    )
    units_expr = (
        "CAST(coalesce(bigint(value / pow(2, scale)), 0) * weight AS DECIMAL(38, 0))"
    )
    return (
        df.withColumn("scale", expr(scale_expr))
        .withColumn("units", expr(units_expr))
        .drop("value")
    )


def _mean(fill_value: Column | None = None) -> Column:
    """Compute the mean from the aggregate state. Nulls are imputed with ``fill_value`` if given, or else ignored."""
    subtotal = col("units").cast("double") * F.pow(2, "scale")
    if fill_value is not None:
        subtotal = coalesce(subtotal, fill_value * col("weight"))
    return try_divide(F.sum(subtotal), _weighted_count_if(subtotal.isNotNull()))


class IncrementalView(ABC):
    """A summary that includes the mean of one ``measure``, written to ``published`` once per study table version."""

    def __init__(
        self, spark: SparkSession, path: str, study: Study, measure: str
    ) -> None:
        self.study, self.measure = study, measure
        self.published = BatchTable(spark, child(path, "published"))
        self._tallies = BatchTable(spark, child(path, "tallies"))

    @abstractmethod
    def classify(self, records_df: DataFrame) -> DataFrame:
        """Project raw records to the summary's grouping keys and a ``value``, keeping their ``weight``."""

    @abstractmethod
    def summarise(self, state_df: DataFrame) -> DataFrame:
        """Build the summary from the aggregate state, which holds the groups and their summed ``weight``."""

    @releasing
    def refresh(self, table: StudyTable, version: int) -> None:
        """Publish the summary for a version, with a full recompute only if the previous version has no saved state."""
        if self.published.has(version):
            return
        previous_version = table.version(before=version)
        if version > previous_version and self._tallies.has(previous_version):
            weighted_df = _to_scaled_integers(self.classify(table.difference(version)))
            weighted_df = weighted_df.unionByName(
                self._tallies.read([previous_version])
            )
        else:
            weighted_df = _to_scaled_integers(
                self.classify(table.read(version).withColumn("weight", lit(1)))
            )
        sums = [F.sum(name).alias(name) for name in ("weight", "units")]
        state_df = weighted_df.groupBy(
            *weighted_df.drop("weight", "units").columns
        ).agg(*sums)
        self._tallies.write(state_df.filter(col("weight") != 0), version)
        self.published.write(self.summarise(self._tallies.read([version])), version)


class SiteTotals(IncrementalView):
    """Per-site counts of all, changed and diseased records, with the mean of the observed values."""

    def classify(self, records_df: DataFrame) -> DataFrame:
        is_changed = col("change_id").isNotNull().alias("changed")
        value = column(self.measure).alias("value")
        return self.study.observe(records_df).select(
            self.study.site, is_changed, self.study.outcome, value, "weight"
        )

    def summarise(self, state_df: DataFrame) -> DataFrame:
        return state_df.groupBy(self.study.site).agg(
            F.sum("weight").alias("total_count"),
            _weighted_count_if(col("changed")).alias("changed_count"),
            _weighted_count_if(column(self.study.outcome) == 1).alias("disease_count"),
            _mean().alias(self.study.measurements[self.measure]),
        )


class RiskLevels(IncrementalView):
    """Record count, disease count and mean after imputation per risk level, with fill values refitted per version.

    New fill values can change the risk level of unchanged records. The state therefore holds the partial
    score from observed values and a null flag per reading, and imputed values are scored only at publish time.
    """

    def classify(self, records_df: DataFrame) -> DataFrame:
        imputed_cols = self.study.cleaning.mean_filled
        null_flags = {f"lacks_{name}": column(name).isNull() for name in imputed_cols}
        unimputed_df = self.study.score(
            records_df, dict.fromkeys(imputed_cols)
        ).withColumns(null_flags)
        return melt(
            unimputed_df,
            imputed_cols,
            ["risk_score", *null_flags, self.study.outcome, "weight"],
            "double",
        )

    def summarise(self, state_df: DataFrame) -> DataFrame:
        cleaning = self.study.cleaning
        risk = self.study.risk
        mean = round_half_up(_mean(), cleaning.mean_places)
        fill_values = collect_fill_values(
            state_df.groupBy("variable").agg(mean.alias("fill_value"))
        )
        imputed_values = {
            name: when(col(f"lacks_{name}"), lit(fill_values.get(name)).cast("double"))
            for name in cleaning.mean_filled
        }
        score = col("risk_score") + risk_score(
            factor for factor in risk.factors if factor.field in imputed_values
        )
        return (
            state_df.filter(col("variable") == self.measure)
            .withColumns(imputed_values)
            .groupBy(risk.levels.label(score).alias("risk_level"))
            .agg(
                F.sum("weight").alias("total_count"),
                _weighted_count_if(column(risk.outcome) == 1).alias("disease_count"),
                _mean(column(self.measure)).alias(
                    self.study.measurements[self.measure]
                ),
            )
        )


def apply_changes(
    changes_df: DataFrame,
    table: StudyTable,
    view: IncrementalView,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of changes to a newly created table as its next version, and refresh the view."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_df, batch_id + 1)
        view.refresh(table, batch_id + 1)

    return (
        build_stream_writer(changes_df, output_path, trigger_interval)
        .foreachBatch(apply_batch)
        .start()
    )
