"""Compute a table's category counts, stratum totals, moments and correlations in a single scan.

The scan computes value counts for each categorical column, plus sums, ranges and co-moments at the
finest stratum grain. All other statistics are derived from this small pre-aggregated table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, lit, posexplode, stack, when

from cohortstats.functions.columns import column, quote_identifier
from cohortstats.operators.moments import pivot_moments_by_outcome
from cohortstats.operators.strata import roll_up_totals
from cohortstats.sources.workspace import checkpoint


@dataclass(frozen=True)
class Summary:
    """Pre-aggregated statistics. For each outcome, ``cells`` has one row per category value and per stratum."""

    cells: DataFrame
    categories: Sequence[str]
    outcome: str
    measures: Sequence[str]
    summed: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        categories: Sequence[str],
        strata: Sequence[str],
        outcome: str,
        measures: Sequence[str],
        extra_sum_cols: Sequence[str] = (),
    ) -> "Summary":
        """Summarise ``df`` in one scan. ``strata`` are low-cardinality keys, and ``outcome`` is a 0/1 column."""
        sum_cols = [*measures, *extra_sum_cols]
        agg_exprs = {}
        for i, name in enumerate(sum_cols):
            agg_funcs = (
                ("sum", "count", "var_pop", "min", "max")
                if name in measures
                else ("sum", "count")
            )
            agg_exprs |= {
                f"{func}_{i}": f"{func}(double({quote_identifier(name)}))"
                for func in agg_funcs
            }
        zero_filled = [
            f"coalesce(double({quote_identifier(name)}), 0D)" for name in measures
        ]
        for a, b in combinations(range(len(measures)), 2):
            agg_exprs[f"covar_{a}_{b}"] = (
                f"covar_pop({zero_filled[a]}, {zero_filled[b]})"
            )

        # Emit each row once per categorical column, plus once as part 0 for the stratum aggregates.
        values = [lit(None), *map(column, categories)]
        stack_args = [
            arg
            for part, value in enumerate(values)
            for arg in (lit(part), value.cast("string"))
        ]
        stratum_keys = [
            when(col("_part") == 0, column(name)).alias(name) for name in strata
        ]
        cells = (
            df.select(
                "*", stack(lit(len(values)), *stack_args).alias("_part", "_category")
            )
            .groupBy("_part", "_category", outcome, *stratum_keys)
            .agg(
                count("*").alias("rows"),
                *[
                    F.expr(f"{expr} FILTER (WHERE _part = 0) AS {name}")
                    for name, expr in agg_exprs.items()
                ],
            )
        )
        return cls(checkpoint(cells), categories, outcome, measures, sum_cols)

    def category_counts(self) -> DataFrame:
        """Return healthy and diseased counts per category value, matching ``contingency.category_counts``."""
        variable = element_at(lit(list(self.categories)), col("_part"))
        count_exprs = [
            F.expr(f"sum(IF({quote_identifier(self.outcome)} = {code}, rows, 0))")
            for code in (0, 1)
        ]
        counts_df = (
            self.cells.filter("_part > 0")
            .groupBy(variable, "_category")
            .agg(*count_exprs)
        )
        return counts_df.toDF("variable", "category", "healthy", "diseased")

    def totals(self, keys: Sequence[str]) -> DataFrame:
        """Return totals grouped by a subset of the stratum keys or the outcome, matching ``strata.totals``."""
        metric_cols = [
            col(f"{func}_{i}").alias(f"{func}_of_{name}")
            for func in ("sum", "count")
            for i, name in enumerate(self.summed)
        ]
        disease_count = (col("rows") * column(self.outcome)).alias("disease_count")
        return roll_up_totals(
            self._strata().select(
                *keys, col("rows").alias("total_count"), disease_count, *metric_cols
            ),
            keys,
        )

    def cohort_moments(self) -> DataFrame:
        """Return moments matching ``moments.cohort_moments``, pooled around the cohort mean for numerical stability."""
        indices = range(len(self.measures))
        window = f"OVER (PARTITION BY {quote_identifier(self.outcome)})"
        cohort_means = [
            f"try_divide(sum(sum_{i}) {window}, sum(count_{i}) {window}) AS centre_{i}"
            for i in indices
        ]

        def build_moments_sql(i: int) -> str:
            is_constant = f"min(min_{i}) = max(max_{i})"
            deviation = f"try_divide(sum_{i}, count_{i}) - centre_{i}"
            variance = f"try_divide(sum(count_{i} * (var_pop_{i} + pow({deviation}, 2))), sum(count_{i}))"
            return f"""named_struct(
                'n', sum(count_{i}),
                'mean', IF({is_constant}, min(min_{i}), max(centre_{i})),
                'variance_pop', IF({is_constant}, 0D, {variance}),
                'min', min(min_{i}),
                'max', max(max_{i}))"""

        moments = F.expr(
            f"array({', '.join(map(build_moments_sql, indices))}) AS moments"
        )
        by_outcome = (
            self._strata()
            .selectExpr("*", *cohort_means)
            .groupBy(self.outcome)
            .agg(moments)
        )
        return pivot_moments_by_outcome(by_outcome, self.measures, self.outcome)

    def upper_triangle(self) -> DataFrame:
        """Correlate the measures and outcome pairwise, matching ``correlation.upper_triangle`` with nulls as 0."""
        names = [*self.measures, self.outcome]
        outcome_idx = len(self.measures)
        outcome = f"double({quote_identifier(self.outcome)})"
        stat_exprs = [
            f"{outcome} AS {stat}_{outcome_idx}" for stat in ("mean", "low", "high")
        ]
        stat_exprs += [f"0D AS covar_{i}_{outcome_idx}" for i in range(outcome_idx + 1)]
        for i in range(outcome_idx):
            non_null_frac = f"(count_{i} / rows)"
            null_fill = f"IF(count_{i} < rows, 0D, NULL)"
            variance = f"{non_null_frac} * (var_pop_{i} + pow(try_divide(sum_{i}, count_{i}), 2) * (1 - {non_null_frac}))"
            stat_exprs += [
                f"coalesce(sum_{i}, 0D) / rows AS mean_{i}",
                f"coalesce({variance}, 0D) AS covar_{i}_{i}",
                f"least(min_{i}, {null_fill}) AS low_{i}",
                f"greatest(max_{i}, {null_fill}) AS high_{i}",
            ]
        window = "OVER (PARTITION BY _part)"
        deviations = [
            f"mean_{i} - sum(rows * mean_{i}) {window} / sum(rows) {window} AS gap_{i}"
            for i in range(outcome_idx + 1)
        ]

        def build_comoment_sql(a: int, b: int) -> str:
            return f"sum(rows * (covar_{a}_{b} + gap_{a} * gap_{b}))"

        def build_correlation_sql(a: int, b: int) -> str:
            corr = (
                "1D"
                if a == b
                else f"try_divide({build_comoment_sql(a, b)}, sqrt({build_comoment_sql(a, a)}) * sqrt({build_comoment_sql(b, b)}))"
            )
            return f"IF(min(low_{a}) < max(high_{a}) AND min(low_{b}) < max(high_{b}), {corr}, NULL)"

        pairs = list(combinations_with_replacement(range(outcome_idx + 1), 2))
        correlations_sql = f"array({', '.join(build_correlation_sql(*pair) for pair in pairs)}) AS found"
        variable_a, variable_b = (
            lit([names[pair[side]] for pair in pairs])[col("pair")] for side in (0, 1)
        )
        return (
            self._strata()
            .selectExpr("*", *stat_exprs)
            .selectExpr("*", *deviations)
            .selectExpr("coalesce(sum(rows), 0) AS pair_count", correlations_sql)
            .select("pair_count", posexplode("found").alias("pair", "correlation"))
            .select(
                variable_a.alias("variable_a"),
                variable_b.alias("variable_b"),
                "pair_count",
                "correlation",
            )
        )

    def _strata(self) -> DataFrame:
        """Return the few stratum rows, coalesced to one partition so that aggregating them needs no shuffle."""
        return self.cells.filter("_part = 0").coalesce(1)
