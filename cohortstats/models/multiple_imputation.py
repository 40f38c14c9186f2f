"""Multiple imputation of missing values, and pooling of test results across the imputed datasets.

Conditional on the outcome, measurements are modelled as multivariate normal and categorical variables
as independent. A missing outcome is sampled from its posterior under that model, and other missing
values are sampled conditional on the outcome. Each imputation has its own parameters, from a Bayesian
bootstrap over random folds of the rows, so the pooled tests also reflect parameter uncertainty.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from cohortstats.functions.columns import sum_columns, column, nested_literal
from cohortstats.functions.draws import normal_draw, uniform_draw
from cohortstats.functions.tails import f_p_value, two_sided_t_p_value
from cohortstats.models.gaussian import (
    Gaussian,
    MissingnessPattern,
    fit_gaussian,
    pattern_code,
    pattern_statistics,
    pool_moments,
    decode_pattern_mask,
)
from cohortstats.operators.contingency import category_counts
from cohortstats.operators.lookup import Lookup
from cohortstats.operators.running import with_running_aggregates, total
from cohortstats.session import run_concurrently
from cohortstats.sources.workspace import checkpoint, stage

NUM_FOLDS = 64

# Sampling slots (``tickets``) per row for weighted categorical sampling. Integer ranges leave no gaps between levels.
_SAMPLING_SLOTS_PER_ROW = 1024

# Jeffreys prior, so that every level has a non-zero probability under both outcomes.
_PRIOR_COUNT = 0.5

# With more draws than this in one codegen stage, the JVM would interpret the code instead of JIT-compiling it.
_DRAWS_PER_BATCH = 3
# Coalescing to more partitions than exist moves no rows; it only starts a new codegen stage.
_ALL_PARTITIONS = 2**24


def _reweight_patterns(
    patterns: Sequence[MissingnessPattern], fold_weights: np.ndarray
) -> list[MissingnessPattern]:
    """Pool the per-fold statistics of each missingness pattern using the given fold weights."""
    merged = []
    for present, group in groupby(patterns, key=lambda pattern: tuple(pattern.present)):
        folds = list(group)
        counts = np.array([fold.rows * fold_weights[fold.fold] for fold in folds])
        moments = pool_moments(
            counts,
            np.array([fold.mean for fold in folds]),
            np.array([fold.covariance for fold in folds]),
        )
        merged.append(MissingnessPattern(np.array(present), counts.sum(), *moments))
    return merged


def _imputation_coefficients(joint: Gaussian) -> list[dict]:
    """Compute the linear imputation coefficients for each missingness pattern of the measurements.

    ``joint`` covers the outcome followed by the measurements. ``log_odds`` holds an intercept and a
    coefficient per measurement. Each row of ``draws`` holds an intercept and coefficients for the
    outcome and the measurements, where missing measurements are replaced by standard normal noise.
    """
    num_measurements = len(joint.mean) - 1
    slopes, residual_cov = joint.given(decode_pattern_mask(1, num_measurements + 1))
    prevalence = joint.mean[0].clip(1e-9, 1 - 1e-9)
    mean_shift = slopes[1:, 0]
    healthy = Gaussian(joint.mean[1:] - prevalence * mean_shift, residual_cov[1:, 1:])
    coefficients = []
    for code in range(2**num_measurements):
        present = decode_pattern_mask(code, num_measurements)
        logit_slopes = healthy.precision(present) @ mean_shift
        intercept = np.log(prevalence / (1 - prevalence)) - logit_slopes @ (
            healthy.mean + mean_shift / 2
        )
        slopes, residual_cov = healthy.given(present)
        eigenvalues, eigenvectors = np.linalg.eigh(residual_cov)
        noise_scale = (
            (eigenvectors * np.sqrt(eigenvalues.clip(0))) @ eigenvectors.T * ~present
        )
        residual_map = np.eye(num_measurements) - slopes
        draw_weights = np.column_stack(
            [
                residual_map @ healthy.mean,
                residual_map @ mean_shift,
                slopes + noise_scale,
            ]
        )
        coefficients.append(
            {"log_odds": [intercept, *logit_slopes], "draws": draw_weights.tolist()}
        )
    return coefficients


def _build_sampling_ranges(counts_df: DataFrame, fold_weights: np.ndarray) -> DataFrame:
    """Build integer ranges for weighted sampling, per ``variable``, ``completion`` and ``_outcome``.

    Each ``category`` gets a range of ``tickets`` slots starting at ``first``, out of ``all_tickets`` in its group.
    """
    weights = nested_literal(fold_weights.T.tolist(), "array<array<double>>")[
        col("fold").cast("int")
    ]
    range_size = F.round(
        (F.sum(col("rows") * col("weight")) + _PRIOR_COUNT) * _SAMPLING_SLOTS_PER_ROW
    ).cast("long")
    sizes_df = checkpoint(
        counts_df.dropna(subset="category")
        .selectExpr("*", "stack(2, 0, healthy, 1, diseased) AS (_outcome, rows)")
        .select("*", posexplode(weights).alias("completion", "weight"))
        .groupBy("variable", "completion", "_outcome", "category")
        .agg(range_size.alias("tickets"))
    )
    sums = {"all_tickets": total(col("tickets")), "levels": total(lit(1))}
    ranges_df = with_running_aggregates(
        sizes_df,
        ["variable", "completion", "_outcome"],
        ["category"],
        {"first": sums["all_tickets"]},
        sums,
    )
    # With as many blocks as levels, a draw joins to two candidate ranges on average within its block.
    return checkpoint(
        ranges_df.withColumn("block_size", expr("all_tickets DIV levels + 1"))
    )


@dataclass(frozen=True)
class Imputer:
    """Fitted parameters for all imputations. Categorical parameters are tables, so cardinality is unbounded.

    Attributes:
        rules: The ``_imputation_coefficients`` of each imputation.
        lotteries: Total sampling slots and block size, per non-empty categorical column, imputation and outcome.
        evidence: Log likelihood ratio for disease, per ``variable``, imputation and level.
        holders: Per ``variable`` and ``_slot`` join key, the levels whose sampling ranges overlap that block.
    """

    outcome: str
    measurements: tuple[str, ...]
    row_key: str
    seed: int
    rules: list[list[dict]]
    lotteries: Mapping[str, list]
    evidence: Lookup
    holders: Lookup

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        outcome: str,
        measurements: Sequence[str],
        categories: Sequence[str],
        row_key: str,
        num_imputations: int = 5,
        seed: int = 0,
    ) -> "Imputer":
        """Fit on the rows with a known 0/1 outcome. Missing values must be null and ``row_key`` must be unique."""
        fold = pmod(xxhash64(row_key), lit(NUM_FOLDS))
        labelled_df = df.dropna(subset=outcome).withColumn("fold", fold)
        bootstrap_weights = (
            np.random.default_rng(seed).dirichlet(np.ones(NUM_FOLDS), num_imputations)
            * NUM_FOLDS
        )
        patterns, ranges_df = run_concurrently(
            df.sparkSession,
            [
                lambda: pattern_statistics(labelled_df, [outcome, *measurements], fold),
                lambda: _build_sampling_ranges(
                    category_counts(labelled_df, categories, outcome, ["fold"]),
                    bootstrap_weights,
                ),
            ],
        )
        joints = [
            fit_gaussian(
                _reweight_patterns(patterns, weights),
                len(measurements) + 1,
                tolerance=1e-8,
            )
            for weights in bootstrap_weights
        ]
        coefficients = [_imputation_coefficients(joint) for joint in joints]

        sizes_df = ranges_df.select(
            "variable", "completion", "_outcome", "all_tickets", "block_size"
        ).distinct()
        sampling_sizes = {
            name: np.reshape(
                [row[3:] for row in rows], (num_imputations, 2, 2)
            ).tolist()
            for name, rows in groupby(
                sorted(sizes_df.collect()), key=lambda row: row.variable
            )
        }
        log_likelihood_ratio = expr(
            "sum((2 * _outcome - 1) * ln(tickets / all_tickets)) AS _evidence"
        )
        log_ratios_df = ranges_df.groupBy("variable", "completion", "category").agg(
            log_likelihood_ratio
        )
        block_ranges_df = ranges_df.selectExpr(
            "variable",
            "completion",
            "_outcome",
            "explode(sequence(first DIV block_size, (first + tickets - 1) DIV block_size)) AS _block",
            "category AS _drawn",
            "first AS _first",
            "first + tickets - 1 AS _last",
        ).select(
            "variable",
            _slot(col("_block"), col("_outcome"), num_imputations),
            "_drawn",
            "_first",
            "_last",
        )
        lookups = Lookup.computed(log_ratios_df), Lookup.stored(block_ranges_df)
        return cls(
            outcome,
            tuple(measurements),
            row_key,
            seed,
            coefficients,
            sampling_sizes,
            *lookups,
        )

    def complete(self, df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
        """Return each row once per ``completion``, with observed values kept and missing values imputed.

        Passing ``fields`` drops the other measurements and categorical columns without changing any imputed value.
        """
        modelled_cols = [*self.measurements, *self.lotteries]
        excluded_cols = (
            []
            if fields is None
            else [name for name in modelled_cols if name not in fields]
        )
        imputation_index = explode(sequence(lit(0), lit(len(self.rules) - 1)))
        result_df = df.withColumn(
            "_pattern", pattern_code(self.measurements)
        ).withColumn("completion", imputation_index)
        # Only rows with a missing outcome are joined to the log likelihood ratio lookups.
        has_outcome = column(self.outcome).isNotNull()
        result_df = self._draw_measurements(
            result_df.filter(has_outcome).unionByName(
                self._draw_outcome(result_df.filter(~has_outcome))
            )
        )
        result_df = result_df.select(*df.drop(*excluded_cols).columns, "completion")
        for i, name in enumerate(
            (name for name in self.lotteries if name not in excluded_cols), start=1
        ):
            result_df = self._draw_category(
                result_df, name, uniform_draw(*self._keys(name))
            )
            if i % _DRAWS_PER_BATCH == 0:
                result_df = result_df.coalesce(_ALL_PARTITIONS)
        return result_df

    def _keys(self, name: str) -> tuple[Column, ...]:
        return column(self.row_key), col("completion"), lit(f"{self.seed}/{name}")

    def _rule(self, key: str, data_type: str) -> Column:
        """Look up the coefficients under ``key`` for a row's imputation and missingness pattern."""
        table = [
            [coefficients[key] for coefficients in by_pattern]
            for by_pattern in self.rules
        ]
        return nested_literal(table, f"array<array<{data_type}>>")[col("completion")][
            col("_pattern")
        ]

    def _draw_outcome(self, df: DataFrame) -> DataFrame:
        """Sample each row's outcome from its posterior, given the observed values."""
        scored_df = df.withColumn("_all_evidence", lit(0.0))
        for name in self.lotteries:
            scored_df = self._add_evidence(scored_df, name)
        inputs = [coalesce(column(name), lit(0.0)) for name in self.measurements]
        probability = 1 / (
            1
            + exp(
                -_linear_predictor(self._rule("log_odds", "array<double>"), inputs)
                - col("_all_evidence")
            )
        )
        sampled_outcome = (uniform_draw(*self._keys(self.outcome)) < probability).cast(
            "int"
        )
        return scored_df.withColumn(self.outcome, sampled_outcome).select(*df.columns)

    def _draw_measurements(self, df: DataFrame) -> DataFrame:
        """Jointly impute missing measurements, given the outcome and the observed measurements."""
        observed_or_noise = {
            f"_input_{i}": coalesce(column(name), normal_draw(*self._keys(name)))
            for i, name in enumerate(self.measurements)
        }
        inputs = [column(self.outcome), *map(col, observed_or_noise)]
        imputed_cols = {
            name: coalesce(column(name), _linear_predictor(col(f"_draws_{i}"), inputs))
            for i, name in enumerate(self.measurements)
        }
        coefficients = self._rule("draws", "array<array<double>>")
        weights = struct(
            *[
                coefficients[i].alias(f"_draws_{i}")
                for i in range(len(self.measurements))
            ]
        )
        # Unlike a projection, a generator looks up the coefficients once per row rather than once per weight.
        return (
            df.withColumns(observed_or_noise)
            .select("*", inline(array(weights)))
            .withColumns(imputed_cols)
        )

    def _add_evidence(self, df: DataFrame, name: str) -> DataFrame:
        """Add the observed level's log likelihood ratio for disease to ``_all_evidence``."""
        joined_df = _join_lookup_step(
            self.evidence.of_variable(name, {"category": name}),
            df,
            ["completion", name],
        )
        return joined_df.withColumn(
            "_all_evidence", expr("_all_evidence + coalesce(_evidence, 0D)")
        ).drop("_evidence")

    def _draw_category(self, df: DataFrame, name: str, draw: Column) -> DataFrame:
        """Impute a categorical column: sample an index per null, join on its block and keep the range containing it."""
        sizes = nested_literal(self.lotteries[name], "array<array<array<long>>>")[
            col("completion")
        ][column(self.outcome)]
        sample_index = when(
            column(name).isNull(), least(floor(draw * sizes[0]), sizes[0] - 1)
        )
        block = call_function("div", col("_ticket"), sizes[1])
        sampled_df = df.withColumn("_ticket", sample_index).select(
            "*", _slot(block, column(self.outcome), len(self.rules))
        )
        range_lookup = self.holders.of_variable(name, {})
        if range_lookup.small:
            # A broadcast equi-join on a single integer key is an array lookup, which rows with a null key skip.
            joined_df = sampled_df.join(broadcast(range_lookup.table), "_slot", "left")
        else:
            joined_df = _join_lookup_step(range_lookup, sampled_df, ["_slot"])
        return (
            joined_df.filter("_ticket IS NULL OR _ticket BETWEEN _first AND _last")
            .withColumn(name, coalesce(column(name), "_drawn"))
            .select(*df.columns)
        )


def _slot(block: Column, outcome: Column, num_imputations: int) -> Column:
    """Encode the sampling block, ``completion`` and outcome as a single integer join key."""
    return ((block * num_imputations + col("completion")) * 2 + outcome).alias("_slot")


def _linear_predictor(weights: Column, inputs: Sequence[Column]) -> Column:
    """Return the intercept ``weights[0]`` plus the weighted inputs. Unlike an array loop, this supports codegen."""
    return sum_columns(
        weights[i] * value for i, value in enumerate([lit(1.0), *inputs])
    )


def _join_lookup_step(lookup: Lookup, df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join one lookup in a chain. A shuffle join reads its input twice, so the input is staged in that case."""
    return lookup.join(df if lookup.small else stage(df), on)


def pool_t_tests(tests_df: DataFrame) -> DataFrame:
    """Pool each variable's ``t_tests`` by Rubin's rules, with Barnard and Rubin's degrees of freedom.

    ``estimate`` is the diseased minus the healthy mean, and ``statistic`` has the opposite sign.
    """
    return (
        tests_df.groupBy("variable")
        .agg(
            expr("count(*) AS m"),
            expr("avg(mean_difference) AS estimate"),
            expr("avg(std_error * std_error) AS within"),
            expr("(1 + 1 / count(*)) * var_samp(mean_difference) AS between"),
            expr("avg(degrees_of_freedom) AS dof"),
        )
        .selectExpr(
            "*",
            "sqrt(within + between) AS std_error",
            "try_divide(between, within + between) AS share",
        )
        .selectExpr(
            "variable",
            "estimate",
            "std_error",
            "try_divide(-estimate, std_error) AS statistic",
            "1D AS numerator_dof",
            "1 / (share * share / (m - 1) + try_divide(dof + 3, (dof + 1) * dof * (1 - share))) AS denominator_dof",
            "share AS missing_information",
        )
        .withColumn(
            "p_value", two_sided_t_p_value(col("statistic"), col("denominator_dof"))
        )
    )


def pool_chi_square_tests(tests_df: DataFrame) -> DataFrame:
    """Pool each variable's ``chi_square_tests`` into an F ``statistic``; ``estimate`` is the mean Cramer's V.

    This is the D2 rule of Li, Meng, Raghunathan and Rubin (1991).
    """
    return (
        tests_df.groupBy("variable")
        .agg(
            expr("count(*) AS m"),
            expr("avg(cramers_v) AS estimate"),
            expr("avg(chi2_statistic) AS chi2"),
            expr("double(nullif(max(degrees_of_freedom), 0)) AS dof"),
            expr("(1 + 1 / count(*)) * var_samp(sqrt(chi2_statistic)) AS r"),
        )
        .selectExpr(
            "variable",
            "estimate",
            "IF(dof > 0, greatest((chi2 / dof - r * (m + 1) / (m - 1)) / (1 + r), 0D), NULL) AS statistic",
            "dof AS numerator_dof",
            # Degrees of freedom are infinite when all imputations agree; the lower bound on r keeps them finite.
            "pow(dof, -3 / m) * (m - 1) * pow(1 + 1 / greatest(r, 1e-9), 2) AS denominator_dof",
            "r / (1 + r) AS missing_information",
        )
        .withColumn(
            "p_value",
            f_p_value(col("statistic"), col("numerator_dof"), col("denominator_dof")),
        )
    )
