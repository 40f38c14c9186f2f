"""Tail probabilities of the normal, t, F and chi-square distributions.

Spark SQL has no incomplete beta or gamma function, so these call Apache Commons Math, which ships
with Spark. The calls use reflection and are intended for aggregated rows. Null input returns null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, try_reflect, when

# Standard normal critical value for a 95% confidence interval.
Z_95 = 1.96

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"

# Above this many denominator degrees of freedom, the beta function's argument rounds towards 1,
# while the chi-square approximation to the F distribution is accurate to eight decimal places.
_ASYMPTOTIC_DOF = 1e8


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = try_reflect(
        lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), lit(method), *double_args
    )
    return result.cast("double")


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return P(X >= statistic) for a chi-square distribution, or 1 for zero degrees of freedom."""
    return when(dof == 0, 1.0).otherwise(
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    )


def f_p_value(statistic: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return P(X >= statistic) for an F distribution."""
    scaled = statistic * dof_between
    total = scaled + dof_within
    a, b = dof_between / 2, dof_within / 2
    return (
        when(statistic.isNull(), None)
        .when(dof_within > _ASYMPTOTIC_DOF, chi_square_p_value(scaled, dof_between))
        .when(
            statistic < 1,
            1
            - _call_special_function(
                "Beta", "regularizedBeta", try_divide(scaled, total), a, b
            ),
        )
        .otherwise(
            _call_special_function(
                "Beta", "regularizedBeta", try_divide(dof_within, total), b, a
            )
        )
    )


def two_sided_t_p_value(statistic: Column, dof: Column) -> Column:
    """Return P(|X| >= |statistic|) for a Student's t distribution."""
    return f_p_value(statistic * statistic, lit(1), dof)


def two_sided_normal_tail(z_score: Column) -> Column:
    """Return P(|X| >= |z_score|) for the standard normal distribution."""
    return chi_square_p_value(z_score * z_score, lit(1))
