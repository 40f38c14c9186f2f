"""Measures of how well risk factors and scores discriminate between cases and controls."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, inline, least, when

from cohortstats.functions.columns import column, labelled_struct_array
from cohortstats.functions.tails import Z_95
from cohortstats.operators.reshape import add_missing_variables
from cohortstats.operators.strata import totals


def odds_ratios(
    frame: DataFrame, exposures: Mapping[str, Column], outcome: str, site: str
) -> DataFrame:
    """Compute each 0/1 exposure's 2x2 table, odds ratio with Woolf's interval, and Mantel-Haenszel odds ratio.

    The crude odds ratio and its confidence interval are null if any cell count is zero.
    """
    case = column(outcome)
    aggregates = {
        name: [F.sum(exposed * case).alias("a"), F.sum(exposed).alias("exposed")]
        for name, exposed in exposures.items()
    }
    tables = (
        frame.groupBy(site)
        .agg(
            count("*").alias("n"),
            F.sum(case).alias("cases"),
            labelled_struct_array("variable", aggregates).alias("factors"),
        )
        .select("n", "cases", inline("factors"))
        .selectExpr(
            "variable",
            "n",
            "a",
            "exposed - a AS b",
            "cases - a AS c",
            "n - exposed - cases + a AS d",
        )
        .groupBy("variable")
        .agg(
            *[F.sum(cell).alias(cell) for cell in "abcd"],
            expr("try_divide(sum(a / n * d), sum(b / n * c)) AS adjusted"),
        )
    )
    all_cells_positive = least(*"abcd") > 0
    odds_ratio = expr("double(a) * d / (double(b) * c)")
    error_factor = exp(Z_95 * expr("sqrt(1 / a + 1 / b + 1 / c + 1 / d)"))
    return add_missing_variables(tables, list(exposures), counts=list("abcd")).select(
        col("variable").alias("factor"),
        col("a").alias("exposed_cases"),
        col("b").alias("exposed_controls"),
        col("c").alias("unexposed_cases"),
        col("d").alias("unexposed_controls"),
        when(all_cells_positive, odds_ratio).alias("odds_ratio"),
        when(all_cells_positive, odds_ratio / error_factor).alias("ci_low"),
        when(all_cells_positive, odds_ratio * error_factor).alias("ci_high"),
        col("adjusted").alias("site_adjusted_odds_ratio"),
    )


def evaluate_thresholds(
    frame: DataFrame, score: str, max_score: int, outcome: str
) -> DataFrame:
    """Compute the confusion matrix and ROC metrics at each threshold of an integer score from 0 to ``max_score``.

    Scores at or above the threshold are positive. The last threshold exceeds every score. ``auc`` is the
    same in all rows.
    """
    roc_points = [
        f"""named_struct(
            'threshold', {threshold},
            'true_pos', coalesce(sum(cases) FILTER (WHERE score >= {threshold}), 0),
            'false_pos', coalesce(sum(controls) FILTER (WHERE score >= {threshold}), 0))"""
        for threshold in range(max_score + 2)
    ]
    trapezoid = "(curve[i].false_pos - curve[i + 1].false_pos) / 2 * (curve[i].true_pos + curve[i + 1].true_pos)"
    return (
        totals(frame, [score], outcome)
        .selectExpr(
            f"{score} AS score",
            "disease_count AS cases",
            "total_count - disease_count AS controls",
        )
        .selectExpr(f"array({', '.join(roc_points)}) AS curve")
        .selectExpr(
            "curve[0].true_pos AS cases",
            "curve[0].false_pos AS controls",
            f"aggregate(sequence(0, {max_score}), 0D, (area, i) -> area + {trapezoid}) AS area",
            "inline(curve)",
        )
        .selectExpr(
            "threshold",
            "true_pos",
            "false_pos",
            "cases - true_pos AS false_neg",
            "controls - false_pos AS true_neg",
            "try_divide(true_pos, cases) AS sensitivity",
            "try_divide(controls - false_pos, controls) AS specificity",
            "try_divide(true_pos, true_pos + false_pos) AS ppv",
            "try_divide(area, double(cases) * controls) AS auc",
        )
    )
