"""Training, scoring and evaluation metrics for linear classifiers and regressors."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    inline,
    lit,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortstats.functions.columns import sum_columns, column, labelled_struct_array
from cohortstats.models.encoding import Encoding, FeatureLayout
from cohortstats.models.newton import FitState, Objective, minimise
from cohortstats.operators.ranks import rank_sum_tests
from cohortstats.operators.strata import totals

# Up to this many categorical levels, searching them for each row is cheaper than sending the row to Python.
_SEARCHED_LEVELS = 1024


def held_out(key: Column, one_in: int = 5) -> Column:
    """Return whether a record is in the test set. Splitting by key keeps a person's records in the same split."""
    return coalesce(key % one_in == 0, lit(False))


def _scores(
    layout: FeatureLayout,
    inputs: pa.StructArray,
    weights: np.ndarray,
    output: int | np.ndarray,
) -> np.ndarray:
    """Score each row using ``weights[output]``, which must end in a 0 for levels that have no feature."""
    numeric, features = layout.unpack(inputs)
    output = np.broadcast_to(output, len(inputs))
    numeric_scores = np.einsum(
        "rf,rf->r", weights[output, 1 : 1 + numeric.shape[1]], numeric
    )
    return (
        weights[output, 0]
        + numeric_scores
        + weights[output[:, None], features + 1].sum(axis=1)
    )


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: its encoding, weights (an intercept and then slopes, per output) and convergence status.

    Probabilities use native column expressions unless the categorical features have high cardinality.
    High-cardinality models and raw scores are evaluated with an Arrow UDF.
    """

    encoding: Encoding
    weights: Sequence[Sequence[float]]
    converged: bool
    iterations: int

    def to_json(self) -> dict:
        """Return the model as a JSON-serialisable dict."""
        return asdict(self)

    @classmethod
    def from_json(cls, data: Mapping) -> "LinearModel":
        """Restore a model from the output of ``to_json``."""
        return cls(
            Encoding(**data["encoding"]),
            data["weights"],
            data["converged"],
            data["iterations"],
        )

    def with_scores(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add one raw score column per output, using the given column names."""
        layout = self.encoding.layout()
        weights = np.pad(self.weights, ((0, 0), (0, 1)))

        @arrow_udf(StructType([StructField(name, DoubleType()) for name in names]))
        def scores(inputs: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [_scores(layout, inputs, weights, i) for i in range(len(names))], names
            )

        return (
            df.withColumn("_scores", scores(self.encoding.inputs()))
            .select("*", "_scores.*")
            .drop("_scores")
        )

    def with_probabilities(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add one probability column per class, using the given column names."""
        if len(self.encoding.levels) <= _SEARCHED_LEVELS:
            scores = [
                intercept + self.encoding.weighted_sum(slopes)
                for intercept, *slopes in self.weights
            ]
        else:
            df = self.with_scores(df, names)
            scores = [column(name) for name in names]
        # Using each score twice in one column gives it its own generated method, short enough to be JIT-compiled.
        scored_df = df.withColumn("_scores", array(greatest(*scores), *scores))
        exp_scores = {
            name: expr(f"exp(_scores[{i}] - _scores[0])")
            for i, name in enumerate(names, start=1)
        }
        return scored_df.withColumns(
            {
                name: exp_score / sum_columns(exp_scores.values())
                for name, exp_score in exp_scores.items()
            }
        ).drop("_scores")


def _build_examples(
    df: DataFrame, encoding: Encoding, label: Column, *extra_cols: Column
) -> DataFrame:
    return df.filter(label.isNotNull()).select(
        encoding.inputs().alias("inputs"), label.alias("label"), *extra_cols
    )


def _build_classifier(encoding: Encoding, fit: FitState) -> LinearModel:
    weights = np.pad(fit.raw_weights(), ((1, 0), (0, 0)))
    return LinearModel(encoding, weights.tolist(), fit.converged, fit.iterations)


def fit_classifier(
    df: DataFrame, encoding: Encoding, label: str, classes: int = 2
) -> LinearModel:
    """Fit a logistic regression on the rows with a non-null ``label``, which ranges from 0 to ``classes - 1``.

    A class absent from the training data still gets a small probability, so no outcome is predicted as impossible.
    """
    (fit,) = minimise(
        _build_examples(df, encoding, column(label).cast("double")),
        Objective(encoding.layout(), classes),
    )
    return _build_classifier(encoding, fit)


def fit_regressor(df: DataFrame, encoding: Encoding, label: str) -> LinearModel | None:
    """Fit a ridge regression on the rows with a non-null ``label``, or return None if there are none."""
    mean = df.agg(avg(column(label))).first()[0]
    if mean is None:
        return None
    (fit,) = minimise(
        _build_examples(df, encoding, column(label) - mean),
        Objective(encoding.layout(), None),
    )
    intercept, *slopes = fit.raw_weights()[0].tolist()
    return LinearModel(
        encoding, [[intercept + mean, *slopes]], fit.converged, fit.iterations
    )


def fit_fold_models(
    df: DataFrame, encoding: Encoding, outcome: str, fold_col: str, together: int = 16
) -> dict[str, LinearModel]:
    """Fit a classifier for each fold on the remaining folds, skipping it if they lack either outcome class.

    ``fold_col`` must be a string column without nulls. Up to ``together`` models share each pass over the data.
    """
    fold_counts = {
        name: np.array([row_count - cases, cases])
        for name, row_count, cases in totals(df, [fold_col], outcome).collect()
    }
    total_counts = sum(fold_counts.values())
    eligible_folds = sorted(
        name for name, counts in fold_counts.items() if (total_counts - counts).all()
    )
    examples_df = _build_examples(
        df, encoding, column(outcome).cast("double"), column(fold_col).alias("fold")
    )
    objective = Objective(encoding.layout(), 2)
    return {
        fit.left_out: _build_classifier(encoding, fit)
        for start in range(0, len(eligible_folds), together)
        for fit in minimise(
            examples_df,
            objective,
            eligible_folds[start : start + together],
            rows=total_counts.sum(),
        )
    }


def predict_out_of_fold(
    df: DataFrame, models: Mapping[str, LinearModel], fold_col: str
) -> DataFrame:
    """Add each row's ``probability`` using its fold's model from ``fit_fold_models``, or null if there is none."""
    if not models:
        return df.withColumn("probability", lit(None).cast("double"))
    encoding = next(iter(models.values())).encoding
    names = list(models)
    layout = encoding.layout()
    weights = np.pad([model.weights[1] for model in models.values()], ((0, 0), (0, 1)))

    @arrow_udf(DoubleType())
    def log_odds(inputs: pa.Array, folds: pa.Array) -> pa.Array:
        model_indices = (
            pc.index_in(folds, pa.array(names, folds.type)).fill_null(-1).to_numpy()
        )
        return pa.array(
            _scores(layout, inputs, weights, model_indices), mask=model_indices < 0
        )

    return df.withColumn(
        "probability", 1 / (1 + exp(-log_odds(encoding.inputs(), column(fold_col))))
    )


def compute_roc_auc(
    df: DataFrame,
    score_cols: Sequence[str],
    outcome: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact area under the ROC curve per group and ``predictor``."""
    return rank_sum_tests(df, score_cols, outcome, group_cols).select(
        *group_cols,
        col("variable").alias("predictor"),
        "n_no_disease",
        "n_disease",
        "auc",
    )


def compute_mse(
    df: DataFrame, predictions: Mapping[str, Column], target_col: str
) -> DataFrame:
    """Compute the ``mean_squared_error`` per ``predictor`` over the ``n`` rows with a non-null target and prediction."""
    squared_errors = {
        name: F.pow(prediction - column(target_col), 2)
        for name, prediction in predictions.items()
    }
    metrics = {
        name: [count(error).alias("n"), avg(error).alias("mean_squared_error")]
        for name, error in squared_errors.items()
    }
    return df.agg(labelled_struct_array("predictor", metrics).alias("errors")).select(
        inline("errors")
    )
