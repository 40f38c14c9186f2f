"""Ridge and logistic regression by Newton's method, with one pass over the data per iteration.

Each pass aggregates the loss, gradient and Hessian within each task, for several models at once, so
only a few thousand values per task are shuffled. Models that differ only in their held-out fold
therefore share passes, and nothing is cached. Categorical terms are computed once per run of rows with
identical levels, and a large training set is encoded only once.
"""

import logging
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.models.encoding import FeatureLayout
from cohortstats.operators.bundles import coalesce_batches
from cohortstats.session import rows_per_task
from cohortstats.sources.workspace import checkpoint, releasing

log = logging.getLogger(__name__)

# L2 penalty on the slopes. It stabilises estimates for rare levels, and its effect shrinks as the row count grows.
_L2_PENALTY = 2.0
# A much smaller penalty keeps the intercept finite for a class that never occurs.
_INTERCEPT_L2_PENALTY = 0.1
_HISTORY_SIZE = 10
# Rows are sorted into runs one batch at a time, then split into blocks that fit in the CPU cache.
_SORTED_ROWS, _BLOCK_ROWS = 2**17, 2**13
# A task reading materialised blocks handles the rows of at most this many regular tasks.
_MERGE_FAN_IN = 8


@dataclass(frozen=True)
class Block:
    """Encoded rows, grouped into runs with identical categorical values.

    Attributes:
        numbers: One column per input row, holding a 1 for the intercept and the standardised numeric features.
        labels: The label of each row.
        folds: Each row's index into the held-out folds, or -1 if no model holds out its fold.
        starts: The start offset of each run.
        features: The active one-hot feature index per run and categorical column, as in ``FeatureLayout.unpack``.
    """

    numbers: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    starts: np.ndarray
    features: np.ndarray


BlockReader = Callable[[Iterator[pa.RecordBatch]], Iterator[Block]]


def _encoded(
    layout: FeatureLayout, left_out: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Block]:
    for batch in coalesce_batches(batches, _SORTED_ROWS):
        numeric, features = layout.unpack(batch["inputs"], order="F")
        labels = batch["label"].to_numpy()
        folds = np.full(len(batch), -1, np.int32)
        if left_out:
            folds = (
                pc.index_in(batch["fold"], pa.array(left_out, batch["fold"].type))
                .fill_null(-1)
                .to_numpy()
            )
        sort_keys = features.T.astype(np.min_scalar_type(layout.width), order="C")
        order = np.lexsort(sort_keys) if layout.categories else np.arange(len(batch))
        for indices in np.split(order, range(_BLOCK_ROWS, len(order), _BLOCK_ROWS)):
            standardised = np.ones((1 + len(layout.unit), len(indices)))
            block_features = features[indices]
            for row, values, centre, scale in zip(
                standardised[1:], numeric.T, layout.centre, layout.unit
            ):
                row[:] = (values.take(indices) - centre) / scale
            run_starts = np.flatnonzero(
                np.append(True, (block_features[1:] != block_features[:-1]).any(axis=1))
            )
            yield Block(
                standardised,
                labels[indices],
                folds[indices],
                run_starts,
                block_features[run_starts],
            )


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray | None, np.ndarray]:
    """Return the dictionary and indices (usually one byte each). Binary values are returned without a dictionary."""
    is_one = values == 1
    if (values == is_one).all():
        return None, is_one
    encoded = pa.array(values.astype(float, copy=False)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )


def _serialise_blocks(
    read: BlockReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in read(batches):
        encoded_cols = [
            _dictionary_encode(values) for values in (block.labels, *block.numbers)
        ]
        payload = pickle.dumps(
            (encoded_cols, block.folds, block.starts, block.features)
        )
        yield pa.record_batch(
            [[pa.compress(payload, "zstd", asbytes=True)], [len(payload)]],
            ["content", "size"],
        )


def _deserialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for payload, size in zip(*batch.columns):
            encoded_cols, folds, run_starts, features = pickle.loads(
                pa.decompress(payload.as_buffer(), size.as_py(), "zstd")
            )
            values = np.empty((len(encoded_cols), len(folds)))
            for row, (dictionary, indices) in zip(values, encoded_cols):
                row[:] = indices if dictionary is None else dictionary.take(indices)
            yield Block(values[1:], values[0], folds, run_starts, features)


def _materialise_blocks(
    examples_df: DataFrame, read: BlockReader, rows: int
) -> DataFrame:
    """Checkpoint the examples as encoded blocks. Per-row work is cheap, so coalesce to a few full waves of tasks."""
    spark = examples_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(rows / (num_cores * _MERGE_FAN_IN * rows_per_task(spark)))
    return checkpoint(
        examples_df.mapInArrow(
            partial(_serialise_blocks, read), "content binary, size long"
        )
    ).coalesce(num_cores * num_waves)


@dataclass(frozen=True)
class Objective:
    """Loss function of a linear model: log loss for the given number of ``classes``, or squared error if None.

    Weights have one row per output, holding an intercept and a slope per standardised feature. The first
    class is the reference: it has no output and its score is 0. The full Hessian is computed for the
    numeric features and the ``coupled_levels`` most frequent levels. The remaining levels use a diagonal
    approximation, which may take more iterations but converges to the same optimum.
    """

    layout: FeatureLayout
    classes: int | None
    coupled_levels: int = 64

    @property
    def shape(self) -> tuple[int, int]:
        """The shape of the weight matrix."""
        return self.classes - 1 if self.classes else 1, 1 + self.layout.width

    @property
    def coupled(self) -> int:
        """The number of weights per output in the dense block of the Hessian."""
        return self.shape[1] - max(len(self.layout.codes) - self.coupled_levels, 0)

    @property
    def size(self) -> int:
        """The length of the vector returned by ``sums``."""
        num_outputs, width = self.shape
        return (
            1
            + num_outputs * width
            + (num_outputs * self.coupled) ** 2
            + num_outputs * (width - self.coupled)
        )

    def design(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the one-hot matrix of coupled levels, and each level's index among the uncoupled weights.

        Levels without an uncoupled weight get a sentinel index one past the end.
        """
        one_hot = np.zeros((len(features), self.coupled + 1))
        np.put_along_axis(one_hot, np.minimum(features + 1, self.coupled), 1, axis=1)
        uncoupled_indices = (
            np.where(features + 1 < self.coupled, self.shape[1], features + 1)
            - self.coupled
        )
        return one_hot[:, 1 + len(self.layout.unit) : -1], uncoupled_indices

    def sums(self, weights: np.ndarray, block: Block, mask: np.ndarray) -> np.ndarray:
        """Return the loss, gradient, coupled Hessian and uncoupled diagonal over the rows in ``mask``, as one vector."""
        num_outputs = len(weights)
        num_uncoupled = self.shape[1] - self.coupled
        numeric, (one_hot, uncoupled_indices) = block.numbers, self.design(
            block.features
        )
        run_scores = np.hstack([weights, np.zeros((num_outputs, 1))])[
            :, block.features + 1
        ].sum(axis=2)
        scores = weights[:, : len(numeric)] @ numeric + run_scores.repeat(
            np.diff(block.starts, append=len(mask)), axis=1
        )
        if self.classes:
            targets = block.labels == np.arange(1, self.classes)[:, None]
            max_score = scores.max(axis=0, initial=0)
            exp_scores = np.exp(scores - max_score)
            normaliser = np.exp(-max_score) + exp_scores.sum(axis=0)
            probs = exp_scores / normaliser
            loss = (
                max_score + np.log(normaliser) - (scores * targets).sum(axis=0)
            ) @ mask
            errors = (probs - targets) * mask
            hessian_weights = (probs * mask)[:, None] * (
                np.eye(num_outputs)[:, :, None] - probs
            )
        else:
            errors = (scores - block.labels) * mask
            loss = (errors**2).sum() / 2
            hessian_weights = np.ones((1, 1, 1)) * mask

        def sum_by_run(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, block.starts, axis=1)

        def sum_by_uncoupled_level(values: np.ndarray) -> np.ndarray:
            if not num_uncoupled:
                return np.zeros((num_outputs, 0))
            repeated_sums = sum_by_run(values).repeat(
                uncoupled_indices.shape[1], axis=1
            )
            return np.array(
                [
                    np.bincount(uncoupled_indices.ravel(), row, num_uncoupled + 1)[:-1]
                    for row in repeated_sums
                ]
            )

        hessian = np.zeros((num_outputs, self.coupled, num_outputs, self.coupled))
        for a, b in combinations_with_replacement(range(num_outputs), 2):
            weighted = numeric * hessian_weights[a, b]
            run_sums = sum_by_run(weighted)
            cross_terms = run_sums @ one_hot
            submatrices = [
                [weighted @ numeric.T, cross_terms],
                [cross_terms.T, (one_hot.T * run_sums[0]) @ one_hot],
            ]
            hessian[a, :, b] = hessian[b, :, a] = np.block(submatrices)
        gradient = np.hstack(
            [
                errors @ numeric.T,
                sum_by_run(errors) @ one_hot,
                sum_by_uncoupled_level(errors),
            ]
        )
        return np.concatenate(
            [
                [loss],
                gradient,
                hessian,
                sum_by_uncoupled_level(hessian_weights.diagonal().T),
            ],
            axis=None,
        )


class FitState:
    """Optimiser state for one model: the best ``weights`` so far and the ``trial`` weights to evaluate next."""

    def __init__(self, objective: Objective, left_out: str | None) -> None:
        self.objective = objective
        self.left_out = left_out
        self.weights = self.trial = np.zeros(objective.shape)
        self.converged, self.iterations = False, 0
        self._loss = np.inf
        self._gradient = None
        self._steps = []
        self._ridge = np.array(
            [_INTERCEPT_L2_PENALTY, *[_L2_PENALTY] * objective.layout.width]
        )

    def advance(self, sums: np.ndarray, tolerance: float) -> None:
        """Update from the sums at the trial weights: halve the step if the loss rose, else take a Newton step."""
        self.iterations += 1
        loss = sums[0] + (self._ridge * self.trial**2).sum() / 2
        if loss > self._loss * (1 + tolerance):
            self.trial = (self.weights + self.trial) / 2
            return
        gradient = (
            sums[1 : 1 + self.trial.size].reshape(self.trial.shape)
            + self._ridge * self.trial
        )
        if self._gradient is not None and self.objective.coupled < len(self._ridge):
            self._steps = [
                *self._steps,
                (self.trial - self.weights, gradient - self._gradient),
            ][-_HISTORY_SIZE:]
        self.weights, self._loss, self._gradient = self.trial, loss, gradient
        step = self._newton_step(sums[1 + self.trial.size :])
        self.converged = bool(np.vdot(step, gradient) / 2 <= tolerance * (1 + loss))
        self.trial = self.weights - step

    def _newton_step(self, hessian: np.ndarray) -> np.ndarray:
        """Solve for the Newton step, using the L-BFGS two-loop recursion to correct for omitted Hessian terms."""
        num_outputs = len(self.weights)
        num_coupled = self.objective.coupled
        step, alphas = self._gradient.copy(), []
        for weight_delta, gradient_delta in reversed(self._steps):
            alphas.append(
                np.vdot(weight_delta, step) / np.vdot(weight_delta, gradient_delta)
            )
            step -= alphas[-1] * gradient_delta
        dense, diagonal = np.split(hessian, [(num_outputs * num_coupled) ** 2])
        dense = dense.reshape(num_outputs * num_coupled, -1) + np.diag(
            np.tile(self._ridge[:num_coupled], num_outputs)
        )
        step[:, :num_coupled] = np.linalg.solve(
            dense, step[:, :num_coupled].ravel()
        ).reshape(num_outputs, num_coupled)
        step[:, num_coupled:] /= (
            diagonal.reshape(num_outputs, -1) + self._ridge[num_coupled:]
        )
        for (weight_delta, gradient_delta), alpha in zip(self._steps, reversed(alphas)):
            step += (
                alpha
                - np.vdot(gradient_delta, step) / np.vdot(weight_delta, gradient_delta)
            ) * weight_delta
        return step

    def raw_weights(self) -> np.ndarray:
        """Return the weights on the original, unstandardised feature scale."""
        centre = self.objective.layout.centre
        scale = self.objective.layout.unit
        weights = (self.trial if self.converged else self.weights).copy()
        weights[:, 1 : 1 + len(scale)] /= scale
        weights[:, 0] -= weights[:, 1 : 1 + len(scale)] @ centre
        return weights


def _evaluate_objective(
    examples_df: DataFrame,
    read: BlockReader,
    fits: Sequence[FitState],
    folds: Sequence[str],
) -> np.ndarray:
    """Aggregate ``Objective.sums`` for each fit at its trial weights, excluding its held-out fold."""
    trials = [(fit.trial, [*folds, None].index(fit.left_out)) for fit in fits]
    objective = fits[0].objective
    size = fits[0].objective.size

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(trials), size))
        for block in read(batches):
            for total, (weights, left_out) in zip(totals, trials):
                total += objective.sums(weights, block, block.folds != left_out)
        indices = np.flatnonzero(totals)
        yield pa.record_batch([indices, totals.ravel()[indices]], ["place", "amount"])

    sparse_totals = (
        examples_df.mapInArrow(aggregate_partition, "place long, amount double")
        .groupBy("place")
        .agg(F.sum("amount"))
        .toArrow()
    )
    totals = np.zeros(len(fits) * size)
    totals[sparse_totals[0].to_numpy()] = sparse_totals[1].to_numpy()
    return totals.reshape(len(fits), size)


def minimise(
    examples_df: DataFrame,
    objective: Objective,
    left_out: Sequence[str | None] = (None,),
    tolerance: float = 1e-9,
    give_up_after: int = 500,
    rows: int | None = None,
) -> list[FitState]:
    """Fit one model per held-out fold in ``left_out``.

    The examples need ``inputs``, a double ``label`` and, if any fold is held out, a ``fold`` column.
    A fit converges when the expected relative decrease in loss is within ``tolerance``, usually after
    about ten iterations. After ``give_up_after`` iterations it is returned as not converged and a
    warning is logged. Pass the row count as ``rows`` to avoid counting the examples first.
    """
    fits = [FitState(objective, fold) for fold in left_out]
    folds = [fold for fold in left_out if fold is not None]

    @releasing
    def run_iterations(source_df: DataFrame, read: BlockReader) -> None:
        row_count = source_df.count() if rows is None else rows
        if row_count > rows_per_task(source_df.sparkSession):
            source_df = _materialise_blocks(source_df, read, row_count)
            read = _deserialise_blocks
        while pending := [
            fit for fit in fits if not fit.converged and fit.iterations < give_up_after
        ]:
            for fit, sums in zip(
                pending, _evaluate_objective(source_df, read, pending, folds)
            ):
                fit.advance(sums, tolerance)

    run_iterations(examples_df, partial(_encoded, objective.layout, folds))
    if not all(fit.converged for fit in fits):
        log.warning("a linear model had not converged after %d steps", give_up_after)
    return fits
