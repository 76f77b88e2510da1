"""Logistic regression and linear SVC, training multiple models in each pass over the documents.

The losses, standardisation and optimiser follow the Spark ML documentation: L-BFGS, or OWL-QN under
an L1 penalty (Andrew and Gao, 2007). Spark ML would rescan the documents for every fold and
hyperparameter candidate. Here a single pass aggregates the gradients of all models.

Each optimiser holds about thirty vocabulary-sized vectors, which stay on the driver only if they
are small. Otherwise they are partitioned into blocks on the executors, and the driver computes the
same steps from their inner products alone (vector-free L-BFGS; Chen, Wang and Zhou, 2014). The
fitted models then remain distributed, and documents are scored on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    arrow_udf,
    col,
    exp,
    inline,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    spark_partition_id,
)

from textsignal.core.ordering import to_consecutive_ids
from textsignal.core.storage import checkpoint
from textsignal.operators.block_matrix import (
    BlockMatrix,
    partition_into_blocks,
    checkpoint_blocks,
    split_blocks,
    zip_blocks,
)

# Maximum total number of coefficients, across all models, to optimise on the driver.
DRIVER_COEFFICIENTS = 1 << 18
# Target block size: coefficients or margins across all models, and matrix entries.
BLOCK_VALUES = 1 << 18
BLOCK_ENTRIES = 1 << 21

# The line search backtracks if the objective does not decrease enough, which costs another pass.
_PASSES_PER_ITERATION = 2
_BACKTRACK_FACTOR = 0.25
_ARMIJO_CONSTANT = 1e-4
_TOLERANCE = 1e-6
_SUM_BATCH_SIZE = 1 << 14
# ``monotonically_increasing_id`` stores the row number in this many bits, below the partition ID.
_ROW_BITS = 33

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def log_loss(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative at signed margins (positive when correct)."""
    return np.logaddexp(0, -agreement), -np.exp(-np.logaddexp(0, agreement))


def hinge_loss(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the SVC hinge loss and its subgradient at signed margins (positive when correct)."""
    return np.maximum(1 - agreement, 0), -1.0 * (agreement < 1)


class FitConfig(NamedTuple):
    """Settings for one fit: the held-out fold, L1 and L2 penalties, and initial intercept."""

    held_out: int
    l1: float
    l2: float
    intercept: float


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one coefficient per feature and an intercept."""

    coefficients: np.ndarray
    intercept: float

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add ``margin``, the logistic ``probability`` of label 1, and ``prediction``."""
        coefficients_bc = documents.sparkSession.sparkContext.broadcast(
            self.coefficients
        )

        def dot(indices: pa.Array, values: pa.Array) -> pa.Array:
            row, feature, value = _flatten_sparse_vectors(indices, values)
            sums = np.bincount(
                row, value * coefficients_bc.value[feature], len(indices)
            )
            return pa.array(sums, pa.float64())

        margin = arrow_udf(dot, "double")("indices", "values") + self.intercept
        return documents.withColumn("margin", margin).withColumns(
            margin_outputs("margin")
        )

    def weights(self) -> dict[int, float]:
        """Return the non-zero coefficients, keyed by feature index."""
        nonzero_indices = self.coefficients.nonzero()[0]
        return dict(
            zip(nonzero_indices.tolist(), self.coefficients[nonzero_indices].tolist())
        )


@dataclass(frozen=True)
class DistributedLinearModel:
    """A linear model kept on the executors, as vector ``number`` of checkpointed ``blocks``."""

    blocks: RDD
    size: int
    number: int
    intercept: float

    @cached_property
    def coefficients(self) -> np.ndarray:
        """Collect all coefficients, encoding zeros in a bitmask. Not needed for scoring."""
        model_index = self.number

        def pack(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            values = block[model_index]
            return np.packbits(values != 0), values[values != 0]

        packed_blocks = zip_blocks(pack, self.blocks).collect()
        dense = np.zeros((self.size // len(packed_blocks) + 1, len(packed_blocks)))
        for block_id, (nonzero_mask, values) in enumerate(packed_blocks):
            dense[np.flatnonzero(np.unpackbits(nonzero_mask)), block_id] = values
        return dense.ravel()[: self.size]

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the same columns as ``LinearModel.transform``."""
        return with_margins(documents, {"margin": self}).withColumns(
            margin_outputs("margin")
        )

    def weights(self) -> dict[int, float]:
        """Return the non-zero coefficients, keyed by feature index."""
        return LinearModel(self.coefficients, self.intercept).weights()


def margin_outputs(margin: str) -> dict[str, Column]:
    """Derive the logistic ``probability`` of label 1 and ``prediction`` from a margin column."""
    probability = 1 / (1 + exp(-col(margin)))
    prediction = col(margin) > 0
    return {"probability": probability, "prediction": prediction.cast("int")}


def with_margins(
    documents: DataFrame, models: Mapping[str, DistributedLinearModel]
) -> DataFrame:
    """Add a named margin column for each model. The models must have been fitted together."""
    ((model_blocks, size),) = {(model.blocks, model.size) for model in models.values()}
    model_indices = [model.number for model in models.values()]
    num_rows, num_entries = documents.agg(
        F.count("*"), F.sum(array_size("indices"))
    ).first()
    min_blocks = _block_count(num_rows * len(models), num_entries or 0)
    coefficients = split_blocks(
        zip_blocks(lambda block: block[model_indices], model_blocks), min_blocks
    )
    num_blocks = coefficients.getNumPartitions()

    partitioned = documents.repartition(num_blocks).withColumn(
        "_row", monotonically_increasing_id()
    )
    rows = to_consecutive_ids(checkpoint(partitioned), "_row")
    matrix = _to_block_matrix(rows, "_row", rows.count(), size, num_blocks)
    try:
        sums = checkpoint(
            _blocks_to_rows(matrix.times(coefficients), documents.sparkSession)
        )
    finally:
        matrix.unpersist()
    margins = {
        name: col("_sums")[i] + models[name].intercept for i, name in enumerate(models)
    }
    return (
        rows.join(sums.hint("merge"), "_row").withColumns(margins).drop("_row", "_sums")
    )


def _block_count(values: int, num_entries: int) -> int:
    return math.ceil(max(values / BLOCK_VALUES, num_entries / BLOCK_ENTRIES))


def _to_block_matrix(
    rows: DataFrame, id_col: str, num_rows: int, size: int, num_blocks: int
) -> BlockMatrix:
    """Convert indexed sparse vectors to a matrix, with an empty last column for the intercept."""
    entries = rows.select(id_col, inline(arrays_zip("indices", "values")))
    return BlockMatrix(
        entries.toDF("row", "column", "value"), num_rows, size + 1, num_blocks
    )


def _blocks_to_rows(vectors: RDD, spark: SparkSession) -> DataFrame:
    """Convert vector blocks to ``_row, _sums``: each index and every vector's value at it."""
    indexed_blocks = vectors.mapPartitionsWithIndex(
        lambda i, blocks: ((i, block.T.tolist()) for block in blocks)
    )
    blocks_df = spark.createDataFrame(
        indexed_blocks, "block bigint, sums array<array<double>>"
    )
    row_id = col("pos").cast("bigint") * vectors.getNumPartitions() + col("block")
    return (
        blocks_df.select("block", posexplode("sums"))
        .select(row_id, "col")
        .toDF("_row", "_sums")
    )


def fit_linear(
    documents: DataFrame,
    size: int,
    problems: Sequence[FitConfig],
    loss: Loss,
    iterations: int,
) -> list[LinearModel] | list[DistributedLinearModel]:
    """Fit one model per ``FitConfig`` on checkpointed rows of ``label, fold, indices, values``."""
    fit = (
        _fit_on_driver
        if size * len(problems) <= DRIVER_COEFFICIENTS
        else _fit_distributed
    )
    return fit(documents, size, problems, loss, iterations)


def _fit_on_driver(
    documents: DataFrame,
    size: int,
    problems: Sequence[FitConfig],
    loss: Loss,
    iterations: int,
) -> list[LinearModel]:
    scalers = _fit_scalers(
        documents, size, sorted({problem.held_out for problem in problems})
    )
    optimizers = [_LocalOptimizer(size, problem, iterations) for problem in problems]
    for _ in range(_PASSES_PER_ITERATION * iterations + 1):
        active = [opt for opt in optimizers if opt.proposal is not None]
        if not active:
            break
        folds = [opt.problem.held_out for opt in active]
        models = [scalers[fold].model(opt.proposal) for fold, opt in zip(folds, active)]
        for opt, fold, sums in zip(
            active, folds, _compute_loss_and_gradient(documents, folds, models, loss)
        ):
            opt.advance(*scalers[fold].loss_and_gradient(sums))
    return [scalers[opt.problem.held_out].model(opt.point) for opt in optimizers]


class _Scaler(NamedTuple):
    """Converts between raw and standardised feature space, where the intercept comes last."""

    documents: float
    means: np.ndarray
    factors: np.ndarray

    def model(self, point: np.ndarray) -> LinearModel:
        coefficients = point[:-1] * self.factors
        return LinearModel(coefficients, float(point[-1] - coefficients @ self.means))

    def loss_and_gradient(self, sums: np.ndarray) -> tuple[float, np.ndarray]:
        feature_grad, (intercept_grad, loss) = np.split(sums / self.documents, [-2])
        standardised_grad = (feature_grad - intercept_grad * self.means) * self.factors
        return loss, np.append(standardised_grad, intercept_grad)


def _fit_scalers(
    documents: DataFrame, size: int, folds: Sequence[int]
) -> dict[int, _Scaler]:
    def compute_moments(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        row, feature, value = _flatten_sparse_vectors(batch["indices"], batch["values"])
        for fold in folds:
            train_mask = batch["fold"].to_numpy() != fold
            power_sums = [
                np.bincount(feature, train_mask[row] * value**power, size)
                for power in (1, 2)
            ]
            yield np.concatenate([*power_sums, [train_mask.sum()]])

    scalers = {}
    for fold, sums in zip(
        folds, _sum_over_batches(documents, compute_moments, (len(folds), 2 * size + 1))
    ):
        count, (means, mean_squares) = sums[-1], sums[:-1].reshape(2, size) / sums[-1]
        scalers[fold] = _Scaler(
            count, means, _compute_scale_factors(count, means, mean_squares)
        )
    return scalers


def _compute_scale_factors(
    count: float, means: np.ndarray, mean_squares: np.ndarray
) -> np.ndarray:
    """Return each feature's inverse standard deviation, or 0 for a constant feature."""
    variances = (mean_squares - means**2) * count / max(count - 1, 1)
    return np.power(
        variances, -0.5, np.zeros(len(means)), where=variances > 1e-12 * mean_squares
    )


def _compute_loss_and_gradient(
    documents: DataFrame,
    folds: Sequence[int],
    models: Sequence[LinearModel],
    loss: Loss,
) -> np.ndarray:
    """Sum the feature gradients, intercept gradient and loss over each model's training rows."""
    coefficients = np.array([model.coefficients for model in models])
    coefficients_bc = documents.sparkSession.sparkContext.broadcast(coefficients)
    size = coefficients.shape[1]
    intercepts = [model.intercept for model in models]

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        row, feature, value = _flatten_sparse_vectors(batch["indices"], batch["values"])
        sign = 2 * batch["label"].to_numpy() - 1
        for fold, weights, intercept in zip(folds, coefficients_bc.value, intercepts):
            margins = np.bincount(row, value * weights[feature], len(batch)) + intercept
            losses, derivatives = np.array(loss(sign * margins)) * (
                batch["fold"].to_numpy() != fold
            )
            feature_grad = np.bincount(feature, value * (sign * derivatives)[row], size)
            yield np.append(feature_grad, [(sign * derivatives).sum(), losses.sum()])

    totals = _sum_over_batches(documents, aggregate_batch, (len(models), size + 2))
    coefficients_bc.destroy()
    return totals


def _sum_over_batches(
    documents: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum a matrix over all batches. Each block is reduced in one task, in deterministic order."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (np.array(list(batch_fn(batch))) for batch in batches), np.zeros(shape)
        ).ravel()
        offsets = range(0, len(total), _SUM_BATCH_SIZE)
        blocks = [
            total[offset : offset + _SUM_BATCH_SIZE].tobytes() for offset in offsets
        ]
        yield pa.record_batch({"start": offsets, "sums": blocks})

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        total = sum(map(np.frombuffer, sorted(partial_sums["sums"].to_pylist())))
        return pa.table({"start": partial_sums["start"][:1], "sums": [total.tobytes()]})

    blocks = documents.mapInArrow(sum_partition, "start bigint, sums binary")
    if documents.rdd.getNumPartitions() > 1:
        blocks = blocks.groupBy("start").applyInArrow(merge_partial_sums, blocks.schema)
    return np.frombuffer(
        b"".join(sums for _, sums in sorted(blocks.collect()))
    ).reshape(shape)


class _LocalOptimizer:
    """Driver-side optimiser for one fit. Evaluate the loss at ``proposal``, then ``advance``."""

    def __init__(self, size: int, problem: FitConfig, iterations: int):
        self.problem = problem
        self.point = np.append(np.zeros(size), problem.intercept)
        is_penalised = np.arange(size + 1) < size
        self._l1 = problem.l1 * is_penalised
        self._l2 = problem.l2 * is_penalised
        self._proposals = self._descend(iterations)
        self.proposal: np.ndarray | None = next(self._proposals)

    def advance(self, loss: float, gradient: np.ndarray) -> None:
        """Set ``proposal`` to the next candidate point, or to None when ``point`` is final."""
        candidate = self.proposal
        objective = loss + self._l1 @ np.abs(candidate) + self._l2 @ candidate**2 / 2
        try:
            self.proposal = self._proposals.send(
                (objective, gradient + self._l2 * candidate)
            )
        except StopIteration:
            self.proposal = None

    def _descend(
        self, iterations: int
    ) -> Generator[np.ndarray, tuple[float, np.ndarray], None]:
        objective, gradient = yield self.point
        history = []
        for _ in range(iterations):
            point = self.point
            pseudo_grad = _compute_pseudo_gradient(point, gradient, self._l1)
            if np.linalg.norm(pseudo_grad) < _TOLERANCE:
                return
            step = -_apply_inverse_hessian(pseudo_grad, history)
            while True:
                candidate = _apply_step(point, step, pseudo_grad, self._l1)
                new_objective, new_gradient = yield candidate
                if new_objective < objective + _ARMIJO_CONSTANT * min(
                    pseudo_grad @ (candidate - point), 0
                ):
                    break
                step *= _BACKTRACK_FACTOR
            if (candidate - point) @ (new_gradient - gradient) > 0:
                history.append((candidate - point, new_gradient - gradient))
            self.point, improvement = candidate, objective - new_objective
            objective, gradient = new_objective, new_gradient
            if improvement < _TOLERANCE * objective:
                return


def _fit_distributed(
    documents: DataFrame,
    size: int,
    problems: Sequence[FitConfig],
    loss: Loss,
    iterations: int,
) -> list[DistributedLinearModel]:
    trainer = _DistributedTrainer(documents, size, problems, loss)
    optimizers = [
        _DistributedOptimizer(i, problem, iterations)
        for i, problem in enumerate(problems)
    ]
    try:
        for _ in range(_PASSES_PER_ITERATION * iterations + 1):
            if active := [opt for opt in optimizers if not opt.is_final]:
                trainer.advance(active)
        blocks = trainer.coefficients(optimizers)
        return [
            DistributedLinearModel(blocks, size, opt.number, opt.intercept)
            for opt in optimizers
        ]
    finally:
        trainer.unpersist()


class _FeatureBlock(NamedTuple):
    """Per-fold scaling statistics for a block of features. The intercept counts as a feature."""

    is_intercept: np.ndarray
    means: dict[int, np.ndarray]
    factors: dict[int, np.ndarray]

    def penalties(self, problem: FitConfig) -> tuple[np.ndarray, np.ndarray]:
        return problem.l1 * ~self.is_intercept, problem.l2 * ~self.is_intercept

    def coefficients(self, problem: FitConfig, point: np.ndarray) -> np.ndarray:
        return point * self.factors[problem.held_out]


# One block of (point, gradient) for each fit that accepted a step in a pass, keyed by model index.
_Visit = dict[int, tuple[np.ndarray, np.ndarray]]


class _DistributedOptimizer:
    """Vector-free optimiser for one fit. Takes the same steps as ``_LocalOptimizer``."""

    def __init__(self, model_index: int, problem: FitConfig, iterations: int):
        self.number, self.problem = model_index, problem
        self.intercept = problem.intercept
        self.is_final = False
        self._steps_left = iterations
        self._objective = math.inf
        # The next step, as a linear combination of the rows of ``basis``.
        self._mix = np.zeros(1)

    def basis(self, block: _FeatureBlock, iterates: Sequence[_Visit]) -> np.ndarray:
        """Stack one block of the past steps, gradient deltas and pseudo-gradient, in that order."""
        points, gradients = map(np.array, zip(*self._path(iterates)))
        pseudo_grad = _compute_pseudo_gradient(
            points[-1], gradients[-1], block.penalties(self.problem)[0]
        )
        return np.vstack(
            [np.diff(points, axis=0), np.diff(gradients, axis=0), pseudo_grad]
        )

    def propose(
        self, block: _FeatureBlock, iterates: Sequence[_Visit]
    ) -> tuple[np.ndarray, list[float]]:
        """Return a candidate block and its partial intercept, penalty and expected change."""
        l1, l2 = block.penalties(self.problem)
        candidate = self.problem.intercept * block.is_intercept
        expected_change = 0.0
        if path := self._path(iterates):
            point = path[-1][0]
            basis = self.basis(block, iterates)
            candidate = _apply_step(point, self._mix @ basis, basis[-1], l1)
            expected_change = basis[-1] @ (candidate - point)
        mean_offset = (
            block.coefficients(self.problem, candidate)
            @ block.means[self.problem.held_out]
        )
        penalty = l1 @ np.abs(candidate) + l2 @ candidate**2 / 2
        return candidate, [
            candidate @ block.is_intercept - mean_offset,
            penalty,
            expected_change,
        ]

    def judge(self, objective: float, expected_change: float, intercept: float) -> bool:
        """Accept the candidate if it meets the Armijo condition; otherwise backtrack."""
        if not objective < self._objective + _ARMIJO_CONSTANT * min(expected_change, 0):
            self._mix = self._mix * _BACKTRACK_FACTOR
            return False
        self.is_final = (
            not self._steps_left or self._objective - objective < _TOLERANCE * objective
        )
        self.intercept, self._objective = intercept, objective
        self._steps_left -= 1
        return True

    def aim(self, gram: np.ndarray) -> None:
        """Compute the next search direction from the Gram matrix of the rows of ``basis``."""
        identity = np.eye(len(gram))
        num_steps = len(gram) // 2
        history = [
            (identity[i], identity[num_steps + i])
            for i in range(num_steps)
            if gram[i, num_steps + i] > 0
        ]
        self._mix = -_apply_inverse_hessian(
            identity[-1], history, lambda left, right: left @ gram @ right
        )
        self.is_final = math.sqrt(gram[-1, -1]) < _TOLERANCE

    def coefficients(
        self, block: _FeatureBlock, iterates: Sequence[_Visit]
    ) -> np.ndarray:
        """Return one block of the coefficients at the last accepted point."""
        return block.coefficients(self.problem, self._path(iterates)[-1][0])

    def _path(self, iterates: Sequence[_Visit]) -> list[tuple[np.ndarray, np.ndarray]]:
        return [iterate[self.number] for iterate in iterates if self.number in iterate]


class _DistributedTrainer:
    """Holds documents and optimiser vectors in blocks. Each pass collects only aggregates."""

    def __init__(
        self, documents: DataFrame, size: int, problems: Sequence[FitConfig], loss: Loss
    ):
        self._size, self._loss = size, loss
        self._visits: list[RDD] = []

        partition_id = spark_partition_id().cast("bigint")
        row_offset = monotonically_increasing_id() - shiftleft(partition_id, _ROW_BITS)
        rows = documents.withColumn(
            "row", row_offset * documents.rdd.getNumPartitions() + partition_id
        )
        num_rows, num_entries = rows.agg(
            F.max("row") + 1, F.sum(array_size("indices"))
        ).first()
        num_blocks = _block_count(max(num_rows, size) * len(problems), num_entries)
        self._matrix = _to_block_matrix(rows, "row", num_rows, size, num_blocks)
        self._folds = sorted({problem.held_out for problem in problems})
        self._signs = checkpoint_blocks(self._label_signs(rows))
        counts = self._signs.map(
            lambda signs: np.count_nonzero(list(signs.values()), axis=1)
        )
        self._documents = dict(zip(self._folds, sum(counts.collect())))
        self._features = checkpoint_blocks(self._standardise())
        self._features.count()

    def advance(self, optimizers: Sequence[_DistributedOptimizer]) -> None:
        """Evaluate each optimiser's candidate point and, if accepted, update its direction."""
        loss = self._loss
        problems = [opt.problem for opt in optimizers]
        train_counts = np.array(
            [self._documents[problem.held_out] for problem in problems]
        )

        def propose(block: _FeatureBlock, *iterates: _Visit) -> tuple[np.ndarray, ...]:
            return tuple(
                map(
                    np.array, zip(*(opt.propose(block, iterates) for opt in optimizers))
                )
            )

        def to_coefficients(
            block: _FeatureBlock, proposal: tuple[np.ndarray, ...]
        ) -> np.ndarray:
            return np.array(list(map(block.coefficients, problems, proposal[0])))

        def evaluate_loss(
            signs_by_fold: dict, margins: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            signs = np.array([signs_by_fold[problem.held_out] for problem in problems])
            losses, derivatives = np.array(
                loss(signs * (margins + intercepts[:, None]))
            ) * (signs != 0)
            return signs * derivatives, np.array([losses, signs * derivatives]).sum(
                axis=2
            )

        proposals = zip_blocks(propose, self._features, *self._visits).cache()
        intercepts, penalties, expected_changes = sum(proposals.values().collect()).T
        products = self._matrix.times(
            zip_blocks(to_coefficients, self._features, proposals)
        )
        loss_results = zip_blocks(evaluate_loss, self._signs, products).cache()
        mean_losses, intercept_grads = (
            sum(loss_results.values().collect()) / train_counts
        )
        accept_flags = map(
            _DistributedOptimizer.judge,
            optimizers,
            mean_losses + penalties,
            expected_changes,
            intercepts,
        )
        if accepted := {
            i: optimizers[i]
            for i, is_accepted in enumerate(accept_flags)
            if is_accepted
        }:
            sums = self._matrix.transposed_times(
                zip_blocks(lambda result: result[0][[*accepted]], loss_results)
            )
            self._visit(accepted, proposals, sums, intercept_grads)
        proposals.unpersist()
        loss_results.unpersist()

    def coefficients(self, optimizers: Sequence[_DistributedOptimizer]) -> RDD:
        """Return each optimiser's last accepted coefficients as checkpointed blocks."""

        def get_coefficients(block: _FeatureBlock, *iterates: _Visit) -> np.ndarray:
            return np.array([opt.coefficients(block, iterates) for opt in optimizers])

        blocks = checkpoint_blocks(
            zip_blocks(get_coefficients, self._features, *self._visits)
        )
        blocks.count()
        return blocks.unpersist()

    def unpersist(self) -> None:
        """Release all cached blocks from executor memory."""
        for cached in (self._matrix, self._signs, self._features, *self._visits):
            cached.unpersist()

    def _visit(
        self,
        accepted: dict[int, _DistributedOptimizer],
        proposals: RDD,
        sums: RDD,
        intercept_grads: np.ndarray,
    ) -> None:
        """Checkpoint accepted points and gradients, and update active optimisers' directions."""
        train_counts = self._documents
        active = [opt for opt in accepted.values() if not opt.is_final]

        def build_iterate(
            block: _FeatureBlock, proposal: tuple, grad_sums: np.ndarray
        ) -> _Visit:
            iterate = {}
            for (i, opt), feature_grad in zip(accepted.items(), grad_sums):
                fold, point = opt.problem.held_out, proposal[0][i]
                intercept_grad = intercept_grads[i]
                centred_grad = (
                    feature_grad / train_counts[fold]
                    - intercept_grad * block.means[fold]
                )
                gradient = (
                    centred_grad * block.factors[fold]
                    + intercept_grad * block.is_intercept
                )
                iterate[opt.number] = (
                    point,
                    gradient + block.penalties(opt.problem)[1] * point,
                )
            return iterate

        def compute_gram_matrices(
            block: _FeatureBlock, *iterates: _Visit
        ) -> list[np.ndarray]:
            bases = (opt.basis(block, iterates) for opt in active)
            return [basis @ basis.T for basis in bases]

        self._visits.append(
            checkpoint_blocks(
                zip_blocks(build_iterate, self._features, proposals, sums)
            )
        )
        grams_by_block = zip_blocks(
            compute_gram_matrices, self._features, *self._visits
        ).collect()
        for opt, partial_grams in zip(active, zip(*grams_by_block)):
            opt.aim(sum(partial_grams))

    def _label_signs(self, rows: DataFrame) -> RDD:
        """Encode labels as 1 or -1 per held-out fold, with 0 for held-out and padding rows."""
        folds = self._folds
        num_blocks = self._matrix.blocks
        block_height = self._matrix.block_height

        def encode_labels(records: np.ndarray) -> dict[int, np.ndarray]:
            signs = np.zeros((len(folds), block_height), np.int8)
            train_mask = np.not_equal.outer(folds, records["fold"])
            signs[:, records["row"] // num_blocks] = train_mask * (
                2 * records["label"] - 1
            )
            return dict(zip(folds, signs))

        return zip_blocks(
            encode_labels,
            partition_into_blocks(
                rows.select("row", "label", "fold"), "row", num_blocks
            ),
        )

    def _standardise(self) -> RDD:
        train_counts = self._documents
        size = self._size
        num_blocks = self._matrix.blocks

        def build_feature_blocks(
            block_id: int, moments: Iterator[np.ndarray]
        ) -> Iterator[_FeatureBlock]:
            for sums in moments:
                block = _FeatureBlock(
                    np.arange(sums.shape[2]) * num_blocks + block_id == size, {}, {}
                )
                for i, (fold, count) in enumerate(train_counts.items()):
                    block.means[fold], mean_squares = sums[:, i] / count
                    block.factors[fold] = _compute_scale_factors(
                        count, block.means[fold], mean_squares
                    )
                yield block

        train_masks = zip_blocks(
            lambda signs: np.abs(list(signs.values())), self._signs
        )
        power_sums = [
            self._matrix.transposed_times(train_masks, power) for power in (1, 2)
        ]
        moments = zip_blocks(lambda *sums: np.array(sums), *power_sums)
        return moments.mapPartitionsWithIndex(
            build_feature_blocks, preservesPartitioning=True
        )


def _compute_pseudo_gradient(
    point: np.ndarray, gradient: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Add the L1 penalty's gradient, using the minimum-norm subgradient at zero."""
    grad_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
    return np.where(point == 0, grad_at_zero, gradient + l1 * np.sign(point))


def _apply_step(
    point: np.ndarray, step: np.ndarray, pseudo_grad: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Apply a step. L1-penalised coordinates move only in a descent direction and clip at zero."""
    is_unpenalised = l1 == 0
    candidate = point + step * (is_unpenalised | (step * pseudo_grad < 0))
    return candidate * (is_unpenalised | (point * candidate >= 0))


def _apply_inverse_hessian(
    gradient: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
    dot: Callable[[np.ndarray, np.ndarray], float] = np.matmul,
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to the gradient. With no history, clip its norm to 1."""
    if not history:
        return gradient / max(math.sqrt(dot(gradient, gradient)), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(dot(step, result) / dot(step, grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= dot(step, grad_delta) / dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - dot(grad_delta, result) / dot(step, grad_delta)) * step
    return result


def _flatten_sparse_vectors(
    indices: pa.ListArray, values: pa.ListArray
) -> tuple[np.ndarray, ...]:
    """Flatten a batch of sparse vectors into ``row, feature, value`` arrays (COO format)."""
    arrays = indices.value_parent_indices(), indices.flatten(), values.flatten()
    return tuple(array.to_numpy() for array in arrays)
