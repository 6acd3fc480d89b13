"""One alternating least squares step: solve for non-negative user or business factors.

An id's loss is its mean squared error plus ``reg`` times its factor's squared L2 norm. With the
other side fixed, the loss is quadratic in the factor and given by the *moments* of the id's
ratings: the sum of ``r r'`` over the rows ``r = (fixed factor, stars, 1)``. Most ids have few
ratings, which are cheaper to shuffle than moments. Hot keys are pre-aggregated before the shuffle.
"""

import functools
import itertools
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starsift.operators.arrays import (
    slice_batches_by_rows,
    register_pickle_by_value,
    to_matrix,
    to_vectors,
)
from starsift.operators.blocks import UpdateRule

register_pickle_by_value(__name__)

_ROWS_PER_BATCH = 1024
_EPSILON = 1e-12
_MAX_BLOCK_PIVOTS = 8
# A rating row is the fixed factor followed by the stars, the is_new flag and a constant 1.
_EXTRA_TERM_COUNT = 3
_REFIT_SCHEMA = (
    "id string, old_ratings long, new_ratings long, loss_before double, loss_after double, "
    "factor array<double>"
)


def refit_rule(rank: int, reg: float) -> UpdateRule:
    """Build the :func:`solve_factors` equivalent for block-partitioned ``(stars, times)`` edges."""
    rows, columns = np.triu_indices(rank)

    def compute_terms(fixed: np.ndarray, weights: np.ndarray) -> Iterator[np.ndarray]:
        stars, counts = weights
        weighted = fixed * counts
        yield counts
        yield from fixed * stars
        yield from (weighted[i] * fixed[j] for i, j in zip(rows, columns, strict=True))

    def update_factors(
        sums: np.ndarray, _state: np.ndarray, _constants: np.ndarray
    ) -> np.ndarray:
        factors = []
        for start in range(0, sums.shape[1], _ROWS_PER_BATCH):
            batch = sums.T[start : start + _ROWS_PER_BATCH]
            means = batch[:, 1:] / batch[:, :1]
            quadratic = np.empty((len(batch), rank, rank))
            quadratic[:, rows, columns] = quadratic[:, columns, rows] = means[:, rank:]
            factors.append(_solve_nnls(quadratic + reg * np.eye(rank), means[:, :rank]))
        return np.concatenate(factors).T

    return UpdateRule(compute_terms, update_factors, shown=rank)


def solve_factors(
    ratings: DataFrame,
    initial_factors: DataFrame,
    rank: int,
    reg: float,
    busy: Collection[str] = (),
) -> DataFrame:
    """Refit each id from ``(id, stars, fixed, is_new)`` rows.

    Returns ``(id, old_ratings, new_ratings, loss_before, loss_after, factor)``. ``loss_before``
    uses the id's ``(id, factor)`` row in ``initial_factors``, or zeros if it has none. Counts and
    losses are also derived from the moments, with ``is_new`` as an extra component, so the ratings
    are shuffled only once. ``busy`` lists hot keys to pre-aggregate; it affects only the plan.
    """
    terms = ratings.selectExpr(
        "id", "concat(fixed, array(stars, double(is_new), 1D)) AS terms"
    )
    if busy:
        preaggregate = functools.partial(
            _preaggregate_hot_keys, pa.array(list(busy), pa.string()), rank
        )
        terms = terms.mapInArrow(preaggregate, "id string, terms array<double>")
    by_id = terms.union(initial_factors).repartition("id").sortWithinPartitions("id")
    return by_id.mapInArrow(functools.partial(_solve_batches, rank, reg), _REFIT_SCHEMA)


def _preaggregate_hot_keys(
    busy: pa.Array, rank: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each hot key's rows within a partition into one row of moments."""
    sums = _zero_sums(len(busy), rank)
    for batch in batches:
        hot_key_indices = pc.index_in(batch["id"], busy)
        hot_key_terms = batch["terms"].filter(hot_key_indices.is_valid())
        np.add.at(
            sums, hot_key_indices.drop_null().to_numpy(), _summands(hot_key_terms, rank)
        )
        yield batch.filter(hot_key_indices.is_null())
    if (has_ratings := sums[:, -1] > 0).any():
        yield pa.record_batch(
            [busy.filter(has_ratings), to_vectors(sums[has_ratings])],
            schema=batch.schema,
        )


def _solve_batches(
    rank: int, reg: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, sums in _sums_by_id(batches, rank):
        if (has_ratings := sums[:, -1] > 0).any():
            yield _refit_batch(ids.filter(has_ratings), sums[has_ratings], rank, reg)


def _refit_batch(
    ids: pa.Array, sums: np.ndarray, rank: int, reg: float
) -> pa.RecordBatch:
    initial_factors = sums[:, :rank]
    moments = sums[:, rank:].reshape(len(ids), rank + _EXTRA_TERM_COUNT, -1)
    new_counts, total_counts = moments[:, -1, -2:].T.astype(np.int64)
    means = moments / total_counts[:, None, None]
    quadratic = means[:, :rank, :rank] + reg * np.eye(rank)
    linear = means[:, :rank, rank]
    factors = _solve_nnls(quadratic, linear)
    loss_before, loss_after = (
        np.einsum("ui,uij,uj->u", x, quadratic, x)
        - 2 * (linear * x).sum(1)
        + means[:, rank, rank]
        for x in (initial_factors, factors)
    )
    return pa.record_batch(
        {
            "id": ids,
            "old_ratings": total_counts - new_counts,
            "new_ratings": new_counts,
            "loss_before": loss_before,
            # Keep rounding error from increasing the loss of an already optimal factor.
            "loss_after": np.fmin(loss_after, loss_before),
            "factor": to_vectors(factors),
        }
    )


def _sums_by_id(
    batches: Iterator[pa.RecordBatch], rank: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield ids and their sums from rows sorted by id. An id may span batch boundaries."""
    pending_id = pa.array([], pa.string())
    pending_sum = _zero_sums(0, rank)
    for batch in slice_batches_by_rows(batches, _ROWS_PER_BATCH):
        runs = pc.run_end_encode(pa.concat_arrays([pending_id, batch["id"]]))
        summands = np.concatenate([pending_sum, _summands(batch["terms"], rank)])
        sums = np.add.reduceat(summands, np.append(0, runs.run_ends.to_numpy()[:-1]))
        yield runs.values[:-1], sums[:-1]
        pending_id = runs.values[-1:]
        pending_sum = sums[-1:]
    yield pending_id, pending_sum


def _summands(terms: pa.Array, rank: int) -> np.ndarray:
    """Return each row's contribution to its id's sums.

    A row's length identifies it as an initial factor, a rating or pre-aggregated sums.
    """
    lengths = terms.value_lengths().to_numpy()
    summands = _zero_sums(len(terms), rank)
    for length in np.unique(lengths):
        mask = lengths == length
        rows = to_matrix(terms.filter(mask))
        if length == rank + _EXTRA_TERM_COUNT:
            summands[mask, rank:] = np.einsum("ui,uj->uij", rows, rows).reshape(
                len(rows), -1
            )
        else:
            summands[mask, :length] = rows
    return summands


def _zero_sums(num_ids: int, rank: int) -> np.ndarray:
    """Allocate a zeroed accumulator per id: the initial factor followed by the moments."""
    return np.zeros((num_ids, rank + (rank + _EXTRA_TERM_COUNT) ** 2))


def _solve_nnls(quadratic: np.ndarray, linear: np.ndarray) -> np.ndarray:
    """Minimise each id's ``x'Qx - 2 l'x`` over ``x >= 0`` by principal pivoting.

    Each iteration holds the active set at zero and solves for the free set. Infeasible variables
    then switch sets: initially all at once (block pivoting), which usually converges, and later
    only the first, which guarantees termination (Murty, 1974).
    """
    factor = np.zeros_like(linear)
    free = np.ones(linear.shape, bool)
    unconverged = np.arange(len(linear))
    identity = np.eye(linear.shape[1])
    for iteration in itertools.count():
        is_free = free[unconverged]
        gram = quadratic[unconverged]
        rhs = linear[unconverged]
        system = np.where(is_free[:, :, None] & is_free[:, None, :], gram, identity)
        solution = np.linalg.solve(system, (rhs * is_free)[..., None])
        factor[unconverged] = solution[..., 0]
        slack = np.where(is_free, solution[..., 0], (gram @ solution)[..., 0] - rhs)
        infeasible = slack < -_EPSILON * (1 + abs(rhs).max(axis=1, keepdims=True))
        free[unconverged] ^= (
            infeasible
            if iteration < _MAX_BLOCK_PIVOTS
            else infeasible & (infeasible.cumsum(1) == 1)
        )
        unconverged = unconverged[infeasible.any(axis=1)]
        if not len(unconverged):
            return np.where(factor > 0, factor, 0.0)
