"""Balanced sampling with the cube method (Deville and Tillé, 2004).

Inclusion probabilities follow a zero-drift random walk, which preserves them in expectation. The walk stays in the
null space of the balancing variables, so their totals are unchanged, and every step fixes a unit at 0 or 1.
"""

import numpy as np

# The flight phase processes units in groups of this size, vectorised across groups.
_GROUP_SIZE = 64
_TOLERANCE = 1e-10


def is_undecided(chances: np.ndarray) -> np.ndarray:
    """Return a mask of the units whose inclusion probability is strictly between 0 and 1."""
    return (chances > 0) & (chances < 1)


def fly(
    chances: np.ndarray, variables: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the flight phase, preserving `variables @ chances` and leaving at most `len(variables)` units undecided.

    Units with a large first variable are decided first, so the landing phase only has to round small ones.
    """
    chances = chances.astype(float)
    order = np.argsort(-variables[0], kind="stable")
    while len(undecided := order[is_undecided(chances[order])]):
        # Round-robin assignment gives every group both large and small units. Padding is treated as decided.
        groups = (
            np.pad(undecided, (0, -len(undecided) % _GROUP_SIZE), constant_values=-1)
            .reshape(_GROUP_SIZE, -1)
            .T
        )
        is_valid = groups >= 0
        chances[groups[is_valid]] = _run_flight_phase(
            chances[groups] * is_valid, variables[:, groups], random
        )[is_valid]
        if len(groups) == 1:
            break
    return chances


def land(
    chances: np.ndarray, variables: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the landing phase, deciding all units by dropping balancing variables from last to first.

    The first variable's total is off by less than one unit's value.
    """
    for n_variables in range(len(variables), 0, -1):
        chances = fly(chances, variables[:n_variables], random)
    return (random.random(len(chances)) < chances).astype(float)


def round_oversized_units(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Round units that are large relative to the other units' slack to 0 or 1, preserving only the total size.

    With all constraints active, such a unit could stay undecided until the end, when rounding it would cause a
    large error in that total.
    """
    while is_undecided(chances).any():
        largest = np.argmax(np.where(is_undecided(chances), sizes, -1))
        slack = chances * (1 - chances)
        slack[largest] = 0
        if not 0 < (total_slack := slack @ sizes) < 2 * sizes[largest]:
            break
        direction = -slack * sizes[largest] / total_slack
        direction[largest] = 1
        (chances,) = _random_walk_step(chances[None], direction[None], random)
    return chances


def _run_flight_phase(
    chances: np.ndarray, variables: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the random walk on each row of `chances` until no direction preserves its balancing totals."""
    for _ in range(chances.shape[1]):
        undecided = is_undecided(chances)
        # Target the first undecided unit. The noise provides another direction if that unit cannot move.
        target = undecided * (
            (np.cumsum(undecided, axis=1) == 1)
            + random.normal(0, 1e-3, undecided.shape)
        )
        direction = _project_to_null_space(target, variables * undecided)
        active_rows = np.flatnonzero(np.abs(direction).max(axis=1) > 1e-9)
        if not len(active_rows):
            break
        chances[active_rows] = _random_walk_step(
            chances[active_rows], direction[active_rows], random
        )
    return chances


def _random_walk_step(
    chances: np.ndarray, direction: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Step each row randomly along or against `direction` until a unit reaches 0 or 1, with zero expected change."""
    forward = _max_step_size(chances, direction)
    backward = _max_step_size(chances, -direction)
    step = np.where(
        random.random(len(chances)) * (forward + backward) < backward,
        forward,
        -backward,
    )
    updated = chances + step[:, None] * direction
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )


def _project_to_null_space(vectors: np.ndarray, constraints: np.ndarray) -> np.ndarray:
    """Project each row of `vectors` onto the null space of its `constraints`."""
    basis, singular_values, _ = np.linalg.svd(
        constraints.transpose(1, 2, 0), full_matrices=False
    )
    basis = basis * (singular_values > 1e-12 * singular_values[:, :1])[:, None, :]
    span_projection = np.einsum(
        "gsc,gc->gs", basis, np.einsum("gsc,gs->gc", basis, vectors)
    )
    return (vectors - span_projection) * (vectors != 0)


def _max_step_size(chances: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step each row can take along `direction` before a unit reaches 0 or 1."""
    gap = np.where(direction > 0, 1 - chances, chances)
    return np.divide(
        gap, np.abs(direction), out=np.full_like(gap, np.inf), where=direction != 0
    ).min(axis=1)
