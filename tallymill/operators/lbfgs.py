"""L-BFGS minimisation of a smooth loss with a strong Wolfe line search (Nocedal and Wright, 2006).

An optimiser is a generator that yields a point and receives the loss and gradient at that point, so many optimisers
can share one pass over the data. The constants match MLlib's, so both implementations take the same steps.
"""

from collections.abc import Callable, Generator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from numpy.linalg import norm

_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_TRIALS = 10
_LOSS_WINDOW_SIZE = 20
_DECREASE, _CURVATURE = 1e-4, 0.9

LossAndGradient = tuple[float, np.ndarray]


class Iterate(NamedTuple):
    point: np.ndarray
    loss: float
    gradient: np.ndarray


class _LineSearchTrial(NamedTuple):
    step: float
    loss: float
    slope: float


Optimiser = Generator[np.ndarray, LossAndGradient, list[Iterate]]


def run_optimisers(
    optimisers: Sequence[Optimiser],
    evaluate: Callable[[Mapping[int, np.ndarray]], Mapping[int, LossAndGradient]],
) -> list[list[Iterate]]:
    """Return each optimiser's iterates. ``evaluate`` receives every active optimiser's next point, keyed by index."""
    results = {}
    evaluations = dict.fromkeys(range(len(optimisers)))
    while evaluations:
        points = {}
        for index, evaluation in evaluations.items():
            try:
                points[index] = optimisers[index].send(evaluation)
            except StopIteration as stop:
                results[index] = stop.value
        evaluations = evaluate(points) if points else {}
    return [results[index] for index in range(len(optimisers))]


def minimise(initial_point: np.ndarray, iterations: int, tolerance: float) -> Optimiser:
    """Return all iterates, including the initial one. Stop early on convergence or if even steepest descent fails."""
    iterates, corrections = [Iterate(initial_point, *(yield initial_point))], []
    while len(iterates) <= iterations and not _has_converged(iterates, tolerance):
        last = iterates[-1]
        direction = _compute_search_direction(last.gradient, corrections)
        accepted = yield from _line_search(
            last, direction, 1 / norm(direction) if len(iterates) == 1 else 1.0
        )
        if accepted is not None:
            corrections = [
                (accepted.point - last.point, accepted.gradient - last.gradient),
                *corrections,
            ][:_HISTORY_SIZE]
            iterates.append(accepted)
        elif corrections:
            corrections = []
        else:
            break
    return iterates


def _has_converged(iterates: Sequence[Iterate], tolerance: float) -> bool:
    last = iterates[-1]
    improvement = (
        iterates[-_LOSS_WINDOW_SIZE].loss - last.loss
        if len(iterates) > _LOSS_WINDOW_SIZE
        else np.inf
    )
    return improvement <= tolerance * abs(iterates[0].loss) or norm(
        last.gradient
    ) <= max(tolerance * abs(last.loss), 1e-8)


def _compute_search_direction(
    gradient: np.ndarray, corrections: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the two-loop recursion over (step, gradient difference) correction pairs, ordered newest first."""
    direction, alphas = -gradient, []
    for step, grad_diff in corrections:
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    for step, grad_diff in corrections[:1]:
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(corrections[::-1], alphas[::-1], strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _line_search(
    origin: Iterate, direction: np.ndarray, step: float
) -> Generator[np.ndarray, LossAndGradient, Iterate | None]:
    """Increase the step until ``low`` and ``high`` bracket a minimum, then zoom. Return None on failure."""
    initial = low = _LineSearchTrial(0.0, origin.loss, origin.gradient @ direction)
    high, trials_left = None, _MAX_LINE_SEARCH_TRIALS
    while trials_left and initial.slope <= 0 and np.isfinite(step):
        trials_left -= 1
        point = origin.point + step * direction
        loss, gradient = yield point
        trial = _LineSearchTrial(step, loss, gradient @ direction)
        was_unbracketed = high is None
        if not (
            loss <= initial.loss + _DECREASE * step * initial.slope and loss < low.loss
        ):
            high = trial
        elif abs(trial.slope) <= _CURVATURE * abs(initial.slope):
            return Iterate(point, loss, gradient)
        else:
            has_overshot = (
                trial.slope * (1 if was_unbracketed else high.step - low.step) >= 0
            )
            low, high = trial, low if has_overshot else high
        if was_unbracketed and high is not None:
            trials_left = _MAX_LINE_SEARCH_TRIALS
        step = step * 1.5 if high is None else _cubic_minimum(*sorted([low, high]))
    return None


def _cubic_minimum(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimiser of the cubic interpolating two trials, clipped to the middle 80% of their interval."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
    step = right.step - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return np.clip(step, left.step + 0.1 * width, left.step + 0.9 * width)
