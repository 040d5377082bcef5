"""Limited-memory BFGS (Nocedal 1980) for objectives where each evaluation is a full pass over a distributed dataset."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 20
# Step size factors for the initial step and for backtracking when the objective does not improve.
FIRST_SHARE, RETRY_SHARE = 0.05, 0.3


class QuasiNewtonOptimizer:
    """Maximizes an objective by updating ``point``. There is no line search, so nearly every pass makes progress."""

    def __init__(self, start: np.ndarray):
        self.point = start
        self._highest = start
        self._gradient = None
        self._value = -np.inf
        self._changes: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)

    def report(
        self,
        value: float,
        gradient: np.ndarray,
        precondition: Callable[[np.ndarray], np.ndarray],
    ) -> bool:
        """Record the objective at ``point`` and take a step, backtracking if it did not improve. Return whether it did.

        ``precondition`` divides a gradient by an approximate curvature, which the step history then corrects.
        """
        if not value > self._value:
            self.point = self._highest + RETRY_SHARE * (self.point - self._highest)
            return False
        if self._gradient is not None:
            step = self.point - self._highest
            grad_diff = self._gradient - gradient
            if step @ grad_diff > 1e-10:
                self._changes.append((step, grad_diff))
        self._highest, self._gradient, self._value = self.point, gradient, value
        self.point = self.point + self._direction(gradient, precondition)
        return True

    def _direction(
        self, gradient: np.ndarray, precondition: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        if not self._changes:
            return FIRST_SHARE * precondition(gradient)
        alphas = []
        for step, grad_diff in reversed(self._changes):
            alphas.append(step @ gradient / (step @ grad_diff))
            gradient = gradient - alphas[-1] * grad_diff
        step, grad_diff = self._changes[-1]
        direction = (
            precondition(gradient)
            * (step @ grad_diff)
            / (grad_diff @ precondition(grad_diff))
        )
        for (step, grad_diff), alpha in zip(self._changes, reversed(alphas)):
            direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
        return direction
