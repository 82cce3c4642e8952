"""Convergence checks for iterative training. A fit that stops at the iteration limit always logs a warning."""

import numpy as np

from gristline.reporting import log

MAX_ITERATIONS = 1000


def warn_not_converged(description: str) -> None:
    """Log a warning that a fit did not converge within `MAX_ITERATIONS`."""
    log.warning("%s did not settle in %d passes.", description, MAX_ITERATIONS)


class PlateauTracker:
    """Detects plateaus in a loss, or an array of losses, for optimizers without a line search.

    An iteration that does not reduce the loss by `tolerance` counts as a stall. Each stall decays the step size,
    which becomes negligible after `patience` stalls.
    """

    def __init__(self, tolerance: float = 1e-3, patience: int = 10):
        self._tolerance = tolerance
        self._patience = patience
        self._loss, self._stalls = np.inf, 0

    def record(self, loss: float | np.ndarray) -> None:
        """Record the latest iteration's loss and update the stall count."""
        self._stalls = self._stalls + ~np.less(
            loss + self._tolerance * np.maximum(loss, 1), self._loss
        )
        self._loss = loss

    @property
    def damping(self) -> float | np.ndarray:
        """The step size multiplier for subsequent updates."""
        return 0.03 ** (self._stalls / self._patience)

    @property
    def settled(self) -> bool:
        return bool(np.all(self._stalls >= self._patience))
