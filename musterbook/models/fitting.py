"""Convergence checks. Fits should stop on tolerance; the iteration limit is only a safeguard."""

MAX_ITERATIONS = 5000


class ConvergenceError(RuntimeError):
    """Raised when model fitting hits a safety limit before converging."""


def require_convergence(model_name: str, iterations: int) -> None:
    """Raise ``ConvergenceError`` if the fit reached ``MAX_ITERATIONS``."""
    if iterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the {model_name} did not converge in {iterations} iterations"
        )
