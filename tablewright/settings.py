"""Hyperparameter validation, run when an estimator is constructed so invalid values fail before a job starts."""

from __future__ import annotations

import warnings
from collections.abc import Collection


class ConvergenceWarning(UserWarning):
    """Warning issued when a fit reaches a configured limit before meeting its convergence tolerance."""


def warn_unconverged(estimator: object, limit_name: str) -> None:
    """Warn that a fit reached the limit named by ``limit_name`` before converging."""
    message = f"{type(estimator).__name__} reached {limit_name}={getattr(estimator, limit_name)} before it converged"
    warnings.warn(message, ConvergenceWarning, stacklevel=2)


def require_positive(estimator: object, *names: str) -> None:
    """Raise ``ValueError`` unless each named attribute is positive."""
    for name in names:
        if not getattr(estimator, name) > 0:
            raise ValueError(
                f"{name} must be positive, not {getattr(estimator, name)!r}"
            )


def require_between(estimator: object, **ranges: tuple[float, float]) -> None:
    """Raise ``ValueError`` unless each named attribute is within its inclusive range."""
    for name, (low, high) in ranges.items():
        if not low <= getattr(estimator, name) <= high:
            raise ValueError(
                f"{name} must be between {low} and {high}, not {getattr(estimator, name)!r}"
            )


def require_choice(estimator: object, **choices: Collection[object]) -> None:
    """Raise ``ValueError`` unless each named attribute is one of its allowed values."""
    for name, allowed in choices.items():
        if getattr(estimator, name) not in allowed:
            raise ValueError(
                f"{name} must be one of {list(allowed)}, not {getattr(estimator, name)!r}"
            )
