"""Numerical routines for the small problems that remain after Spark has aggregated the corpus."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to normalised log-probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iterations: int = 100,
) -> np.ndarray:
    """Find a local minimum with L-BFGS. ``objective`` must return its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(history, gradient)
        next_value, next_gradient = objective(x + step)
        while not next_value <= value + 1e-4 * np.vdot(step, gradient):
            if not np.linalg.norm(step) > 1e-12:
                return x
            step = step / 2
            next_value, next_gradient = objective(x + step)
        if np.vdot(step, next_gradient - gradient) > 1e-12:
            history.append((step, next_gradient - gradient))
        improvement = value - next_value
        x = x + step
        value = next_value
        gradient = next_gradient
        if improvement <= 1e-5 * abs(value):
            break
    return x


def _apply_inverse_hessian(
    history: deque[tuple[np.ndarray, np.ndarray]], gradient: np.ndarray
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= np.vdot(step, gradient_delta) / np.vdot(gradient_delta, gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop()
            - np.vdot(gradient_delta, direction) / np.vdot(step, gradient_delta)
        ) * step
    return direction


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimises ``||matrix @ x - target||`` with the Lawson-Hanson active set method.

    The solution has no more non-zero entries than the matrix has rows.
    """
    columns = np.ascontiguousarray(matrix.T)
    tolerance = 1e-7 * np.abs(target).max(initial=0)
    active = np.zeros(0, int)
    coefs = np.zeros(0)
    gram = np.zeros((0, 0))
    for _ in range(10 * len(target)):
        neg_gradient = columns @ (target - coefs @ columns[active])
        neg_gradient[active] = 0
        if neg_gradient.max(initial=0) <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        coefs = np.append(coefs, 0)
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns[active] @ columns[active[-1]]

        # Step towards the unconstrained solution until a coefficient reaches zero, then drop it from the active set.
        while (
            (unconstrained := np.linalg.solve(gram, columns[active] @ target)) < 0
        ).any():
            negative_idx = np.flatnonzero(unconstrained < 0)
            step_sizes = coefs[negative_idx] / (
                coefs[negative_idx] - unconstrained[negative_idx]
            )
            keep_mask = np.arange(len(active)) != negative_idx[step_sizes.argmin()]
            coefs = coefs + step_sizes.min() * (unconstrained - coefs)
            active = active[keep_mask]
            coefs = coefs[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        coefs = unconstrained
    return np.bincount(active, coefs, len(columns))
