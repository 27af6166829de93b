"""Optimizer and activation functions shared by the NumPy models."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam (Kingma and Ba 2015) with the paper's decay rates. Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self.parameters = parameters
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for param, exp_avg, exp_avg_sq, grad in zip(
            self.parameters, self.means, self.squares, gradients
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad * grad - exp_avg_sq)
            param -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
