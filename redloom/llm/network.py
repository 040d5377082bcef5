"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al. 2017)."""

from dataclasses import dataclass, replace

import numpy as np

STEPS = 1500
BATCH_ROWS = 256
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.003
INPUT_NOISE = 0.5

# Every Nth example of each class is held out from training to fit the temperature.
CALIBRATION_SPLIT_DIVISOR = 5
TEMPERATURES = np.geomspace(0.25, 8, 101)

_INPUT_LIMIT = 8


@dataclass(frozen=True)
class Network:
    """Multilayer perceptron with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_units: int = 32,
        seed: int = 0,
    ) -> "Network":
        """Train with Adam, then calibrate on a holdout split. ``labels`` must contain both classes."""
        rng = np.random.default_rng(seed)
        is_holdout = np.zeros(len(labels), dtype=bool)
        for label in (0, 1):
            is_holdout[
                np.flatnonzero(labels == label)[
                    CALIBRATION_SPLIT_DIVISOR - 1 :: CALIBRATION_SPLIT_DIVISOR
                ]
            ] = True

        n_features = inputs.shape[1]
        w1 = rng.normal(0, n_features**-0.5, (n_features, hidden_units))
        w2 = rng.normal(0, 0.1, hidden_units)
        weights = w1, np.zeros(hidden_units), w2, np.zeros(1)
        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-4, weights)
        network._train(
            network._standardised(inputs[~is_holdout]), labels[~is_holdout], rng
        )
        if not is_holdout.any():
            return network
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(inputs[is_holdout]), labels[is_holdout]
            ),
        )

    def parts(self) -> dict[str, np.ndarray | float]:
        """Return all learned parameters, keyed by name."""
        layers = {f"layer{i}": weights for i, weights in enumerate(self.weights)}
        return {
            "centre": self.centre,
            "scale": self.scale,
            "temperature": float(self.temperature),
        } | layers

    @classmethod
    def of_parts(cls, parts: dict[str, np.ndarray | float]) -> "Network":
        """Rebuild a network from the output of ``parts``."""
        weights = tuple(parts[f"layer{i}"] for i in range(4))
        return cls(parts["centre"], parts["scale"], weights, parts["temperature"])

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        return self._forward(self._standardised(inputs))[1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return sigmoid(self.logits(inputs) / self.temperature)

    def _standardised(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip((inputs - self.centre) / self.scale, -_INPUT_LIMIT, _INPUT_LIMIT)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        hidden = np.maximum(inputs @ w1 + b1, 0)
        return hidden, hidden @ w2 + b2

    def _gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        w1, _, w2, _ = self.weights
        hidden, logits = self._forward(inputs)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
        return [
            inputs.T @ grad_hidden + WEIGHT_DECAY * w1,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits + WEIGHT_DECAY * w2,
            grad_logits.sum(keepdims=True),
        ]

    def _train(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in self.weights
        ]
        for step in range(1, STEPS + 1):
            batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
            noisy_inputs = inputs[batch_indices] + INPUT_NOISE * rng.standard_normal(
                inputs[batch_indices].shape, np.float32
            )
            step_size = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weight, gradient, (first_moment, second_moment) in zip(
                self.weights,
                self._gradients(noisy_inputs, labels[batch_indices]),
                moments,
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss, with Platt's (1999) label smoothing for small samples."""
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled_logits = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
