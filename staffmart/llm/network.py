"""A two-layer MLP binary classifier in NumPy, calibrated with temperature scaling.

Temperature scaling is from Guo et al., "On Calibration of Modern Neural Networks" (2017).
"""

from typing import NamedTuple

import numpy as np

_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


class MLPClassifier(NamedTuple):
    """An MLP with standardised inputs, a ReLU hidden layer and one temperature-scaled logit."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(
            self.inputs(features) @ self.hidden_weights + self.hidden_bias, 0
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.hidden(features) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.logits(features) / self.temperature))


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, steps: int, seed: int
) -> MLPClassifier:
    """Train the classifier, holding out every fifth row to calibrate the temperature.

    With empty input, the model predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    scaling_data = (
        features.astype(float) if len(features) else np.zeros((1, num_features))
    )
    model = MLPClassifier(
        mean=scaling_data.mean(axis=0),
        scale=scaling_data.std(axis=0) + 0.01,
        hidden_weights=rng.normal(
            0, 0.1 / num_features**0.5, (num_features, hidden_units)
        ),
        hidden_bias=np.zeros(hidden_units),
        output_weights=np.zeros(hidden_units),
        output_bias=np.zeros(1),
    )
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    if len(labels):
        _train(model, features[~is_holdout], labels[~is_holdout], steps, rng)
    if not is_holdout.any():
        return model
    logits = model.logits(features[is_holdout])
    return model._replace(temperature=fit_temperature(logits, labels[is_holdout]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    Labels are smoothed with one pseudo-count per class, so a perfectly classified sample does not
    make the model overconfident.
    """
    smoothed = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled) - smoothed * scaled).sum(axis=1).argmin()
        ]
    )


def _train(
    model: MLPClassifier,
    features: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimise log loss in place with Adam, decaying the learning rate linearly to zero."""
    parameters = model[2:6]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = features[batch_indices]
        hidden = model.hidden(batch)
        logit_grads = (model.probabilities(batch) - labels[batch_indices]) / _BATCH_ROWS
        hidden_grads = np.outer(logit_grads, model.output_weights) * (hidden > 0)
        gradients = (
            model.inputs(batch).T @ hidden_grads + _WEIGHT_DECAY * model.hidden_weights,
            hidden_grads.sum(axis=0),
            logit_grads @ hidden + _WEIGHT_DECAY * model.output_weights,
            logit_grads.sum(),
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, grad, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            parameter -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
