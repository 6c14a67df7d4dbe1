"""Per-task NumPy routines for the neural classifier, a network with one hidden ReLU layer.

All parameters are stored in one flat vector, which Spark averages across tasks.
"""

from collections.abc import Iterable

import numpy as np

# Adam's moment decay rates, and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


def initial_parameters(
    input_dim: int, hidden_units: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise the parameter vector with small random weights and zero biases."""
    parameters = np.zeros((input_dim + 2) * hidden_units + 1, np.float32)
    weights, _, output_weights, _ = _unpack_layers(parameters, input_dim)
    weights[:] = rng.normal(0, input_dim**-0.5, weights.shape)
    output_weights[:] = rng.normal(0, hidden_units**-0.5, hidden_units)
    return parameters


def _unpack_layers(parameters: np.ndarray, input_dim: int) -> tuple[np.ndarray, ...]:
    """Return views of the hidden weights, hidden biases, output weights and output bias."""
    matrix = parameters[:-1].reshape(input_dim + 2, -1)
    return matrix[:input_dim], matrix[input_dim], matrix[input_dim + 1], parameters[-1:]


def _forward(parameters: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights, biases, output_weights, output_bias = _unpack_layers(
        parameters, x.shape[1]
    )
    hidden = np.maximum(x @ weights + biases, 0)
    return hidden, hidden @ output_weights + output_bias


def margins(parameters: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the log odds of the positive class for each row of ``x``."""
    return _forward(parameters, x)[1]


def log_loss(parameters: np.ndarray, x: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean log loss over the rows of ``x``."""
    log_odds = margins(parameters, x).astype(float)
    return np.mean(np.logaddexp(0, np.where(labels == 1, -log_odds, log_odds)))


def gradient(parameters: np.ndarray, x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the gradient of ``log_loss`` by backpropagation."""
    hidden, log_odds = _forward(parameters, x)
    output_grad = ((1 + np.tanh(log_odds / 2)) / 2 - labels) / len(x)
    hidden_grad = np.outer(output_grad, _unpack_layers(parameters, x.shape[1])[2]) * (
        hidden > 0
    )
    grads = (
        x.T @ hidden_grad,
        hidden_grad.sum(axis=0),
        output_grad @ hidden,
        output_grad.sum(),
    )
    return np.concatenate(grads, axis=None)


def run_averaged_adam(
    parameters: np.ndarray,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rate: float,
    weight_decay: float,
) -> np.ndarray:
    """Take one Adam step per batch of inputs and labels, and return the averaged parameters.

    The average over steps is far less noisy than the final iterate (Polyak and Juditsky, 1992).
    """
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    avg_parameters = parameters.copy()
    for step, batch in enumerate(batches, start=1):
        grad = gradient(parameters, *batch) + weight_decay * parameters
        first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (grad * grad - second_moment)
        step_size = (
            learning_rate * (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        )
        parameters = parameters - step_size * first_moment / (
            np.sqrt(second_moment) + _EPSILON
        )
        avg_parameters += (parameters - avg_parameters) / step
    return avg_parameters


def fold_input_scaling(
    parameters: np.ndarray, centre: np.ndarray, scale: float
) -> np.ndarray:
    """Fold ``(x - centre) / scale`` into the hidden layer so the network accepts unscaled ``x``."""
    parameters = parameters.astype(float)
    weights, biases, _, _ = _unpack_layers(parameters, len(centre))
    weights /= scale
    biases -= centre @ weights
    return parameters
