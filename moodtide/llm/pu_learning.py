"""Positive-unlabelled (PU) learning.

The unlabelled examples are a mixture of negatives and a fraction ``prior`` of positives. The loss on the negatives
is therefore the loss on the mixture minus ``prior`` times the loss on the positives. A flexible model can drive
this estimate below zero by overfitting, so it is clamped at zero (Kiryo et al., 2017).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_HIDDEN_UNITS = 16
_STEPS = 400
_LEARNING_RATE = 0.02

# L2 regularisation strength. It is divided by the number of positives, so more data allows a finer decision boundary.
_WEIGHT_PENALTY = 1.0

_LossGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with one hidden layer over standardised features. The last row of each layer's weights is its bias."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return a score from 0 to 1 for each feature row; higher means more likely positive."""
        activations = np.tanh(
            _with_bias((features - self.centre) / self.spread) @ self.hidden
        )
        return _sigmoid(activations @ self.output[:-1] + self.output[-1])


def _with_bias(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])


def fit_discriminator(positives: np.ndarray, unlabelled: np.ndarray) -> MLPClassifier:
    """Fit a positive-vs-unlabelled classifier with logistic loss.

    It ranks examples well and needs no class prior, but its scores are not calibrated to one.
    """

    def loss_gradients(
        positive_scores: np.ndarray, unlabelled_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (positive_scores - 1) / 2, unlabelled_scores / 2

    return _train_with_adam(positives, unlabelled, loss_gradients)


def fit_non_negative_pu(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> MLPClassifier:
    """Fit a classifier by minimising the nnPU risk ``prior * mean(1 - p) + max(0, mean(u) - prior * mean(p))``.

    Here p and u are the positive and unlabelled scores. While the second term is clamped, each step performs
    gradient ascent on it to undo the overfitting instead of minimising the first term.
    """

    def loss_gradients(
        positive_scores: np.ndarray, unlabelled_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive_grad = positive_scores * (1 - positive_scores)
        unlabelled_grad = unlabelled_scores * (1 - unlabelled_scores)
        if unlabelled_scores.mean() < prior * positive_scores.mean():
            return prior * positive_grad, -unlabelled_grad
        return -2 * prior * positive_grad, unlabelled_grad

    return _train_with_adam(positives, unlabelled, loss_gradients)


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from two score histograms (Garg et al., 2021).

    Above a threshold that no negative reaches, the ratio of the unlabelled to the positive tail mass equals the
    prior. The threshold is chosen to minimise that ratio's upper confidence bound. Overestimating the prior forces
    false positives, while a slight underestimate is harmless, so the ratio is reduced by its standard error.
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    has_positives = positive_tail > 0
    best_index = np.argmin(
        (unlabelled_tail[has_positives] + error_bound) / positive_tail[has_positives]
    )
    positive_rate = positive_tail[has_positives][best_index]
    unlabelled_rate = unlabelled_tail[has_positives][best_index]
    relative_error = math.sqrt(
        (1 - positive_rate) / (positive_rate * positive_counts.sum())
    )
    return min(1.0, float(unlabelled_rate / positive_rate * (1 - relative_error)))


def _train_with_adam(
    positives: np.ndarray, unlabelled: np.ndarray, grad_fn: _LossGradientFn
) -> MLPClassifier:
    """Train with full-batch Adam from a fixed seed. ``grad_fn`` gives each example's loss gradient w.r.t. its logit."""
    features = np.concatenate([positives, unlabelled]).astype(np.float64)
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 0.01
    inputs = _with_bias((features - mean) / std)
    num_positives = len(positives)
    rng = np.random.default_rng(0)
    hidden = rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], _HIDDEN_UNITS))
    output = np.zeros(_HIDDEN_UNITS + 1)
    moments = [np.zeros((2, *layer.shape)) for layer in (hidden, output)]

    for step in range(1, _STEPS + 1):
        activations = np.tanh(inputs @ hidden)
        scores = _sigmoid(activations @ output[:-1] + output[-1])
        logit_grad = np.concatenate(
            [
                grad / len(grad)
                for grad in grad_fn(scores[:num_positives], scores[num_positives:])
            ]
        )
        gradients = (inputs.T * logit_grad) @ (1 - activations**2) * output[
            :-1
        ], np.append(logit_grad @ activations, logit_grad.sum())
        for layer, gradient, (first_moment, second_moment) in zip(
            (hidden, output), gradients, moments
        ):
            gradient[:-1] += _WEIGHT_PENALTY / num_positives * layer[:-1]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            lr = _LEARNING_RATE * (1 - (step - 1) / _STEPS)
            layer -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return MLPClassifier(mean, std, hidden, output)
