"""Gated attention over bags of instances.

See Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018). Instance k
is encoded as h_k = tanh(E x_k + b). Its weight a_k is the softmax within the bag of
w . (tanh(V h_k) * sigmoid(U h_k)), and the bag score is sigmoid(c . sum_k a_k h_k + d). All
parameters are trained jointly using only bag-level labels.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from coverlake.llm.arrays import lengths_to_offsets, expand_runs

_ENCODER_DIM = 24
_ATTENTION_DIM = 12

_TRAINING_STEPS = 600
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-3


class Network(NamedTuple):
    """Gated attention network with parameters E, b, V, U, w, c and d."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    def score(
        self, instance_batches: Iterable[np.ndarray], bag_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the probability of label 1 for each bag, processing instances in batches.

        The classifier is linear, so it can be applied before the weighted sum. Only two scalars
        per instance need to stay in memory, regardless of bag size.
        """
        outputs = []
        for batch in instance_batches:
            encoded, content, gate = self._layers(batch)
            outputs.append([content * gate @ self.attention, encoded @ self.classifier])
        attn_scores, instance_logits = np.hstack(outputs)
        pooled = _sum_by_bag(
            _softmax_by_bag(attn_scores, bag_sizes) * instance_logits, bag_sizes
        )
        return _sigmoid(pooled + self.classifier_bias)

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> "Network":
        """Compute the gradient of the mean log loss over the bags."""
        encoded, content, gate = self._layers(instances)
        attn_weights = _softmax_by_bag(content * gate @ self.attention, bag_sizes)
        pooled = _sum_by_bag(attn_weights[:, None] * encoded, bag_sizes)
        d_bag_logits = (
            _sigmoid(pooled @ self.classifier + self.classifier_bias) - labels
        ) / len(bag_sizes)

        d_instance_logits = attn_weights * d_bag_logits.repeat(bag_sizes)
        d_attn_scores = d_instance_logits * (
            (encoded - pooled.repeat(bag_sizes, axis=0)) @ self.classifier
        )
        d_product = np.outer(d_attn_scores, self.attention)
        d_content_preact = d_product * gate * (1 - content**2)
        d_gate_preact = d_product * content * gate * (1 - gate)
        d_encoded = np.outer(d_instance_logits, self.classifier)
        d_encoded += d_content_preact @ self.content.T + d_gate_preact @ self.gate.T
        d_encoder_preact = d_encoded * (1 - encoded**2)
        return Network(
            encoder=instances.T @ d_encoder_preact,
            encoder_bias=d_encoder_preact.sum(axis=0),
            content=encoded.T @ d_content_preact,
            gate=encoded.T @ d_gate_preact,
            attention=d_attn_scores @ (content * gate),
            classifier=d_bag_logits @ pooled,
            classifier_bias=d_bag_logits.sum(keepdims=True),
        )

    def _layers(
        self, instances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        return encoded, np.tanh(encoded @ self.content), _sigmoid(encoded @ self.gate)


def fit(
    instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int = 0
) -> Network:
    """Train with Adam on random mini-batches of bags. With no bags, the network predicts 0.5."""
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    network = Network(
        encoder=init_weights(instances.shape[1], _ENCODER_DIM),
        encoder_bias=np.zeros(_ENCODER_DIM),
        content=init_weights(_ENCODER_DIM, _ATTENTION_DIM),
        gate=init_weights(_ENCODER_DIM, _ATTENTION_DIM),
        attention=init_weights(_ATTENTION_DIM),
        classifier=np.zeros(_ENCODER_DIM),
        classifier_bias=np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    )
    if not len(bag_sizes):
        return network

    offsets = lengths_to_offsets(bag_sizes)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(bag_sizes), size=_BAGS_PER_STEP)
        bag_idx, positions = expand_runs(bag_sizes[batch])
        grads = network.gradient(
            instances[offsets[batch][bag_idx] + positions],
            bag_sizes[batch],
            labels[batch],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad += _WEIGHT_DECAY * param
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_by_bag(values: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(bag_sizes)[:-1])


def _softmax_by_bag(values: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
    exp_values = np.exp(
        values
        - np.maximum.reduceat(values, lengths_to_offsets(bag_sizes)[:-1]).repeat(
            bag_sizes
        )
    )
    return exp_values / _sum_by_bag(exp_values, bag_sizes).repeat(bag_sizes)
