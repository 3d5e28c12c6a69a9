"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018), for bags of passages.

A passage is encoded as ``h = tanh(W [features, word embeddings] + b)``. Its weight in the bag is the softmax of
``w . (tanh(V h) * sigmoid(U h))``, and the bag's probability is a logistic function of the weighted sum of all h.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallygrove.llm.batches import offsets_from_counts
from tallygrove.llm.passages import NUM_FEATURES, PASSAGE_WORDS, WORD_BUCKETS, Bags

EMBEDDING_WIDTH = 8
HIDDEN_WIDTH = 32
ATTENTION_WIDTH = 16

BAGS_PER_STEP = 48
LEARNING_RATE = 0.02
L2_PENALTY = 1e-4

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Activations:
    """Outputs of the forward pass: ``pooled`` and ``probability`` per bag, all other fields per passage."""

    inputs: np.ndarray
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_weights(seed: int) -> Weights:
    """Initialize the weights so that every bag has a predicted probability of 0.5."""
    rng = np.random.default_rng(seed)

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "embeddings": np.zeros((WORD_BUCKETS, EMBEDDING_WIDTH)),
        "encoder": sample_normal(NUM_FEATURES + EMBEDDING_WIDTH, HIDDEN_WIDTH),
        "encoder_bias": np.zeros(HIDDEN_WIDTH),
        "content": sample_normal(HIDDEN_WIDTH, ATTENTION_WIDTH),
        "gate": sample_normal(HIDDEN_WIDTH, ATTENTION_WIDTH),
        "attention": sample_normal(ATTENTION_WIDTH),
        "output": np.zeros(HIDDEN_WIDTH),
        "output_bias": np.zeros(1),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def forward(weights: Weights, bags: Bags) -> Activations:
    bag_offsets = offsets_from_counts(bags.sizes)
    embedded = (
        sum(weights["embeddings"].take(column, axis=0) for column in bags.words.T)
        / PASSAGE_WORDS
    )
    inputs = np.hstack([bags.features, embedded])
    hidden = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(hidden @ weights["content"])
    gate = _sigmoid(hidden @ weights["gate"])
    scores = (content * gate) @ weights["attention"]
    exp_scores = np.exp(
        scores - np.repeat(np.maximum.reduceat(scores, bag_offsets), bags.sizes)
    )
    attention = exp_scores / np.repeat(
        np.add.reduceat(exp_scores, bag_offsets), bags.sizes
    )
    pooled = np.add.reduceat(attention[:, None] * hidden, bag_offsets)
    probability = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(inputs, hidden, content, gate, attention, pooled, probability)


def compute_gradients(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Return the gradients of the mean cross-entropy loss. Each ``grad_*`` local is the gradient at that layer."""
    activations = forward(weights, bags)
    grad_logits = (activations.probability - labels) / len(labels)
    weighted_grad = np.repeat(grad_logits, bags.sizes) * activations.attention
    grad_scores = weighted_grad * (
        activations.hidden @ weights["output"]
        - np.repeat(activations.pooled @ weights["output"], bags.sizes)
    )
    gated_grad = np.outer(grad_scores, weights["attention"]) * activations.gate
    grad_content = gated_grad * (1 - activations.content**2)
    grad_gate = gated_grad * activations.content * (1 - activations.gate)
    grad_hidden = (
        np.outer(weighted_grad, weights["output"])
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_hidden *= 1 - activations.hidden**2
    grad_embedded = grad_hidden @ weights["encoder"][NUM_FEATURES:].T / PASSAGE_WORDS
    buckets = bags.words.ravel().astype(np.intp)
    grad_embeddings = [
        np.bincount(buckets, np.repeat(column, PASSAGE_WORDS), WORD_BUCKETS)
        for column in grad_embedded.T
    ]
    return {
        "embeddings": np.column_stack(grad_embeddings),
        "encoder": activations.inputs.T @ grad_hidden,
        "encoder_bias": grad_hidden.sum(axis=0),
        "content": activations.hidden.T @ grad_content,
        "gate": activations.hidden.T @ grad_gate,
        "attention": grad_scores @ (activations.content * activations.gate),
        "output": grad_logits @ activations.pooled,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def train(
    packed_bags: Sequence[bytes], labels: np.ndarray, num_steps: int, seed: int
) -> Weights:
    """Train with Adam on random mini-batches of bags, decaying the learning rate linearly to zero."""
    weights = init_weights(seed)
    rng = np.random.default_rng(seed)
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(labels), size=BAGS_PER_STEP)
        bags = Bags.unpack([packed_bags[index] for index in batch_indices])
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / num_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, bags, labels[batch_indices]
        ).items():
            gradient += L2_PENALTY * weights[name]
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
