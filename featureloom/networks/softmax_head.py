"""A linear classification head that maps embeddings to logits, using the ``head`` and ``head_bias`` tensors."""

from __future__ import annotations

import numpy as np

from featureloom.sources.tensors import Tensors


def logits(tensors: Tensors, embeddings: np.ndarray) -> np.ndarray:
    """Compute the class logits for each row."""
    return embeddings @ tensors["head"].T + tensors["head_bias"]


def compute_loss_and_accuracy(
    tensors: Tensors, embeddings: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each row's cross-entropy loss and whether its predicted class matches the label."""
    scores = logits(tensors, embeddings).astype(np.float64)
    losses = (
        np.logaddexp.reduce(scores, axis=1) - scores[np.arange(len(labels)), labels]
    )
    return np.column_stack([losses, scores.argmax(axis=1) == labels])


def head_gradients(
    tensors: Tensors, embeddings: np.ndarray, labels: np.ndarray
) -> tuple[Tensors, np.ndarray]:
    """Compute gradients of the mean cross-entropy with respect to the head's tensors and the embeddings."""
    scores = logits(tensors, embeddings)
    grad_logits = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
    grad_logits[np.arange(len(labels)), labels] -= 1
    grad_logits /= len(labels)
    return {
        "head": grad_logits.T @ embeddings,
        "head_bias": grad_logits.sum(axis=0),
    }, grad_logits @ tensors["head"]
