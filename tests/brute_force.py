"""Brute-force reference implementations used to verify the library's numerical methods."""

import math
import re
import string
import unicodedata
from collections import Counter

import numpy as np


def centred_power_curve(x, power, method, centre):
    """Return the power transform minus its value at ``centre``, which avoids precision loss at extreme powers."""

    def box_cox_diff(u, start, q):
        return (
            np.log(u / start)
            if q == 0
            else start**q * np.expm1(q * np.log(u / start)) / q
        )

    x = np.asarray(x, float)
    if method == "box-cox":
        return box_cox_diff(np.where(x > 0, x, np.nan), centre, power)
    positive_part = box_cox_diff(np.maximum(x, 0) + 1, max(centre, 0) + 1, power)
    return positive_part - box_cox_diff(
        np.maximum(-x, 0) + 1, max(-centre, 0) + 1, 2 - power
    )


def power_transform(train, values, method):
    """Return the maximum-likelihood power, found by ternary search, and the transformed, standardised values."""
    logs = (
        np.log(train)
        if method == "box-cox"
        else np.sign(train) * np.log1p(np.abs(train))
    )
    centre = np.median(train)

    def log_likelihood(power):
        variance = centred_power_curve(train, power, method, centre).var()
        return -len(train) / 2 * np.log(variance) + (power - 1) * logs.sum()

    low, high = (1, 1) if np.ptp(train) == 0 else (-12.0, 13.0)
    while high - low > 1e-7:
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    transformed = centred_power_curve(train, low, method, centre)
    return low, (
        centred_power_curve(values, low, method, centre) - transformed.mean()
    ) / (transformed.std() or 1)


def assign_clusters(values, centres):
    distances = np.abs(values[:, None] - centres)
    return (distances < distances.min(axis=1, keepdims=True) + 1e-9).argmax(axis=1)


def fit_k_means(values, k=10):
    centres = values.min() + (np.arange(k) + 0.5) * np.ptp(values) / k
    for _ in range(300):
        labels = assign_clusters(values, centres)
        new_centres = np.array(
            [
                values[labels == n].mean() if (labels == n).any() else centres[n]
                for n in range(k)
            ]
        )
        if (new_centres == centres).all():
            break
        centres = new_centres
    return centres


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_logistic_regression(x, labels, c):
    """Fit a logistic regression with damped Newton steps and return a function that predicts class probabilities."""
    k, x = labels.max() + 1, np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros((k, x.shape[1])), np.tile(
        np.append(np.ones(x.shape[1] - 1), 1e-9), k
    )
    for step in range(14):
        p = softmax(x @ weights.T)
        gradient = (
            c * ((p - np.eye(k)[labels]).T @ x).ravel() + penalty * weights.ravel()
        )
        hessian = np.block(
            [
                [(x.T * p[:, a] * ((a == b) - p[:, b])) @ x for b in range(k)]
                for a in range(k)
            ]
        )
        update = np.linalg.solve(c * hessian + np.diag(penalty), gradient).reshape(
            k, -1
        )
        weights -= update * (0.5 if step < 4 else 1)
    return lambda features: softmax(features @ weights[:, :-1].T + weights[:, -1])


def tfidf(train_texts, max_terms):
    """Return a function that maps texts to L2-normalised TF-IDF vectors over the most frequent training words."""

    def tokenize(text):
        return re.findall(r"\w\w+", (text or "").lower())

    term_counts = Counter(word for text in train_texts for word in tokenize(text))
    doc_counts = Counter(word for text in train_texts for word in set(tokenize(text)))
    vocabulary = sorted(
        sorted(term_counts, key=lambda word: (-term_counts[word], word))[:max_terms]
    )
    idf = np.array(
        [
            math.log((1 + len(train_texts)) / (1 + doc_counts[word])) + 1
            for word in vocabulary
        ]
    )

    def transform(texts):
        rows = (
            np.array(
                [
                    [counts[word] for word in vocabulary]
                    for counts in map(Counter, map(tokenize, texts))
                ]
            )
            * idf
        )
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)

    return transform


def encode_subwords(text, token_to_id):
    normalised = ""
    for char in unicodedata.normalize("NFD", (text or "").lower()):
        category = unicodedata.category(char)
        if category not in ("Mn", "Cf", "Cc") or char in "\t\n\r":
            standalone = (
                category[0] == "P"
                or char in string.punctuation
                or "CJK UNIFIED" in unicodedata.name(char, "")
            )
            normalised += f" {char} " if standalone else char

    def split_word(word):
        subwords, prefix = [], ""
        while word:
            length = next(
                (
                    n
                    for n in range(len(word), 0, -1)
                    if prefix + word[:n] in token_to_id
                ),
                0,
            )
            if not length or len(word) > 100:
                return ["[UNK]"]
            subwords, word, prefix = (
                [*subwords, prefix + word[:length]],
                word[length:],
                "##",
            )
        return subwords

    tokens = [token for word in normalised.split() for token in split_word(word)]
    return [token_to_id[token] for token in ["[CLS]", *tokens[:510], "[SEP]"]]


def embed_text(token_embeddings, tensors):
    x = token_embeddings + tensors["text_position"][: len(token_embeddings)]
    attention = softmax(
        np.array(
            [
                tensors["text_query"] @ x[0] @ (tensors["text_key"] @ row) / 8
                for row in x
            ]
        )
    )
    hidden = x[0] + sum(
        weight * (tensors["text_value"] @ row) for weight, row in zip(attention, x)
    )
    return np.tanh(tensors["text_pool"] @ hidden + tensors["text_pool_bias"])


def embed_image(pixels, tensors):
    channels = np.frombuffer(pixels, np.uint8).reshape(3, 32, 32) / 255
    channels = (channels - np.reshape([0.485, 0.456, 0.406], (3, 1, 1))) / np.reshape(
        [0.229, 0.224, 0.225], (3, 1, 1)
    )
    for layer in ("conv1", "conv2", "conv3"):
        size = channels.shape[1]
        padded = np.pad(channels, ((0, 0), (1, 1), (1, 1)))
        conv_output = (
            np.zeros((len(tensors[layer]), size, size))
            + tensors[f"{layer}_bias"][:, None, None]
        )
        for a, b in np.ndindex(3, 3):
            conv_output += np.einsum(
                "oi,irc->orc",
                tensors[layer][:, :, a, b],
                padded[:, a : a + size, b : b + size],
            )
        channels = (
            np.maximum(conv_output, 0)
            .reshape(-1, size // 2, 2, size // 2, 2)
            .max(axis=(2, 4))
        )
    return channels.ravel()


def compute_hog_features(pixels):
    sqrt_image = np.sqrt(
        np.frombuffer(pixels, np.uint8).reshape(3, 32, 32).astype(float)
    )
    cells = np.zeros((8, 8, 8))
    for row, column in np.ndindex(32, 32):
        gy = (
            sqrt_image[:, row + 1, column] - sqrt_image[:, row - 1, column]
            if 0 < row < 31
            else np.zeros(3)
        )
        gx = (
            sqrt_image[:, row, column + 1] - sqrt_image[:, row, column - 1]
            if 0 < column < 31
            else np.zeros(3)
        )
        magnitudes = np.sqrt(gx**2 + gy**2)
        angle = (
            math.degrees(math.atan2(gy[magnitudes.argmax()], gx[magnitudes.argmax()]))
            % 180
        )
        cells[row // 4, column // 4, int(angle // 22.5)] += magnitudes.max() / 16
    blocks = []
    for row, column in np.ndindex(7, 7):
        block = cells[row : row + 2, column : column + 2].ravel()
        block = np.minimum(block / math.sqrt(block @ block + 1e-10), 0.2)
        blocks.append(block / math.sqrt(block @ block + 1e-10))
    return np.concatenate(blocks)


def fair_representation_loss(x, group, label, prototypes, outcomes):
    membership = softmax(-np.linalg.norm(x[:, None] - prototypes, axis=2))
    reconstructed = membership @ prototypes
    probability = membership @ outcomes
    reconstruction_loss = sum(
        ((reconstructed - x)[group == group_id] ** 2).mean() for group_id in (0, 1)
    )
    cross_entropy = -np.log(np.where(label == 1, probability, 1 - probability)).mean()
    parity_gap = np.abs(
        membership[group == 0].mean(axis=0) - membership[group == 1].mean(axis=0)
    ).mean()
    return 0.5 * reconstruction_loss + 0.2 * cross_entropy + 0.2 * parity_gap
