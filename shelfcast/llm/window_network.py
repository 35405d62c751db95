"""A small neural network that predicts a word from its left and right context.

Context embeddings feed one hidden layer. The output is a two-level hierarchical softmax (Goodman, 2001) that
predicts a branch, then a leaf within it. Frequent words have a dedicated leaf. The others share a leaf's
probability in proportion to their counts, so the probabilities of all words sum to 1.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfcast.llm.arrays import lengths_to_offsets

UNKNOWN_WORD_ID = 0


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. The context window spans `reach` words on each side.

    The `context_words` most frequent words have dedicated embeddings. All other words, including unknown ones,
    are bucketed into `shared_rows` additional embeddings. The `ranked_words` most frequent words are assigned
    leaves by rank. The rest share the tail leaf, which is the leaf of `UNKNOWN_WORD_ID`.
    """

    reach: int = 2
    context_words: int = 4096
    embedding_width: int = 8
    hidden_width: int = 24
    branches: int = 16
    ranked_words: int = 2**18
    shared_rows: int = 2**13

    def layers(self) -> list[tuple[int, ...]]:
        """Return the embedding, hidden, branch and leaf layer shapes. A dense layer's last column is its bias."""
        return [
            (self.context_words + self.shared_rows + 1, self.embedding_width),
            (self.hidden_width, 2 * self.reach * self.embedding_width + 1),
            (self.branches, self.hidden_width + 1),
            (self.branches, self.branches, self.hidden_width + 1),
        ]


def assign_leaves(
    counts: np.ndarray, shape: NetworkShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's leaf and its log-probability within that leaf, given word counts in descending order."""
    n_leaves = shape.branches**2
    n_dedicated = n_leaves * 3 // 4
    tail_cumsum = lengths_to_offsets(counts[n_dedicated:])
    shared_leaves = n_dedicated + (
        tail_cumsum[:-1] / max(tail_cumsum[-1], 1) * (n_leaves - n_dedicated)
    ).astype(np.int64)
    leaves = np.concatenate(
        [np.arange(min(n_dedicated, len(counts))), shared_leaves]
    ).astype(np.uint16)
    return leaves, np.log(counts / np.bincount(leaves, counts)[leaves])


def initialize_weights(
    counts: np.ndarray, leaves: np.ndarray, shape: NetworkShape, seed: int
) -> np.ndarray:
    """Initialize the weights so that the network predicts the unigram distribution regardless of context."""
    weights = np.zeros(sum(map(math.prod, shape.layers())), np.float32)
    embeddings, w_hidden, w_branch, w_leaf = _get_layer_views(weights, shape)
    rng = np.random.default_rng(seed)
    embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
    w_hidden[:, :-1] = rng.normal(0, w_hidden.shape[1] ** -0.5, w_hidden[:, :-1].shape)
    leaf_probs = (
        np.bincount(leaves, counts / counts.sum(), shape.branches**2).reshape(
            shape.branches, -1
        )
        + 1e-20
    )
    w_branch[:, -1], w_leaf[:, :, -1] = np.log(leaf_probs.sum(axis=1)), np.log(
        leaf_probs
    )
    return weights


class WindowNetwork:
    """A context-window network backed by a flat weight array and applied to the word IDs of a batch of texts.

    A ranked word's ID is its rank. Any other word has a negative ID derived from its hash.
    """

    def __init__(
        self,
        shape: NetworkShape,
        weights: np.ndarray,
        leaves: np.ndarray,
        words: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        self.shape = shape
        self.weights = weights
        self.layers = _get_layer_views(weights, shape)
        self.targets = leaves[np.maximum(words, UNKNOWN_WORD_ID)]
        # The last embedding is the padding token for positions beyond either end of a text.
        self.places = np.arange(len(words)) + shape.reach * np.repeat(
            np.arange(1, len(lengths) + 1), lengths
        )
        self.padded = np.full(
            len(words) + shape.reach * (len(lengths) + 1),
            shape.context_words + shape.shared_rows,
        )
        has_own_embedding = (words >= 0) & (words < shape.context_words)
        self.padded[self.places] = np.where(
            has_own_embedding, words, shape.context_words + words % shape.shared_rows
        )
        self.sides = np.delete(np.arange(-shape.reach, shape.reach + 1), shape.reach)

    def log_chances(self, batch_size: int) -> np.ndarray:
        """Return the log-probability of each word's leaf given its context."""
        log_probs = np.empty(len(self.targets))
        for batch in self._batches(np.arange(len(self.targets)), batch_size):
            *_, exp_logits, target_indices = self._forward(batch)
            log_probs[batch] = np.log(
                exp_logits.take(target_indices) / exp_logits.sum(axis=1) + 1e-30
            ).sum(axis=0)
        return log_probs

    def learn(
        self,
        grad_sq_sums: np.ndarray,
        learning_rate: float,
        batch_size: int,
        rng: np.random.Generator,
    ) -> None:
        """Run one Adagrad epoch, masking each word in turn. Updates the weights and `grad_sq_sums` in place."""
        for batch in self._batches(rng.permutation(len(self.targets)), batch_size):
            gradient = self.gradient(batch)
            grad_sq_sums += gradient * gradient
            self.weights -= learning_rate * gradient / np.sqrt(grad_sq_sums)

    def gradient(self, batch: np.ndarray) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood for a batch, which must be sorted by leaf."""
        context, inputs, hidden, branch_slices, grad_logits, target_indices = (
            self._forward(batch)
        )
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        grad_logits.reshape(-1)[target_indices] -= 1
        _, w_hidden, w_branch, w_leaf = self.layers
        gradient = np.zeros_like(self.weights)
        grad_embeddings, grad_w_hidden, grad_w_branch, grad_w_leaf = _get_layer_views(
            gradient, self.shape
        )
        grad_w_branch[:] = grad_logits[0] @ hidden.T
        grad_hidden = w_branch.T @ grad_logits[0]
        for branch, branch_slice in enumerate(branch_slices):
            grad_w_leaf[branch] = (
                grad_logits[1, :, branch_slice] @ hidden[:, branch_slice].T
            )
            grad_hidden[:, branch_slice] += (
                w_leaf[branch].T @ grad_logits[1, :, branch_slice]
            )
        grad_hidden = grad_hidden[:-1] * (hidden[:-1] > 0)
        grad_w_hidden[:, :-1], grad_w_hidden[:, -1] = (
            grad_hidden @ inputs,
            grad_hidden.sum(axis=1),
        )
        grad_inputs = (w_hidden[:, :-1].T @ grad_hidden).reshape(
            len(self.sides), self.shape.embedding_width, -1
        )
        context_ids = context.T.ravel()
        for dim in range(self.shape.embedding_width):
            grad_embeddings[:, dim] = np.bincount(
                context_ids, grad_inputs[:, dim].ravel(), len(grad_embeddings)
            )
        return gradient

    def _batches(self, words: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
        for start in range(0, len(words), batch_size):
            batch = words[start : start + batch_size]
            yield batch[np.argsort(self.targets[batch], kind="stable")]

    def _forward(self, batch: np.ndarray) -> tuple:
        """Run the forward pass.

        Returns the context IDs, input embeddings, hidden activations (one column per word), per-branch slices,
        unnormalized probabilities at both softmax levels, and the flat indices of the targets.
        """
        embeddings, w_hidden, w_branch, w_leaf = self.layers
        n_words = len(batch)
        n_branches = self.shape.branches
        branches, leaves = np.divmod(self.targets[batch].astype(np.int64), n_branches)
        context = self.padded[self.places[batch, None] + self.sides]
        inputs = embeddings.take(context, axis=0).reshape(n_words, -1)
        hidden = np.ones((self.shape.hidden_width + 1, n_words), self.weights.dtype)
        np.maximum(w_hidden[:, :-1] @ inputs.T + w_hidden[:, -1:], 0, out=hidden[:-1])
        branch_slices = [
            slice(*bounds)
            for bounds in pairwise(
                np.searchsorted(branches, np.arange(n_branches + 1)).tolist()
            )
        ]
        logits = np.empty((2, n_branches, n_words), self.weights.dtype)
        np.matmul(w_branch, hidden, out=logits[0])
        for branch, branch_slice in enumerate(branch_slices):
            np.matmul(
                w_leaf[branch], hidden[:, branch_slice], out=logits[1, :, branch_slice]
            )
        logits -= logits.max(axis=1, keepdims=True)
        target_indices = np.stack(
            [branches, n_branches + leaves]
        ) * n_words + np.arange(n_words)
        return (
            context,
            inputs,
            hidden,
            branch_slices,
            np.exp(logits, out=logits),
            target_indices,
        )


def _get_layer_views(weights: np.ndarray, shape: NetworkShape) -> list[np.ndarray]:
    layers, offset = [], 0
    for layer_shape in shape.layers():
        layers.append(
            weights[offset : offset + math.prod(layer_shape)].reshape(layer_shape)
        )
        offset += math.prod(layer_shape)
    return layers
