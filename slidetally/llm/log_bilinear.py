"""A log-bilinear network over a fixed symbol set, trained by noise-contrastive estimation (NCE).

The embeddings of the two preceding symbols are each multiplied by a position-specific matrix and
summed into a predicted vector. A symbol's score is the dot product of its target embedding with
that vector, plus a bias and its log unigram probability (Mnih and Teh, "A Fast and Simple Algorithm
for Training Neural Probabilistic Language Models", 2012). Both context positions use the full
symbol set. A symbol's unnormalised probability has one factor per position, so the exact
normalisers of all contexts can be computed as a product of two matrices.
"""

import numpy as np

from slidetally.llm.arrays import offsets_of

# Examples in a group are each other's negative samples, so noise follows the unigram distribution.
_GROUP_SIZE = 16
# Symbols per block when computing normalisers, which bounds the factors held in memory.
_BLOCK_SIZE = 512


class LogBilinear:
    """A log-bilinear network whose weights are all views into the flat ``parameters`` array."""

    def __init__(self, log_unigram: np.ndarray, dimensions: int):
        self.log_unigram = log_unigram.astype(np.float32)
        self.n_symbols = len(log_unigram)
        self.dimensions = dimensions
        self.n_contexts = self.n_symbols**2
        self._shapes = [
            (self.n_symbols, dimensions),
            (self.n_symbols, dimensions),
            (2, dimensions, dimensions),
            (self.n_symbols,),
        ]
        size = sum(map(np.prod, self._shapes))
        self.parameters = (
            np.random.default_rng(0).normal(0, 0.05, size).astype(np.float32)
        )
        _, _, position_weights, biases = self._parts(self.parameters)
        position_weights[:], biases[:] = np.eye(dimensions), 0

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split ``flat`` into context vectors, target vectors, position matrices and biases."""
        segments = np.split(flat, offsets_of(list(map(np.prod, self._shapes)))[1:-1])
        return [
            segment.reshape(shape) for segment, shape in zip(segments, self._shapes)
        ]

    def context_of(self, prev1: np.ndarray, prev2: np.ndarray) -> np.ndarray:
        """Encode the symbols one and two positions back as a context id."""
        return prev2 * self.n_symbols + prev1

    def _predict(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted vectors, and the symbols and embeddings at each context position."""
        context_vectors, _, position_weights, _ = self._parts(self.parameters)
        prev2, prev1 = np.divmod(contexts, self.n_symbols)
        context_symbols = np.stack([prev1, prev2])
        vectors = context_vectors.take(context_symbols, axis=0)
        return (
            vectors[0] @ position_weights[0] + vectors[1] @ position_weights[1],
            context_symbols,
            vectors,
        )

    def scores(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of each symbol given its context."""
        _, targets, _, biases = self._parts(self.parameters)
        similarity = np.einsum(
            "ij,ij->i", self._predict(contexts)[0], targets.take(symbols, axis=0)
        )
        return similarity + (biases + self.log_unigram)[symbols]

    def log_normalisers(self) -> np.ndarray:
        """Return the log-sum-exp of all symbol scores for each context, indexed by context id."""
        context_vectors, targets, position_weights, biases = self._parts(
            self.parameters
        )

        def compute_factors(
            block: slice, position: int, offset: np.ndarray | float
        ) -> tuple:
            scores = (context_vectors[block] @ position_weights[position]).astype(
                np.float64
            ) @ targets.T
            scores += offset
            max_scores = scores.max(axis=1, keepdims=True)
            scores -= max_scores
            return np.exp(scores, out=scores), max_scores

        log_sums = np.empty((self.n_symbols, self.n_symbols), np.float32)
        blocks = [
            slice(start, start + _BLOCK_SIZE)
            for start in range(0, self.n_symbols, _BLOCK_SIZE)
        ]
        for prev2 in blocks:
            factors2, log_scale2 = compute_factors(prev2, 1, biases + self.log_unigram)
            for prev1 in blocks:
                factors1, log_scale1 = compute_factors(prev1, 0, 0.0)
                log_sums[prev2, prev1] = (
                    np.log(factors2 @ factors1.T) + log_scale2 + log_scale1.T
                )
        return log_sums.ravel()

    def gradient(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Compute the NCE loss gradient, using the other symbols in each group as negatives."""
        _, targets, position_weights, biases = self._parts(self.parameters)
        group_shape = (-1, _GROUP_SIZE, self.dimensions)
        predicted, context_symbols, vectors = self._predict(contexts)
        predicted = predicted.reshape(group_shape)
        candidates = targets.take(symbols, 0).reshape(group_shape)

        # The unigram term of the score cancels against the noise probability.
        log_odds = predicted @ candidates.transpose(0, 2, 1)
        log_odds += biases[symbols].reshape(-1, 1, _GROUP_SIZE) - np.float32(
            np.log(_GROUP_SIZE - 1)
        )
        errors = 1 / (1 + np.exp(np.minimum(-log_odds, 30))) - np.eye(
            _GROUP_SIZE, dtype=np.float32
        )
        grad_predicted = (errors @ candidates).reshape(-1, self.dimensions)

        gradient = np.empty_like(self.parameters)
        grad_contexts, grad_targets, grad_weights, grad_biases = self._parts(gradient)
        _sum_rows(
            grad_contexts,
            context_symbols,
            grad_predicted @ position_weights.transpose(0, 2, 1),
        )
        _sum_rows(grad_targets, symbols, errors.transpose(0, 2, 1) @ predicted)
        _sum_rows(grad_biases[:, None], symbols, errors.sum(axis=1))
        grad_weights[:] = vectors.transpose(0, 2, 1) @ grad_predicted / len(symbols)
        return gradient

    def learn(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        steps: int,
        learning_rate: float,
        grad_sq_sum: np.ndarray,
    ) -> None:
        """Train for one shuffled epoch with AdaGrad, updating ``grad_sq_sum`` in place."""
        n_groups = -(-len(symbols) // _GROUP_SIZE)
        order = np.resize(
            np.random.default_rng(0).permutation(len(symbols)), (n_groups, _GROUP_SIZE)
        )
        for batch in np.array_split(order, min(steps, n_groups)):
            gradient = self.gradient(contexts[batch.ravel()], symbols[batch.ravel()])
            grad_sq_sum += gradient * gradient
            self.parameters -= (
                np.float32(learning_rate) * gradient / np.sqrt(grad_sq_sum)
            )


def _sum_rows(out: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    """Overwrite ``out`` with the sums of ``values`` grouped by ``row_indices``."""
    flat_indices = row_indices.reshape(-1, 1) * out.shape[1] + np.arange(out.shape[1])
    out[:] = np.bincount(flat_indices.ravel(), values.ravel(), out.size).reshape(
        out.shape
    )
