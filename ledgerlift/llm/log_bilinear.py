"""A log-bilinear model of unit sequences, trained with noise-contrastive estimation (NCE).

The embeddings of the context units are multiplied by per-position matrices and summed into a
predicted vector. A unit's score is the dot product of its output embedding and that vector, plus
its bias. Training only discriminates targets from noise samples, while scoring computes the full
softmax. See Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models" (2012).
"""

import math
from dataclasses import dataclass

import numpy as np

from ledgerlift.llm.adam import Adam, Weights

BOUNDARY = 0
_CONTEXT_BATCH_SIZE = 128


def build_contexts(
    units: np.ndarray, offsets: np.ndarray, context_size: int
) -> np.ndarray:
    """Return a matrix whose row ``i`` lags ``units`` by ``i + 1``, ``BOUNDARY``-padded per text."""
    contexts = np.empty((context_size, len(units)), units.dtype)
    previous = units
    for row in contexts:
        row[1:] = previous[:-1]
        row[offsets[:-1]] = BOUNDARY
        previous = row
    return contexts


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _sum_by_unit(units: np.ndarray, values: np.ndarray, n_units: int) -> np.ndarray:
    return np.stack([np.bincount(units, row, n_units) for row in values])


@dataclass
class LogBilinear:
    """Model weights (one column per unit) and the unigram noise distribution.

    ``bias`` is relative to the log unigram probability, so an untrained model is a unigram model.
    """

    noise: np.ndarray
    weights: Weights

    @classmethod
    def untrained(
        cls, counts: np.ndarray, context: int, dimensions: int
    ) -> "LogBilinear":
        """Initialize a model from unit ``counts``, conditioning on ``context`` preceding units."""
        rng = np.random.default_rng(0)
        weights = {
            "input": rng.normal(0, 0.1, (dimensions, len(counts))),
            "position": np.stack(
                [np.eye(dimensions) / (1 + i) for i in range(context)]
            ),
            "output": np.zeros((dimensions, len(counts))),
            "bias": np.zeros(len(counts)),
        }
        return cls(
            counts / counts.sum(), {k: w.astype(np.float32) for k, w in weights.items()}
        )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_emb = np.stack(
            [self.weights["input"].take(row, axis=1) for row in contexts]
        )
        return context_emb, (self.weights["position"] @ context_emb).sum(axis=0)

    def gradients(
        self, contexts: np.ndarray, targets: np.ndarray, negatives: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean NCE loss for ``targets`` against negative samples.

        Examples are split into equal-sized groups, and each group shares one row of ``negatives``.
        """
        output = self.weights["output"]
        bias = self.weights["bias"]
        n_units = len(self.noise)
        context_emb, predicted = self._predict(contexts)
        pos_emb = output.take(targets, axis=1)
        log_k = float(np.log(negatives.shape[1]))
        pos_grad = (
            _sigmoid((pos_emb * predicted).sum(axis=0) + bias[targets] - log_k) - 1
        ) / len(targets)

        def flatten_groups(values: np.ndarray) -> np.ndarray:
            return values.transpose(1, 0, 2).reshape(len(output), -1)

        grouped = predicted.reshape(len(output), len(negatives), -1).transpose(1, 0, 2)
        neg_emb = output.T.take(negatives, axis=0)
        neg_grad = _sigmoid(neg_emb @ grouped + (bias[negatives, None] - log_k)) / len(
            targets
        )
        predicted_grad = pos_emb * pos_grad + flatten_groups(neg_emb.mT @ neg_grad)
        context_grads = self.weights["position"].mT @ predicted_grad
        return {
            "input": sum(
                _sum_by_unit(row, grad, n_units)
                for row, grad in zip(contexts, context_grads)
            ),
            "position": predicted_grad @ context_emb.mT,
            "output": _sum_by_unit(targets, predicted * pos_grad, n_units)
            + _sum_by_unit(
                negatives.ravel(), flatten_groups(grouped @ neg_grad.mT), n_units
            ),
            "bias": np.bincount(targets, pos_grad, n_units)
            + np.bincount(negatives.ravel(), neg_grad.sum(axis=2).ravel(), n_units),
        }

    def trained(
        self,
        units: np.ndarray,
        offsets: np.ndarray,
        learning_rate: float,
        seed: int,
        n_negatives: int = 16,
        batch_size: int = 4096,
        n_groups: int = 64,
    ) -> "LogBilinear":
        """Return a copy trained for one shuffled epoch on the texts delimited by ``offsets``."""
        model = LogBilinear(
            self.noise, {name: w.copy() for name, w in self.weights.items()}
        )
        optimizer = Adam(model.weights)
        rng = np.random.default_rng(seed)
        examples = np.vstack(
            [units, build_contexts(units, offsets, len(self.weights["position"]))]
        )
        examples = examples.take(rng.permutation(len(units)), axis=1)
        noise_cdf = np.cumsum(self.noise)[:-1]
        for start in range(0, len(units), batch_size):
            batch = examples[:, start : start + batch_size].astype(np.intp)
            # Stratified sampling keeps each batch's negatives close to the noise distribution.
            n_samples = n_negatives * math.gcd(n_groups, batch.shape[1])
            negatives = np.searchsorted(
                noise_cdf, (np.arange(n_samples) + rng.random(n_samples)) / n_samples
            )
            gradients = model.gradients(
                batch[1:], batch[0], negatives.reshape(n_negatives, -1).T
            )
            optimizer.step(gradients, learning_rate * (1 - start / len(units)))
        return model

    def log_probabilities(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each unit's natural log probability given its context, using the full softmax."""
        contexts = build_contexts(units, offsets, len(self.weights["position"]))
        shape = (len(self.noise),) * len(contexts)
        unique_contexts, inverse = np.unique(
            np.ravel_multi_index(contexts, shape), return_inverse=True
        )
        predicted = self._predict(np.array(np.unravel_index(unique_contexts, shape)))[
            1
        ].T.copy()
        output = self.weights["output"]
        bias = self.weights["bias"] + np.log(self.noise)
        prior = np.exp(bias).astype(np.float32)

        log_normalizers = np.empty(len(unique_contexts))
        for start in range(0, len(unique_contexts), _CONTEXT_BATCH_SIZE):
            batch_slice = slice(start, start + _CONTEXT_BATCH_SIZE)
            scores = predicted[batch_slice] @ output
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            log_normalizers[batch_slice] = max_scores + np.log(
                np.exp(scores, out=scores) @ prior
            )
        target_scores = np.einsum(
            "ij,ij->i", predicted.take(inverse, axis=0), output.T.take(units, axis=0)
        )
        return target_scores + bias[units] - log_normalizers[inverse]

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_flat(self, flat_weights: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with its weights loaded from ``flat_weights``."""
        end_offsets = np.cumsum([values.size for values in self.weights.values()])
        pairs = zip(
            self.weights.items(),
            np.split(flat_weights.astype(np.float32), end_offsets[:-1]),
        )
        return LogBilinear(
            self.noise, {name: new.reshape(old.shape) for (name, old), new in pairs}
        )
