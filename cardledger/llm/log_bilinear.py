"""NumPy implementation of a log-bilinear language model, applied to n-gram batches within a task.

Context word embeddings are multiplied by per-position matrices and summed into a predicted vector.
A word's score is the dot product of that vector with its output embedding, plus a bias. Training
uses noise-contrastive estimation, as in Mnih and Teh, "A Fast and Simple Algorithm for Training
Neural Probabilistic Language Models" (2012). The softmax is factored over frequency-based word
classes, as P(class) * P(word | class), which makes exact normalisation cheap.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

from cardledger.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    sigmoid,
    sums,
)

NOISE_SAMPLES = 8
LEARNING_RATE = 0.04
# Initial value of Adagrad's squared-gradient accumulator. Keeps early updates to rare words small.
INITIAL_ACCUMULATOR = 1.0
TRAINING_BATCH = 8192
SCORING_CELLS = 1 << 16


@dataclass(frozen=True)
class LogBilinear:
    """A model over token IDs in descending frequency order, with parameters in one flat array.

    ``class_offsets`` partitions the tokens into classes. Outputs are the tokens, then the classes.
    ``priors`` holds their frequencies, used as the noise distribution and as the initial biases.
    """

    context: int
    width: int
    class_offsets: np.ndarray
    priors: np.ndarray
    parameters: np.ndarray

    @staticmethod
    def untrained(counts: np.ndarray, context: int, width: int) -> "LogBilinear":
        """Initialise a model that predicts the unigram distribution of ``counts``."""
        if len(counts) ** (context + 1) >> 63:
            raise ValueError(
                "The n-grams of this vocabulary and context don't fit in 63 bits."
            )
        frequencies = counts / counts.sum()
        cumulative_mass = lengths_to_offsets(np.ceil(1e6 * np.sqrt(frequencies)))
        classes = (
            cumulative_mass[:-1]
            * int(np.sqrt(len(counts)) / 2 + 1)
            // cumulative_mass[-1]
        )
        class_offsets = np.append(np.flatnonzero(run_start_mask(classes)), len(counts))
        priors = np.append(frequencies, sums(frequencies, class_offsets))
        n_params = width * (len(counts) + context * width) + (width + 1) * len(priors)
        model = LogBilinear(
            context, width, class_offsets, priors, np.zeros(n_params, np.float32)
        )
        inputs, positions, _, _ = model.unpack(model.parameters)
        inputs[:] = np.random.default_rng(0).normal(0, 0.1, inputs.shape)
        positions[:] = np.tile(np.eye(width), (context, 1))
        return model

    def unpack(self, flat_params: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, position matrices, output embeddings and biases."""
        row_offsets = lengths_to_offsets(
            [self.class_offsets[-1], self.context * self.width, len(self.priors)]
        )
        *matrices, biases = np.split(flat_params, row_offsets[1:] * self.width)
        return [*(matrix.reshape(-1, self.width) for matrix in matrices), biases]

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the normalised natural log-probability of the last token in each column."""
        inputs, positions, outputs, biases = self.unpack(self.parameters)
        biases = biases + np.log(self.priors, dtype=np.float32)
        # Score each distinct n-gram once. Sorting by last token makes each class contiguous.
        keys = ngrams[-1]
        for row in ngrams[:-1]:
            keys = keys * len(inputs) + row
        keys, inverse = np.unique(keys, return_inverse=True)
        targets, *history = np.unravel_index(keys, (len(inputs),) * len(ngrams))
        classes = segment_ids(self.class_offsets).take(targets)
        predicted = (
            inputs.take(np.column_stack(history), axis=0).reshape(len(keys), -1)
            @ positions
        )
        class_slice = slice(self.class_offsets[-1], None)
        log_probs = _log_softmax(
            outputs[class_slice], biases[class_slice], predicted, classes
        )
        row_offsets = np.searchsorted(classes, np.arange(len(self.class_offsets)))
        for class_id, start in enumerate(self.class_offsets[:-1]):
            rows = slice(*row_offsets[class_id : class_id + 2])
            token_slice = slice(start, self.class_offsets[class_id + 1])
            local_targets = targets[rows] - start
            log_probs[rows] += _log_softmax(
                outputs[token_slice],
                biases[token_slice],
                predicted[rows],
                local_targets,
            )
        return log_probs.take(inverse)

    def trained(
        self, batches: Iterable[np.ndarray], seed: int
    ) -> tuple["LogBilinear", int]:
        """Train a copy for one Adagrad pass, and return it with the number of n-grams processed."""
        model = replace(self, parameters=self.parameters.astype(np.float32))
        accumulator = np.full(len(self.parameters), INITIAL_ACCUMULATOR, np.float32)
        rng, n_examples = np.random.default_rng(seed), 0
        n_tokens = self.class_offsets[-1]
        class_output_ids = n_tokens + segment_ids(self.class_offsets)
        cumulative_priors = np.cumsum(self.priors)
        for ngrams in batches:
            # Start with small minibatches, so that even a small corpus gives enough updates.
            n_steps = -(-ngrams.shape[1] // min(TRAINING_BATCH, 256 + n_examples // 64))
            for step in range(n_steps):
                minibatch = ngrams[:, step::n_steps]
                targets = np.stack(
                    [minibatch[-1], class_output_ids.take(minibatch[-1])]
                )
                # Stratified sampling: one draw per equal-probability stratum of tokens and classes.
                strata = np.arange(2 * NOISE_SAMPLES) + rng.random(2 * NOISE_SAMPLES)
                noise = np.searchsorted(cumulative_priors[:-1], strata / NOISE_SAMPLES)
                gradient = model.gradient(minibatch[:-1], targets, noise)
                accumulator += np.square(gradient)
                model.parameters[:] += LEARNING_RATE * gradient / np.sqrt(accumulator)
            n_examples += ngrams.shape[1]
        return model, n_examples

    def gradient(
        self, history: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the noise-contrastive log-likelihood gradient; all targets share the ``noise``."""
        inputs, positions, outputs, biases = self.unpack(self.parameters)
        # Avoid zeros_like: np.add.at is 30 times slower on an array whose dtype was unpickled.
        gradient = np.zeros(len(self.parameters), np.float32)
        d_inputs, d_positions, d_outputs, d_biases = self.unpack(gradient)
        history = history.T.ravel()
        context_vectors = inputs.take(history, axis=0).reshape(-1, len(positions))
        predicted = context_vectors @ positions
        # An output's prior appears in both its score and its noise probability, so it cancels.
        logit_biases = biases - np.float32(np.log(NOISE_SAMPLES))
        target_vectors = outputs.take(targets, axis=0)
        noise_vectors = outputs[noise]
        d_target_logits = sigmoid(
            -np.einsum("kij,ij->ki", target_vectors, predicted)
            - logit_biases.take(targets)
        )
        d_noise_logits = -sigmoid(
            noise_vectors @ predicted.T + logit_biases[noise, None]
        )
        d_predicted = (
            np.einsum("ki,kij->ij", d_target_logits, target_vectors)
            + d_noise_logits.T @ noise_vectors
        )
        _scatter_add_rows(
            d_outputs,
            targets.ravel(),
            np.einsum("ki,ij->kij", d_target_logits, predicted),
        )
        _scatter_add_rows(d_outputs, noise, d_noise_logits @ predicted)
        np.add.at(
            d_biases,
            np.append(targets, noise),
            np.append(d_target_logits, d_noise_logits.sum(axis=1)),
        )
        d_positions += context_vectors.T @ d_predicted
        _scatter_add_rows(d_inputs, history, d_predicted @ positions.T)
        return gradient


def _log_softmax(
    outputs: np.ndarray, biases: np.ndarray, predicted: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each target's log-softmax over ``outputs``, computed in chunks to bound memory."""
    log_probs = np.zeros(len(targets), np.float32)
    chunk_size = SCORING_CELLS // len(outputs) + 1
    for start in range(0, len(targets), chunk_size):
        rows = slice(start, start + chunk_size)
        logits = outputs @ predicted[rows].T
        logits += biases[:, None]
        logits -= logits.max(axis=0)
        log_probs[rows] = logits[targets[rows], np.arange(logits.shape[1])]
        log_probs[rows] -= np.log(np.exp(logits, out=logits).sum(axis=0))
    return log_probs


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add vectors in place to possibly repeated rows. ``np.add.at`` is much faster in 1-D."""
    flat_indices = np.arange(matrix.size).reshape(matrix.shape).take(rows, axis=0)
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), values.ravel())
