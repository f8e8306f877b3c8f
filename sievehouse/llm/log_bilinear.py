"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two preceding tokens are projected linearly to a predicted embedding. Two output
layers score it against their own embeddings: the first predicts the next token's *class*, and the second
its *leaf* within one small *group* of that class. A score is the dot product plus the log of a prior
probability, so an untrained model is the unigram model, and both layers are cheap to normalise exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from sievehouse.llm.training import sigmoid

DIMENSIONS = 16
LEAVES_PER_GROUP = 16

# Column indices in an example. They follow two context rows for each of the two preceding tokens.
CLASS, LEAF = 4, 5

_LEARNING_RATE = 0.5
_BATCH_SIZE = 1024

# Each run of tokens shares its negative classes, so their terms can be computed as matrix products.
_TOKENS_PER_RUN = 32
_NUM_NEGATIVE_CLASSES = 16
_NUM_NEGATIVE_LEAVES = 2

_TOKENS_PER_MATMUL = 512
_MAX_SAFE_LOGIT = 60
_ROW_DTYPE = f"V{4 * DIMENSIONS}"


@dataclass(frozen=True)
class LogBilinear:
    """``leaf_priors`` has one row per group, which sums to 1 and is right-padded with zeros for unused slots.

    ``parameters`` stacks the context, class and leaf embeddings and the projection matrix, in that order.
    """

    class_priors: np.ndarray
    leaf_priors: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls,
        class_priors: np.ndarray,
        leaf_priors: np.ndarray,
        num_contexts: int,
        seed: int,
    ) -> LogBilinear:
        num_rows = num_contexts + len(class_priors) + leaf_priors.size + 2 * DIMENSIONS
        parameters = np.zeros((num_rows, DIMENSIONS), np.float32)
        parameters[:num_contexts] = np.random.default_rng(seed).normal(
            0, 0.1, (num_contexts, DIMENSIONS)
        )
        parameters[-2 * DIMENSIONS :] = np.vstack([np.eye(DIMENSIONS)] * 2)
        return cls(
            class_priors.astype(np.float32), leaf_priors.astype(np.float32), parameters
        )

    def copy(self) -> LogBilinear:
        """Return a copy that can be trained independently."""
        return replace(self, parameters=self.parameters.copy())

    def learn(self, examples: np.ndarray, rng: np.random.Generator) -> None:
        """Run one AdaGrad pass, training the model to distinguish true classes and leaves from negative samples."""
        num_runs = -(-len(examples) // _TOKENS_PER_RUN)
        examples = examples.take(
            np.resize(rng.permutation(len(examples)), (num_runs, _TOKENS_PER_RUN)),
            axis=0,
        )
        neg_classes = rng.choice(
            len(self.class_priors),
            (num_runs, _NUM_NEGATIVE_CLASSES),
            p=self.class_priors,
        )
        groups = examples[..., LEAF, None] // LEAVES_PER_GROUP
        slots = (
            rng.random((num_runs, _TOKENS_PER_RUN, _NUM_NEGATIVE_LEAVES))
            * self._group_sizes[groups]
        )
        neg_leaves = groups * LEAVES_PER_GROUP + slots.astype(np.int32)
        runs_per_batch = _BATCH_SIZE // _TOKENS_PER_RUN
        for batch in (
            slice(start, start + runs_per_batch)
            for start in range(0, num_runs, runs_per_batch)
        ):
            rows, grads = self.gradient(
                examples[batch], neg_classes[batch], neg_leaves[batch]
            )
            self._squares[rows] = sum_squares = self._squares[rows] + np.einsum(
                "rd,rd->r", grads, grads
            )
            grads = np.einsum("rd,r->rd", grads, _LEARNING_RATE / np.sqrt(sum_squares))
            grads += self.parameters.take(rows, axis=0)
            self.parameters.view(_ROW_DTYPE).put(rows, grads.view(_ROW_DTYPE))

    def gradient(
        self, runs: np.ndarray, neg_classes: np.ndarray, neg_leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parameter rows used by runs of examples, and the gradient of the NCE objective for each row.

        ``neg_classes`` are sampled from the class priors for each run, and ``neg_leaves`` uniformly from each
        example's own group. A leaf that is alone in its group has no negatives and is skipped.
        """
        examples = runs.reshape(-1, runs.shape[-1])
        neg_leaves = neg_leaves.reshape(-1, neg_leaves.shape[-1])
        contexts, predicted = self._predict(examples)

        pos_rows = examples[:, CLASS] + self._first_class
        neg_rows = neg_classes + self._first_class
        pos_vectors = self.parameters.take(pos_rows, axis=0)
        neg_vectors = self.parameters.take(neg_rows, axis=0)
        predicted_by_run = predicted.reshape(len(runs), -1, DIMENSIONS)
        nce_correction = np.float32(np.log(neg_classes.shape[1]))
        pos_errors = sigmoid(
            nce_correction - np.einsum("td,td->t", predicted, pos_vectors)
        )[:, None]
        neg_errors = -sigmoid(predicted_by_run @ neg_vectors.mT - nce_correction)
        predicted_grad = pos_errors * pos_vectors + (neg_errors @ neg_vectors).reshape(
            -1, DIMENSIONS
        )

        multi_leaf_idx = self._rivalled(examples)
        candidates = np.column_stack(
            [examples[multi_leaf_idx, LEAF], neg_leaves[multi_leaf_idx]]
        )
        leaf_queries = predicted[multi_leaf_idx]
        leaf_vectors = self.parameters.take(candidates + self._first_leaf, axis=0)
        nce_correction = (
            self.leaf_priors.take(candidates)
            * self._group_sizes[candidates[:, :1] // LEAVES_PER_GROUP]
        )
        leaf_errors = -sigmoid(
            np.einsum("td,tkd->tk", leaf_queries, leaf_vectors)
            + np.log(nce_correction / neg_leaves.shape[1])
        )
        leaf_errors[:, 0] += 1
        predicted_grad[multi_leaf_idx] += np.einsum(
            "tk,tkd->td", leaf_errors, leaf_vectors
        )

        return self._summed(
            (
                examples[:, :CLASS],
                (predicted_grad @ self._mixer.T)
                .reshape(-1, DIMENSIONS)
                .repeat(2, axis=0),
            ),
            (pos_rows, pos_errors * predicted),
            (neg_rows, neg_errors.mT @ predicted_by_run),
            (
                candidates + self._first_leaf,
                np.einsum("tk,td->tkd", leaf_errors, leaf_queries),
            ),
            (
                np.arange(
                    len(self.parameters) - len(self._mixer), len(self.parameters)
                ),
                contexts.T @ predicted_grad,
            ),
        )

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the natural log of P(class | context) * P(leaf | group, context) for each example."""
        class_embeddings = self.parameters[self._first_class : self._first_leaf]
        leaf_embeddings = self.parameters[self._first_leaf : -len(self._mixer)].reshape(
            -1, LEAVES_PER_GROUP, DIMENSIONS
        )
        log_probs = np.zeros(len(examples))
        for start in range(0, len(examples), _TOKENS_PER_MATMUL):
            batch = examples[start : start + _TOKENS_PER_MATMUL]
            _, predicted = self._predict(batch)
            target_logits, exp_logits = _compute_softmax_terms(
                predicted @ class_embeddings.T, batch[:, CLASS]
            )
            log_probs[start : start + len(batch)] = target_logits - np.log(
                exp_logits @ self.class_priors
            )

            multi_leaf_idx = self._rivalled(batch)
            groups, slots = np.divmod(batch[multi_leaf_idx, LEAF], LEAVES_PER_GROUP)
            leaf_vectors = leaf_embeddings.take(groups, axis=0)
            priors = self.leaf_priors.take(groups, axis=0)
            target_logits, exp_logits = _compute_softmax_terms(
                (leaf_vectors @ predicted[multi_leaf_idx, :, None])[..., 0], slots
            )
            log_probs[start + multi_leaf_idx] += target_logits - np.log(
                np.einsum("tk,tk->t", exp_logits, priors)
            )
        return log_probs + np.log(
            self.class_priors.take(examples[:, CLASS])
            * self.leaf_priors.take(examples[:, LEAF])
        )

    def _rivalled(self, examples: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            self._group_sizes.take(examples[:, LEAF] // LEAVES_PER_GROUP) > 1
        )

    def _summed(
        self, *terms: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum (rows, vectors) pairs by row index without sorting. Return the distinct rows and their sums."""
        rows, values = (
            np.concatenate([array.ravel() for array in arrays])
            for arrays in zip(*terms)
        )
        self._last_use[rows] = np.arange(len(rows))
        target_idx = self._last_use.take(rows)
        vectors = values.reshape(-1, DIMENSIONS)
        is_last = target_idx == np.arange(len(rows))
        last_idx = np.flatnonzero(is_last)
        duplicate_idx = np.flatnonzero(~is_last)
        scatter_idx = (
            np.arange(len(values))
            .reshape(vectors.shape)
            .take(target_idx.take(duplicate_idx), axis=0)
        )
        np.add.at(
            values, scatter_idx.ravel(), vectors.take(duplicate_idx, axis=0).ravel()
        )
        return rows.take(last_idx), vectors.take(last_idx, axis=0)

    def _predict(self, examples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        suffix_vectors, word_vectors = (
            self.parameters.take(examples[:, start:CLASS:2], axis=0) for start in (0, 1)
        )
        contexts = (suffix_vectors + word_vectors).reshape(-1, 2 * DIMENSIONS)
        return contexts, contexts @ self._mixer

    @property
    def _mixer(self) -> np.ndarray:
        return self.parameters[-2 * DIMENSIONS :]

    @cached_property
    def _first_leaf(self) -> int:
        return len(self.parameters) - len(self._mixer) - self.leaf_priors.size

    @cached_property
    def _first_class(self) -> int:
        return self._first_leaf - len(self.class_priors)

    @cached_property
    def _group_sizes(self) -> np.ndarray:
        return np.count_nonzero(self.leaf_priors, axis=1).astype(np.float32)

    @cached_property
    def _last_use(self) -> np.ndarray:
        return np.zeros(len(self.parameters), np.intp)

    @cached_property
    def _squares(self) -> np.ndarray:
        return np.ones(len(self.parameters), np.float32)


def _compute_softmax_terms(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's target logit and exponentiated logits, max-shifted if needed to stay in float32 range."""
    if max(logits.max(initial=0), -logits.min(initial=0)) > _MAX_SAFE_LOGIT:
        logits -= logits.max(axis=1, keepdims=True)
    return logits[np.arange(len(targets)), targets], np.exp(logits, out=logits)
