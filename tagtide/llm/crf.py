"""A linear-chain conditional random field for BIO (begin, inside, outside) tagging (Lafferty et al., 2001).

Sequences are concatenated and delimited by ``offsets``, and each is implicitly padded with an outside token at both
ends. ``features`` has one row per template and one column per token, and holds row indices into the weight matrix.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tagtide.llm.arrays import sizes_to_offsets

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_CHAIN_TOKENS = 24
_CHAINS_PER_STEP = 256
_LEARNING_RATE = 0.5
_DAMPING = 1.0
_ROUNDING = 1e-3


@dataclass(frozen=True)
class Crf:
    """A CRF with an emission weight per feature and tag, and a transition weight per pair of tags."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, tags: np.ndarray, n_features: int, epochs: int = 4
    ) -> Self:
        """Maximize the conditional likelihood of ``tags`` with AdaGrad, on short chains of consecutive tokens."""
        model = cls(
            np.zeros((n_features, len(TAGS)), np.float32),
            np.zeros((len(TAGS), len(TAGS))),
        )
        parameters = (model.weights, model.transitions)
        accumulators = [np.full(parameter.shape, _DAMPING) for parameter in parameters]
        chains = np.arange(len(tags) - len(tags) % _CHAIN_TOKENS).reshape(
            -1, _CHAIN_TOKENS
        )
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            for batch in np.array_split(
                rng.permutation(chains), len(chains) // _CHAINS_PER_STEP + 1
            ):
                gradients = model.gradients(features[:, batch.T], tags[batch.T])
                for parameter, accumulator, gradient in zip(
                    parameters, accumulators, gradients, strict=True
                ):
                    accumulator += gradient**2
                    parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag for each token."""
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return scores

    def gradients(
        self, features: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute observed minus expected counts using forward-backward. ``tags`` has one column per chain."""
        scores = self.emissions(features).astype(float)
        scores[0] += self.transitions[OUTSIDE]
        scores[-1] += self.transitions[:, OUTSIDE]
        potentials = np.exp(scores - scores.max(axis=2, keepdims=True))
        transition_potentials = np.exp(self.transitions)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for step in range(1, len(tags)):
            forward[step] *= _normalize(forward[step - 1]) @ transition_potentials
            backward[-step - 1] = (
                _normalize(potentials[-step] * backward[-step])
                @ transition_potentials.T
            )

        observed = np.eye(len(TAGS))[tags]
        errors = observed - _normalize(forward * backward)
        pair_marginals = (
            forward[:-1, :, :, None]
            * transition_potentials
            * (potentials * backward)[1:, :, None, :]
        )
        pair_marginals /= pair_marginals.sum(axis=(2, 3), keepdims=True)
        transition_gradients = np.einsum(
            "pci,pcj->ij", observed[:-1], observed[1:]
        ) - pair_marginals.sum(axis=(0, 1))
        transition_gradients[OUTSIDE] += errors[0].sum(axis=0)
        transition_gradients[:, OUTSIDE] += errors[-1].sum(axis=0)

        weight_gradients = [
            np.bincount(
                features.ravel(),
                np.tile(errors[..., tag].ravel(), len(features)),
                len(self.weights),
            )
            for tag in TAGS
        ]
        return np.column_stack(weight_gradients), transition_gradients

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for each sequence.

        Tokens that are provably ``OUTSIDE`` split the chain, so Viterbi runs only on the spans between them.
        """
        scores = self.emissions(features)
        candidates = np.flatnonzero(self._may_be_tagged(scores))
        is_span_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(
            candidates, offsets
        )
        lengths = np.diff(np.flatnonzero(is_span_start), append=len(candidates))
        tags = np.full(len(scores), OUTSIDE, np.int8)
        tags[candidates] = self._viterbi(scores[candidates], lengths)
        return tags

    def _may_be_tagged(self, scores: np.ndarray) -> np.ndarray:
        """Flag tokens in any span that could score at least as high when tagged as when left all ``OUTSIDE``."""
        baseline = self.transitions[OUTSIDE, OUTSIDE]
        entry_gains = self.transitions.max(axis=0) - baseline
        exit_gain = self.transitions[BEGIN:, OUTSIDE].max() - baseline
        tagged_scores = np.maximum(
            scores[:, BEGIN] + entry_gains[BEGIN],
            scores[:, INSIDE] + entry_gains[INSIDE],
        )
        cumulative_gains = np.append(0, np.cumsum(tagged_scores - scores[:, OUTSIDE]))
        max_span_gains = (
            np.maximum.accumulate(cumulative_gains[::-1])[-2::-1]
            - np.minimum.accumulate(cumulative_gains)[:-1]
        )
        return max_span_gains + exit_gain > -_ROUNDING

    def _viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Find the best paths for concatenated sequences, advancing all of them one token at a time."""
        longest_first = np.argsort(-lengths)
        starts = sizes_to_offsets(lengths)[longest_first]
        lengths = lengths[longest_first]
        n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        best_scores = scores.astype(float)
        backpointers = np.zeros(scores.shape, np.int8)
        best_scores[starts] += self.transitions[OUTSIDE]
        for step in range(1, len(n_active)):
            positions = starts[: n_active[step]] + step
            path_scores = best_scores[positions - 1, :, None] + self.transitions
            backpointers[positions] = path_scores.argmax(axis=1)
            best_scores[positions] += path_scores.max(axis=1)

        tags = np.zeros(len(scores), np.int8)
        last_positions = starts + lengths - 1
        tags[last_positions] = (
            best_scores[last_positions] + self.transitions[:, OUTSIDE]
        ).argmax(axis=1)
        for step in range(len(n_active) - 1, 0, -1):
            positions = starts[: n_active[step]] + step
            tags[positions - 1] = backpointers[positions, tags[positions]]
        return tags


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
