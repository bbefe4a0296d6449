"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """Binary CRF with emission score ``features @ weights`` for label 1 and transition score ``transitions[a, b]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the highest-scoring labels for one sequence using Viterbi decoding. Ties resolve to label 1."""
        if not len(features):
            return []
        (t_00, t_01), (t_10, t_11) = self.transitions.tolist()
        best_0, best_1, *emissions = [0.0, *(features @ self.weights).tolist()]
        backpointers = []
        for emission in emissions:
            backpointers.append(
                (best_1 + t_10 >= best_0 + t_00, best_1 + t_11 >= best_0 + t_01)
            )
            best_0, best_1 = (
                max(best_0 + t_00, best_1 + t_10),
                max(best_0 + t_01, best_1 + t_11) + emission,
            )
        labels = [best_1 >= best_0]
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        return labels[::-1]

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the label 1 marginals and expected transition counts for ``features[step, sequence]``."""
        scores = features @ self.weights
        emissions = np.exp(np.stack([-scores, scores], axis=-1) / 2)
        exp_transitions = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for step in range(1, len(features)):
            forward[step] = _normalize_pairs(
                forward[step - 1] @ exp_transitions * emissions[step]
            )
            backward[-step - 1] = _normalize_pairs(
                (backward[-step] * emissions[-step]) @ exp_transitions.T
            )
        left_msgs = forward[:-1].reshape(-1, 2)
        right_msgs = (emissions * backward)[1:].reshape(-1, 2)
        normalizers = (left_msgs @ exp_transitions * right_msgs).sum(
            axis=1, keepdims=True
        )
        return (
            _normalize_pairs(forward * backward)[..., 1],
            (left_msgs / normalizers).T @ right_msgs * exp_transitions,
        )

    def refined(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        reg_param: float = 1.0,
        n_steps: int = 200,
        lr: float = 1.0,
    ) -> "ChainCrf":
        """Fit a MAP estimate to ``labels[step, sequence]`` with AdaGrad, using a Gaussian prior centred on this model.

        ``reg_param`` is the prior's precision. With no examples, or for unobserved features, the prior values are kept.
        """
        observed_counts = np.bincount(
            (2 * labels[:-1] + labels[1:]).ravel(), minlength=4
        )
        prior = np.append(self.weights, self.transitions)
        params = prior.copy()
        grad_sq_sum = np.full(len(prior), 1e-9)
        model = self
        for _ in range(n_steps):
            marginals, expected_counts = model.expectations(features)
            grad = np.append(
                np.tensordot(labels - marginals, features, 2),
                observed_counts - expected_counts.ravel(),
            )
            grad -= reg_param * (params - prior)
            grad_sq_sum += grad**2
            params = params + lr * grad / np.sqrt(grad_sq_sum)
            model = ChainCrf(params[:-4], params[-4:].reshape(2, 2))
        return model


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])
