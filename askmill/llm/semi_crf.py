"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into segments. A segment is either a single non-entity token, with label 0
and score 0, or a candidate span with a label of 1 or higher, scored by span-level features. Each pair of
adjacent labels also has a transition score.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askmill.llm.batches import offsets_to_parent_indices
from askmill.llm.optimize import minimize

OUTSIDE_LABEL = 0
REGULARIZATION = 0.2

# One training sequence. All candidates must have the same number of features; non-entities have label 0.
EXAMPLE_SCHEMA = "n_tokens int, candidates array<struct<start: int, end: int, label: int, features: array<string>>>"

# A span's start token index and features.
Candidate = tuple[int, Sequence[str]]


@dataclass(frozen=True)
class SemiCrf:
    """A fitted semi-CRF. ``weights`` is a feature by entity label matrix, with a final zero row for unknown features."""

    feature_rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(
        self, n_tokens: int, candidates_by_end: Iterable[Sequence[Candidate]]
    ) -> list[tuple[int, int, int]]:
        """Run Viterbi decoding on the candidates ending at each token and return (start, end, label) per entity."""
        shape = (n_tokens + 1, len(self.transitions))
        prefix_scores = np.empty(shape)
        previous_label = np.empty(shape, np.int16)
        starts = np.empty(shape, np.int32)
        best_scores = np.where(np.arange(shape[1]) == OUTSIDE_LABEL, 0.0, -np.inf)
        for token_idx, candidates in enumerate(candidates_by_end):
            path_scores = best_scores[:, None] + self.transitions
            (
                prefix_scores[token_idx],
                previous_label[token_idx],
                starts[token_idx + 1],
            ) = (path_scores.max(axis=0), path_scores.argmax(axis=0), token_idx)
            best_scores[OUTSIDE_LABEL], best_scores[1:] = (
                prefix_scores[token_idx, OUTSIDE_LABEL],
                -np.inf,
            )
            if candidates:
                start_indices = np.array([start_idx for start_idx, _ in candidates])
                feature_indices = [
                    [self.feature_rows.get(feature, -1) for feature in features]
                    for _, features in candidates
                ]
                total_scores = prefix_scores[start_indices, 1:] + self.weights[
                    feature_indices
                ].sum(axis=1)
                best_scores[1:], starts[token_idx + 1, 1:] = (
                    total_scores.max(axis=0),
                    start_indices[total_scores.argmax(axis=0)],
                )

        entities = []
        end = n_tokens
        label = int(best_scores.argmax())
        while end:
            start = int(starts[end, label])
            if label != OUTSIDE_LABEL:
                entities.append((start, end, label))
            end = start
            label = int(previous_label[start, label])
        return entities[::-1]


def _log_matmul(log_rows: np.ndarray, log_matrix: np.ndarray) -> np.ndarray:
    shift = log_rows.max(axis=1, keepdims=True)
    return np.log(np.exp(log_rows - shift) @ np.exp(log_matrix)) + shift


class Lattice:
    """Segmentation lattice for a batch of examples. Nodes are token boundaries, indexed across the whole batch."""

    def __init__(self, examples: pa.Table, n_labels: int):
        candidate_lists = examples["candidates"].combine_chunks()
        candidates = candidate_lists.flatten()
        offsets = np.append(0, (examples["n_tokens"].to_numpy() + 1).cumsum())
        self._example_of = offsets_to_parent_indices(offsets)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        base_offsets = offsets[pc.list_parent_indices(candidate_lists).to_numpy()]
        self._starts, self._ends = (
            base_offsets + candidates.field(name).to_numpy()
            for name in ("start", "end")
        )
        features = candidates.field("features").flatten().dictionary_encode()
        self.feature_names = features.dictionary.to_pylist()
        self._features = (
            features.indices.to_numpy().reshape(len(candidates), -1).astype(np.intp)
        )

        positions = np.arange(offsets[-1]) - self._firsts[self._example_of]
        has_transition = np.ones(len(positions), bool)
        has_transition[self._lasts] = False
        step_indices = (
            np.where(has_transition, positions, -1),
            positions[self._starts],
            positions[self._ends] - 1,
        )
        # For each token position: the nodes just before it, the candidates starting at it and those ending at it.
        self._steps = [
            [np.flatnonzero(indices == step) for indices in step_indices]
            for step in range(positions.max())
        ]

        labels = candidates.field("label").to_numpy()
        self._true_labels = np.eye(n_labels)[labels, 1:]
        prev_labels, next_labels = np.zeros((2, len(positions)), int)
        for entity_idx in np.flatnonzero(labels):
            next_labels[self._starts[entity_idx]] = prev_labels[
                self._ends[entity_idx]
            ] = labels[entity_idx]
            has_transition[self._starts[entity_idx] + 1 : self._ends[entity_idx]] = (
                False
            )
        self._true_moves = np.zeros((n_labels, n_labels))
        np.add.at(
            self._true_moves,
            (prev_labels[has_transition], next_labels[has_transition]),
            1,
        )

    def loss(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood and its weight and transition gradients using forward-backward."""
        scores = sum(weights.take(column, axis=0) for column in self._features.T)
        # Forward (alpha) and backward (beta) log sums per node, by previous label or, for *_next, by next label.
        alpha, alpha_next, beta, beta_next = np.full(
            (4, len(self._example_of), len(transitions)), -np.inf
        )
        alpha[self._firsts, OUTSIDE_LABEL], beta[self._lasts] = 0, 0
        for nodes, starting_spans, _ in self._steps:
            alpha_next[nodes] = _log_matmul(alpha[nodes], transitions)
            alpha[nodes + 1, OUTSIDE_LABEL] = alpha_next[nodes, OUTSIDE_LABEL]
            starts = self._starts[starting_spans]
            ends = self._ends[starting_spans]
            alpha[ends, 1:] = np.logaddexp(
                alpha[ends, 1:], alpha_next[starts, 1:] + scores[starting_spans]
            )
        for nodes, _, ending_spans in reversed(self._steps):
            beta_next[nodes, OUTSIDE_LABEL] = beta[nodes + 1, OUTSIDE_LABEL]
            starts = self._starts[ending_spans]
            ends = self._ends[ending_spans]
            beta_next[starts, 1:] = np.logaddexp(
                beta_next[starts, 1:], scores[ending_spans] + beta[ends, 1:]
            )
            beta[nodes] = _log_matmul(beta_next[nodes], transitions.T)

        log_norms = beta[self._firsts, OUTSIDE_LABEL]
        node_log_norms = log_norms[self._example_of, None]
        residuals = np.exp(
            (alpha_next - node_log_norms)[self._starts, 1:]
            + scores
            + beta[self._ends, 1:]
        )
        residuals -= self._true_labels
        expected_transitions = np.exp(
            (alpha - node_log_norms)[:, :, None] + transitions + beta_next[:, None, :]
        ).sum(axis=0)
        feature_indices = self._features.ravel()
        features_per_span = self._features.shape[1]
        weight_grad = np.column_stack(
            [
                np.bincount(
                    feature_indices, residual.repeat(features_per_span), len(weights)
                )
                for residual in residuals.T
            ]
        )
        loss = (
            log_norms.sum()
            - (scores * self._true_labels).sum()
            - (transitions * self._true_moves).sum()
        )
        return loss, weight_grad, expected_transitions - self._true_moves


def fit_semi_crf(examples: pa.Table, n_entity_labels: int) -> SemiCrf:
    """Fit ``EXAMPLE_SCHEMA`` rows by regularised maximum likelihood. With no examples, the model predicts no entities."""
    n_labels = n_entity_labels + 1
    if not len(pc.list_flatten(examples["candidates"])):
        return SemiCrf(
            {}, np.zeros((1, n_entity_labels)), np.zeros((n_labels, n_labels))
        )
    lattice = Lattice(examples, n_labels)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[n_labels**2 :].reshape(-1, n_entity_labels), params[
            : n_labels**2
        ].reshape(n_labels, n_labels)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, weight_grad, transition_grad = lattice.loss(*unpack_params(params))
        return (
            loss + REGULARIZATION * (params @ params) / 2,
            np.append(transition_grad, weight_grad) + REGULARIZATION * params,
        )

    initial_params = np.zeros(
        n_labels**2 + len(lattice.feature_names) * n_entity_labels
    )
    weights, transitions = unpack_params(
        minimize(loss_and_gradient, initial_params, tolerance=1e-4)
    )
    feature_rows = {feature: row for row, feature in enumerate(lattice.feature_names)}
    return SemiCrf(
        feature_rows, np.vstack([weights, np.zeros(n_entity_labels)]), transitions
    )
