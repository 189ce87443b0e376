"""A skip-chain conditional random field (CRF) that uses loopy belief propagation for inference and training.

Chain edges have a learned penalty for each label transition. Skip edges have a learned reward for label agreement,
so a name identified in one sentence is recognised at its other mentions. Mentions of a word also share their feature
potentials: a feature that fires on several mentions counts only once, so repetition alone neither creates an entity
nor outweighs a single high-confidence mention. During inference, such a mention is also clamped to its label, because
the many features that make a lowercase word look like a non-entity would otherwise still accumulate against it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from spoolwatch.llm.learning import Adam, softmax
from spoolwatch.llm.token_graph import CHAIN_EDGES, SKIP_EDGES, GraphBuilder, TokenGraph

Span = tuple[str, int, int]

# Any two mentions of a word are within two edges, so a few iterations propagate evidence across a whole document.
# Damping retains a fraction of each message's previous value to prevent oscillation on cycles.
_SWEEPS, _DAMPING = 10, 0.3

# A mention above this standalone probability is clamped to log odds that messages from a few edges cannot override.
_TELLING, _CERTAIN = 0.95, 60

# Tolerance per mention of a word: rounding errors could flip the sign of log odds this close to zero.
_ROUNDING = 1e-5

# Number of edges per message-update block, which keeps intermediate arrays small.
_BLOCK_EDGES = 4096

_STEPS, _STEP_SIZE, _WEIGHT_DECAY = 80, 0.3, 0.02

# A feature gets weights if it fires on entities in at least this many texts; rarer features would overfit.
_MIN_DOC_FREQUENCY = 3


@dataclass(frozen=True)
class SkipChainModel:
    """CRF tagger. Label 0 is "no entity", the rest are ``kinds``. Unknown features use the last ``weights`` column."""

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    agreement: np.ndarray

    def tag(self, graph: TokenGraph, text_count: int) -> list[list[Span]]:
        """Predict the entity spans of each text, merging adjacent tokens of the same kind into one span."""
        graph = graph.of_words(self._undecided_words(graph))
        beliefs, _ = self._sweep(graph, self._anchored_evidence(graph))
        labels = beliefs.argmax(axis=0)
        continues_span = graph.adjoins & (labels == np.roll(labels, 1))
        spans: list[list[Span]] = [[] for _ in range(text_count)]
        for node in np.flatnonzero(labels):
            text_spans = spans[graph.texts[node]]
            start = (
                text_spans.pop()[1] if continues_span[node] else int(graph.starts[node])
            )
            text_spans.append(
                (self.kinds[labels[node] - 1], start, int(graph.ends[node]))
            )
        return spans

    def shared_features(self, graph: TokenGraph) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's weight column and a scale that splits the weight across its word's mentions."""
        columns = self._columns(graph)
        unknown_column = len(self.features)
        scales = np.empty(columns.shape, np.float32)
        for slot_columns, slot_scales in zip(columns, scales):
            known_indices = np.flatnonzero(slot_columns < unknown_column)
            word_feature_keys = (
                graph.words[known_indices] * unknown_column
                + slot_columns[known_indices]
            )
            _, inverse, counts = np.unique(
                word_feature_keys, return_inverse=True, return_counts=True
            )
            slot_scales[known_indices] = 1 / counts[inverse]
        is_unknown = columns == unknown_column
        counts = np.bincount(graph.words, is_unknown.sum(axis=0))[graph.words]
        np.copyto(scales, 1 / np.maximum(counts, 1), where=is_unknown)
        return columns, scales

    def potentials(self) -> np.ndarray:
        """Return the matrix of pairwise label potentials for each edge type."""
        skip_scores = self.agreement[:, None, None] * np.eye(
            len(self.weights), dtype=np.float32
        )
        return np.exp(np.concatenate([self.transitions, skip_scores]))

    def propagate(
        self, graph: TokenGraph, columns: np.ndarray, scales: np.ndarray
    ) -> tuple[np.ndarray, list]:
        """Run sum-product belief propagation with synchronous message updates.

        Returns the beliefs (one column per token) and, for each edge type, the cavity beliefs: those of both
        endpoints with that edge excluded.
        """
        return self._sweep(graph, self._evidence(columns, scales))

    def _columns(self, graph: TokenGraph) -> np.ndarray:
        columns = np.full(graph.features.shape, len(self.features), np.int32)
        padded_features = np.append(self.features, np.uint64(0))
        # Most features are unknown, and prefiltering on the low 16 bits rejects them faster than a binary search.
        known_low_bits = np.zeros(2**16, bool)
        known_low_bits[self.features.astype(np.uint16)] = True
        for hashes, slot_columns in zip(graph.features, columns):
            candidates = np.flatnonzero(known_low_bits[hashes.astype(np.uint16)])
            positions = self.features.searchsorted(hashes[candidates])
            is_match = padded_features[positions] == hashes[candidates]
            slot_columns[candidates[is_match]] = positions[is_match]
        return columns

    def _evidence(self, columns: np.ndarray, scales: np.ndarray) -> np.ndarray:
        return sum(
            self.weights.take(indices, axis=1) * scale
            for indices, scale in zip(columns, scales)
        )

    def _evidence_alone(self, columns: np.ndarray) -> np.ndarray:
        """Compute each mention's unary scores as if it were the only mention of its word."""
        is_known = columns < len(self.features)
        return self._evidence(columns, is_known) + self.weights[:, -1:] * ~is_known.all(
            axis=0
        )

    def _undecided_words(self, graph: TokenGraph) -> np.ndarray:
        """Return a mask of the words for which propagation could label any mention as an entity.

        A word can be pruned if each mention independently scores as "no entity" and has edges only to the word's other
        mentions, because the agreement reward can then only reinforce that label. This applies to most words.
        """
        mention_counts = np.bincount(graph.words)
        standalone_scores = self._evidence_alone(self._columns(graph))
        max_log_odds = (
            standalone_scores[1:].max(axis=0, initial=-np.inf) - standalone_scores[0]
        )
        is_candidate = np.full(len(mention_counts), (self.agreement < 0).any())
        is_candidate[
            graph.words[max_log_odds > -_ROUNDING * mention_counts[graph.words]]
        ] = True
        for endpoints in graph.links:
            is_candidate[graph.words[np.concatenate(endpoints)]] = True
        return is_candidate

    def _anchored_evidence(self, graph: TokenGraph) -> np.ndarray:
        """Compute log odds relative to "no entity", clamping mentions with high standalone confidence.

        A word's total log odds are capped at those of its best mention. Cycles in the graph overcount its first
        mention, so no mention's score may contradict the word-level score.
        """
        columns, scales = self.shared_features(graph)
        unary = self._evidence(columns, scales)
        standalone = self._evidence_alone(columns)
        unary = unary - unary[0]
        mention_counts = np.bincount(graph.words)
        for scores, log_odds, is_confident in zip(
            unary[1:],
            standalone[1:] - standalone[0],
            softmax(standalone, axis=0)[1:] > _TELLING,
        ):
            max_log_odds = np.full(len(mention_counts), -np.inf, np.float32)
            np.maximum.at(max_log_odds, graph.words, log_odds)
            mean_log_odds = (
                np.minimum(np.bincount(graph.words, scores), max_log_odds)
                / mention_counts
            )
            is_supported = mean_log_odds > 0
            is_supported[graph.words[is_confident]] = True
            scores[:] = np.where(
                is_supported[graph.words],
                np.maximum(scores, 0),
                mean_log_odds[graph.words],
            )
            scores[is_confident] = _CERTAIN
        return unary

    def _sweep(self, graph: TokenGraph, unary: np.ndarray) -> tuple[np.ndarray, list]:
        messages = [
            np.zeros((2, len(unary), len(left)), np.float32) for left, _ in graph.edges
        ]
        cavities = [np.empty_like(message_pair) for message_pair in messages]
        blocks = [
            (
                factor,
                [nodes[block] for nodes in endpoints],
                message_pair[..., block],
                cavity[..., block],
            )
            for factor, endpoints, message_pair, cavity in zip(
                self.potentials(), graph.edges, messages, cavities
            )
            for block in (
                slice(start, start + _BLOCK_EDGES)
                for start in range(0, len(endpoints[0]), _BLOCK_EDGES)
            )
        ]
        logits = unary
        for _ in range(_SWEEPS):
            next_logits = unary.copy()
            for factor, endpoints, message_pair, cavity in blocks:
                cavity[:] = softmax(
                    np.array([logits.take(nodes, axis=1) for nodes in endpoints])
                    - message_pair,
                    axis=1,
                )
                message_pair += (1 - _DAMPING) * (
                    np.log([factor @ cavity[1], factor.T @ cavity[0]]) - message_pair
                )
                for nodes, incoming in zip(endpoints, message_pair):
                    for label_logits, label_messages in zip(
                        next_logits[1:], incoming[1:] - incoming[0]
                    ):
                        np.add.at(label_logits, nodes, label_messages)
            logits = next_logits
        return softmax(logits, axis=0), cavities


def fit_skip_chain(examples: Sequence[tuple[str, Sequence[Span]]]) -> SkipChainModel:
    """Fit the CRF to annotated texts by maximum conditional likelihood, approximating marginals with loopy beliefs."""
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
    graph = GraphBuilder().build([text for text, _ in examples])
    labels = _label_tokens(graph, examples, kinds)
    targets = np.eye(len(kinds) + 1, dtype=np.float32)[:, labels]
    entity_features = _select_frequent_features(
        graph.features[:, labels > 0], graph.texts[labels > 0]
    )
    # Always include shapes and frequent words, so those never seen on an entity can provide negative evidence.
    features = np.union1d(
        np.union1d(
            entity_features, _select_frequent_features(graph.features[2], graph.texts)
        ),
        graph.features[:2],
    )

    num_labels = len(targets)
    weights = np.zeros((num_labels, len(features) + 1), np.float32)
    transitions = np.zeros((len(CHAIN_EDGES), num_labels, num_labels), np.float32)
    agreement = np.ones(len(SKIP_EDGES), np.float32)
    model = SkipChainModel(kinds, features, weights, transitions, agreement)
    optimizer = Adam(
        [(param, _STEP_SIZE) for param in (weights, transitions, agreement)]
    )
    columns, scales = model.shared_features(graph)
    observed_counts = np.array(
        [targets[:, left] @ targets[:, right].T for left, right in graph.edges]
    )
    for _ in range(_STEPS):
        beliefs, cavities = model.propagate(graph, columns, scales)
        expected_counts = [
            factor * (left / (left * (factor @ right)).sum(axis=0) @ right.T)
            for factor, (left, right) in zip(model.potentials(), cavities)
        ]
        chain_grads, skip_grads = np.split(
            expected_counts - observed_counts, [len(CHAIN_EDGES)]
        )
        weight_grads = [
            np.bincount(columns.ravel(), (scales * row).ravel(), weights.shape[1])
            for row in beliefs - targets
        ]
        gradients = (
            np.array(weight_grads),
            chain_grads,
            np.trace(skip_grads, axis1=1, axis2=2),
        )
        optimizer.step(
            [
                grad + _WEIGHT_DECAY * param
                for grad, param in zip(gradients, (weights, transitions, agreement))
            ]
        )
        # Allow only transition penalties: rewards would accumulate over a long run of tokens into a false entity.
        transitions[:] = np.minimum(transitions, 0) * (1 - np.eye(num_labels))
    return model


def _select_frequent_features(
    features: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the features that occur in at least ``_MIN_DOC_FREQUENCY`` texts."""
    feature_text_pairs = np.stack(
        np.broadcast_arrays(features, text_indices.astype(np.uint64))
    ).reshape(2, -1)
    unique_features, doc_frequencies = np.unique(
        np.unique(feature_text_pairs, axis=1)[0], return_counts=True
    )
    return unique_features[doc_frequencies >= _MIN_DOC_FREQUENCY]


def _label_tokens(
    graph: TokenGraph,
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: tuple[str, ...],
) -> np.ndarray:
    """Assign each token the label of the span that overlaps it, or 0 if there is none."""
    labels = np.zeros(len(graph.texts), int)
    offsets = graph.texts.searchsorted(np.arange(len(examples) + 1))
    for (_, spans), token_start, token_end in zip(examples, offsets, offsets[1:]):
        for kind, start, end in spans:
            low = graph.ends[token_start:token_end].searchsorted(start, "right")
            high = graph.starts[token_start:token_end].searchsorted(end)
            if start < end:
                labels[token_start + low : token_start + high] = kinds.index(kind) + 1
    return labels
