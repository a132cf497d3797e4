"""An n-gram model as a weighted automaton with failure arcs (Allauzen et al., ACL 2003).

Each state represents a history seen in training, and the root is the empty history. A state has an
outgoing arc for each word observed after its history. Any other word follows the failure arc to the
next shorter history and incurs the backoff weight. Weights are log10 probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallystar.llm.ragged import concat_ranges
from tallystar.llm.texts import extend_hashes, mix_hash

END = ROOT = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Add-one smoothing for unigrams and Dirichlet prior smoothing for higher orders.

    P(w | h) = (c(h w) + a P(w | shorter h)) / (c(h) + a), where a = strength * c(h) ** growth.
    The prior mass `a` grows with a history's count roughly as its number of distinct
    continuations does.
    """

    strength: float = 16.0
    growth: float = 0.75

    def prior_mass(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * history_counts**self.growth


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of a token stream.

    `keys` holds their sorted hashes. `ending_at` holds the index of the n-gram that ends at each
    stream position, or -1 if there is none.
    """

    keys: np.ndarray
    ending_at: np.ndarray


@dataclass(frozen=True)
class TokenStream:
    """Concatenated texts, encoded as indices into a vocabulary of word hashes.

    The stream starts with END and each text is followed by END, so END also marks a text's start.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    n_tokens: np.ndarray

    def grams(self, order: int) -> NGrams:
        history_lengths = np.append(0, concat_ranges(1, self.n_tokens))
        ends = np.flatnonzero(history_lengths >= order - 1)
        hashes = self.vocabulary[self.codes]
        keys = hashes[ends - order + 1]
        for lag in reversed(range(order - 1)):
            keys = extend_hashes(keys, hashes[ends - lag])
        ending_at = np.full(len(hashes), -1, np.int32)
        keys, ending_at[ends] = np.unique(mix_hash(keys), return_inverse=True)
        return NGrams(keys, ending_at)


class BackoffAutomaton:
    """A backoff model restricted to the arcs of the n-grams that occur in one token stream."""

    def __init__(
        self,
        stream: TokenStream,
        counts: list[np.ndarray],
        root_mass: int,
        smoothing: Smoothing,
    ):
        """`counts` holds one array per order: the training counts of the stream's n-grams."""
        self._order = len(counts)
        unigrams = stream.grams(1)
        code_to_word = np.zeros(len(stream.vocabulary), np.int64)
        code_to_word[stream.codes] = unigrams.ending_at
        self.word_counts = counts[0][code_to_word]
        self._failures = np.array([ROOT])
        self._backoffs = np.zeros(1)

        probabilities = (counts[0] + 1) / root_mass
        states = self._add_states(
            1, counts[0], np.full(len(unigrams.keys), ROOT), smoothing
        )
        start_state = states[code_to_word[END]]
        lower_order = unigrams
        arcs = [
            (
                np.arange(len(code_to_word)),
                states[code_to_word],
                probabilities[code_to_word],
            )
        ]
        for order in range(2, self._order + 1):
            ngrams = stream.grams(order)
            ngram_counts = counts[order - 1]
            ends = np.zeros(len(ngrams.keys) + 1, np.int64)
            ends[ngrams.ending_at] = np.arange(len(stream.codes))
            seen = np.flatnonzero(ngram_counts)
            ends = ends[seen]
            history = lower_order.ending_at[ends - 1]
            suffix = lower_order.ending_at[ends]
            totals = counts[order - 2][history]
            labels = stream.codes[ends]
            prior = smoothing.prior_mass(totals)
            smoothed = (ngram_counts[seen] + prior * probabilities[suffix]) / (
                totals + prior
            )
            keys = states[history] << 32 | labels

            failures = np.full(len(ngram_counts), ROOT)
            probabilities = np.zeros(len(ngram_counts))
            failures[seen], probabilities[seen] = states[suffix], smoothed
            states = self._add_states(order, ngram_counts, failures, smoothing)
            lower_order = ngrams
            arcs.append(
                (keys, np.where(labels == END, start_state, states[seen]), smoothed)
            )
        keys, self._targets, probabilities = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(keys)
        self._weights = np.log10(probabilities)

    def _add_states(
        self, order: int, counts: np.ndarray, failures: np.ndarray, smoothing: Smoothing
    ) -> np.ndarray:
        """Add a state for each n-gram that is a known history and return all target states.

        Any other n-gram maps to the state of its suffix.
        """
        histories = np.flatnonzero((counts > 0) & (order < self._order))
        states = failures.copy()
        prior = smoothing.prior_mass(counts[histories])
        states[histories] = len(self._failures) + np.arange(len(histories))
        self._failures = np.append(self._failures, failures[histories])
        self._backoffs = np.append(
            self._backoffs, np.log10(prior / (counts[histories] + prior))
        )
        return states

    def traverse(self, codes: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in a single left-to-right pass.

        The stream is split into fixed-size lanes that are vectorized together. A state depends only
        on the last `order - 1` tokens, so warming up each lane on those gives the same result as a
        sequential traversal.
        """
        lane_starts = np.arange(0, len(codes), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT)
        log_probs = []
        for offset in range(1 - self._order, _LANE_TOKENS):
            log_probs.append(
                self._advance(states, codes.take(lane_starts + offset, mode="clip"))
            )
        return np.column_stack(log_probs[-_LANE_TOKENS:]).ravel()[: len(codes)]

    def _advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(states[pending] << 32 | labels[pending])
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            weights[pending] += self._backoffs[states[pending]]
            states[pending] = self._failures[states[pending]]
        return weights
