"""A generalized suffix automaton over words that tracks each substring's smallest document id."""

import math
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Stores each state's transitions, suffix link, longest string length and smallest doc id."""

    arcs: list[dict] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    first_ids: list[float] = field(default_factory=lambda: [-math.inf])

    @classmethod
    def of(
        cls, passages: Iterable[tuple[int, Sequence[Hashable]]]
    ) -> "SuffixAutomaton":
        """Build an automaton from `(doc_id, words)` pairs in linear time.

        Passages are inserted in id order, so a state's smallest id is known when it is created.
        """
        automaton = cls()
        for doc_id, words in sorted(passages, key=lambda passage: passage[0]):
            state = 0
            for word in words:
                state = automaton._extend(state, word, doc_id)
        return automaton

    def repeated_spans(
        self, doc_id: int, words: Sequence[Hashable], min_words: int
    ) -> list[tuple[int, int]]:
        """Return the maximal spans covered by matches of at least `min_words` words.

        Only documents with a smaller id are matched. `match_len` is the matching statistic: the
        length of the longest match ending at the current word.
        """
        arcs = self.arcs
        links = self.links
        lengths = self.lengths
        first_ids = self.first_ids
        spans, state, match_len = [], 0, 0
        for end, word in enumerate(words, 1):
            while (target := arcs[state].get(word)) is None or first_ids[
                target
            ] >= doc_id:
                if not state:
                    break
                state = links[state]
                match_len = lengths[state]
            else:
                state, match_len = target, match_len + 1
            if match_len >= min_words:
                should_merge = spans and end - match_len <= spans[-1][1]
                spans.append((spans.pop()[0] if should_merge else end - match_len, end))
        return spans

    def _extend(self, state: int, word: Hashable, doc_id: int) -> int:
        if word in self.arcs[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, 0, self.lengths[state] + 1, doc_id)
        while state >= 0 and word not in self.arcs[state]:
            self.arcs[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: Hashable) -> int:
        """Return the transition's target state, cloning it if it also represents longer strings."""
        target = self.arcs[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(
            self.arcs[target].copy(), self.links[target], length, self.first_ids[target]
        )
        self.links[target] = clone
        while state >= 0 and self.arcs[state].get(word) == target:
            self.arcs[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(self, arcs: dict, link: int, length: int, first_id: float) -> int:
        self.arcs.append(arcs)
        self.links.append(link)
        self.lengths.append(length)
        self.first_ids.append(first_id)
        return len(self.arcs) - 1
