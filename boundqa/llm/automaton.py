"""A suffix automaton over words, which finds the longest run that a text shares with earlier ones."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Recognises every run of words of the texts added so far."""

    def __init__(self) -> None:
        self.after: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, after: dict, link: int) -> int:
        self.after.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word, to: int) -> int:
        """The state of the runs that end ``state`` + ``word``; it is split off ``to`` if that also has longer ones."""
        if self.length[to] == self.length[state] + 1:
            return to
        own = self._state(self.length[state] + 1, dict(self.after[to]), self.link[to])
        self.link[to] = own
        while state >= 0 and self.after[state].get(word) == to:
            self.after[state][word] = own
            state = self.link[state]
        return own

    def add(self, words: Iterable) -> None:
        """Add one text; runs do not reach from one text into the next."""
        last = 0
        for word in words:
            known = self.after[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            state, last = last, self._state(self.length[last] + 1, {}, 0)
            while state >= 0 and word not in self.after[state]:
                self.after[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._split(state, word, self.after[state][word])

    def matching(self, words: Sequence) -> list[int]:
        """For each word, how many words up to it form the longest run that occurs in the texts added."""
        found, state, length = [], 0, 0
        for word in words:
            while state and word not in self.after[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.after[state]:
                state = self.after[state][word]
                length += 1
            else:
                length = 0
            found.append(length)
        return found
