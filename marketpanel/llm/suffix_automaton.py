"""A suffix automaton over the word hashes of many passages, which knows where each run of words first ended."""

from __future__ import annotations

from collections.abc import Sequence


class SuffixAutomaton:
    """Recognises every run of words of the passages added to it; a repeated passage adds no states."""

    def __init__(self) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._first = [0]
        self._words = 0

    def add(self, words: Sequence[int], least: int) -> list[tuple[int, int]]:
        """Add a passage; returns its maximal stretches covered by runs of ``least`` words that also ended earlier.

        Earlier means in a passage added before, or further left in this one.
        """
        link, length, first = self._link, self._length, self._first
        state, path, before = 0, [], self._words
        for word in words:
            self._words += 1
            state = self._extend(state, word)
            path.append(state)
        found: list[tuple[int, int]] = []
        for end in range(least, len(path) + 1):
            state = path[end - 1]
            while length[link[state]] >= least:
                state = link[state]
            if first[state] < before + end:
                if found and end - least <= found[-1][1]:
                    found[-1] = (found[-1][0], end)
                else:
                    found.append((end - least, end))
        return found

    def _extend(self, at: int, word: int) -> int:
        """The state of the passage so far, which ends in state ``at``, followed by ``word``."""
        follow, link, length = self._next, self._link, self._length
        known = follow[at].get(word)
        if known is not None:
            return known if length[known] == length[at] + 1 else self._split(at, word, known)
        state = len(follow)
        follow.append({})
        length.append(length[at] + 1)
        self._first.append(self._words)
        link.append(0)
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at >= 0:
            target = follow[at][word]
            link[state] = target if length[target] == length[at] + 1 else self._split(at, word, target)
        return state

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter runs of ``target`` a state of their own, as they now end in more places."""
        follow, link = self._next, self._link
        copy = len(follow)
        follow.append(follow[target].copy())
        self._length.append(self._length[at] + 1)
        self._first.append(self._first[target])
        link.append(link[target])
        link[target] = copy
        while at >= 0 and follow[at].get(word) == target:
            follow[at][word] = copy
            at = link[at]
        return copy
