"""Which neighbouring tokens a merge-based (BPE) encoder leaves apart.

A BPE encoding has a local characterisation: a sequence of tokens is the
encoding of its text exactly when every neighbouring pair is *stable*, that
is, when encoding the pair's text alone gives the same two tokens. This turns
BPE from a global sequence of merges into a left-to-right automaton, since the
last token of every prefix then follows from the last tokens before it.
"""

from __future__ import annotations

from collections.abc import Callable


class Merges:
    """Merge rules of one vocabulary.

    ``rank(left, right)`` gives the priority of merging two symbols (the
    smallest goes first, the leftmost on ties), or None when they don't merge.
    """

    def __init__(self, rank: Callable[[str, str], float | None]):
        self.rank = rank
        self._stable: dict[tuple[str, str], bool] = {}

    def encode(self, text: str) -> list[str]:
        """Apply the merges to the characters of a short text."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [(r, i) for i in range(len(parts) - 1)
                     if (r := self.rank(parts[i], parts[i + 1])) is not None]
            if not ranks:
                break
            _, i = min(ranks)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stable(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding; an empty
        ``left`` stands for the start of the text."""
        key = (left, right)
        known = self._stable.get(key)
        if known is None:
            if len(self._stable) >= 2_000_000:
                self._stable.clear()
            known = self._stable[key] = self.encode(left + right) == ([left, right] if left else [right])
        return known
