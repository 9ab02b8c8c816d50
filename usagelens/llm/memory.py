"""Remembering results for the keys that come again, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable

_MARKS = 1 << 22


class RecentResults(dict):
    """Results of ``function``, which takes a list of distinct keys at once.

    After ``prepare`` has got a lot of keys, their results can be looked up. A key
    is remembered when it comes in a second lot, since most keys never do; a mark
    for its hash tells. When ``size`` keys are remembered, a new generation begins,
    which takes over from the last one what is used again. So frequent keys stay,
    whenever they first appeared.
    """

    def __init__(self, function: Callable[[list], Iterable], size: int):
        super().__init__()
        self.function, self.size = function, size
        self.earlier: dict = {}
        self.once: dict = {}
        self.marks = bytearray(_MARKS)

    def __missing__(self, key):
        return self.once[key]

    def remembered(self, key):
        """The result of ``key`` if it is remembered, else None."""
        return self.get(key) or self.earlier.get(key)

    def prepare(self, keys: Iterable) -> None:
        if len(self) >= self.size:
            self.earlier = dict(self)
            self.clear()
            self.marks = bytearray(_MARKS)
        unknown = set(keys).difference(self)
        again = unknown.intersection(self.earlier)
        self.update(zip(again, map(self.earlier.__getitem__, again)))
        new = list(unknown - again)
        self.once = dict(zip(new, self.function(new)))
        marks = self.marks
        for key in new:
            mark = hash(key) % _MARKS
            if marks[mark]:
                self[key] = self.once[key]
            else:
                marks[mark] = 1
