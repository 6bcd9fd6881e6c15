"""A bounded cache of the token ids of recurring pieces of text."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

#: Latin letters, as a character class.
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
_CACHED_BYTES = 64 << 20


class UnitCache(dict):
    """Little-endian 32-bit ids of the units seen lately.

    When it is full, it starts anew and ``older`` keeps the generation before,
    from which units that come again are taken over.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]], limit: int = _CACHED_BYTES):
        super().__init__()
        self.encode, self.limit = encode, limit
        self.older: dict[str, bytes] = {}
        self.size = 0

    def __missing__(self, unit: str) -> bytes:
        ids = self.older.get(unit)
        if ids is None:
            ids = array("I", self.encode(unit)).tobytes()
        self[unit] = ids
        self.size += 200 + len(unit) + len(ids)
        return ids

    def join(self, units: Iterable[str]) -> bytes:
        """The ids of all units in a row."""
        if self.size > self.limit:
            self.older, self.size = dict(self), 0
            self.clear()
        return b"".join(map(self.__getitem__, units))
