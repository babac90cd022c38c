"""A priority queue that keeps a bounded number of items in memory."""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from tempfile import TemporaryFile


class SpillingQueue:
    """Takes items in any order and gives them back in ascending order.

    Beyond ``most`` items, those held are written in order to a scratch file of the task, which goes
    away with it, as Spark's own sorts spill. Of each such file only the next few items are in memory.
    """

    def __init__(self, most: int = 100_000):
        self.most = most
        self.held: list[tuple] = []
        self.spilled: list[tuple] = []  # next item, number of its file, and the items after it

    def push(self, item: tuple) -> None:
        heapq.heappush(self.held, item)
        if len(self.held) > self.most:
            self.held.sort()
            self._next(self._stored(self.held), len(self.spilled))
            self.held = []

    def take(self, address: tuple) -> Iterator[tuple]:
        """Remove and return all items that start with ``address``, which none may precede."""
        while self.held and self.held[0][0] == address:
            yield heapq.heappop(self.held)
        while self.spilled and self.spilled[0][0][0] == address:
            item, number, others = heapq.heappop(self.spilled)
            self._next(others, number)
            yield item

    def __bool__(self) -> bool:
        return bool(self.held or self.spilled)

    def _next(self, items: Iterator[tuple], number: int) -> None:
        for item in items:
            heapq.heappush(self.spilled, (item, number, items))
            return

    def _stored(self, items: list[tuple], together: int = 1000) -> Iterator[tuple]:
        file = TemporaryFile()
        for first in range(0, len(items), together):
            pickle.dump(items[first : first + together], file)
        file.seek(0)
        return self._read(file, -(-len(items) // together))

    @staticmethod
    def _read(file, parts: int) -> Iterator[tuple]:
        with file:
            for _ in range(parts):
                yield from pickle.load(file)
