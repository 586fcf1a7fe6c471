"""Online bin packing of pieces into windows with the sum-of-squares algorithm (Csirik et al., 2006)."""

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split after ``length`` ids. The head is copied so it does not retain the full buffer."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length].copy()), remainder


Window = list[Piece]


def fill(window: Window) -> int:
    """Return the number of tokens in a window."""
    return sum(len(piece.ids) for piece in window)


class OpenWindows:
    """The partially filled windows of one stream. ``counts`` holds their number per fill level.

    Each piece is placed to minimize the sum of squared counts. This completes a window whenever a
    level with many windows allows it, and otherwise keeps varied levels available for later pieces.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self._at_level: dict[int, list[Window]] = defaultdict(list)

    def __len__(self) -> int:
        return int(self.counts.sum())

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` tokens, the highest on ties; 0 means a new window."""
        source_counts = self.counts[: self.capacity - size + 1]
        target_counts = self.counts[size:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        # Neither empty nor full windows are counted.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece of at most ``capacity`` tokens, and return its window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._at_level[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self._at_level[level].append(window)
        self.counts[level] += 1
        return None

    def close(self, slack: int) -> list[Window]:
        """Flush all windows, fullest first. Only the last may have a gap larger than ``slack``.

        Larger gaps are filled from the emptiest windows, splitting at most one piece per gap.
        """
        levels = sorted(self._at_level, reverse=True)
        pending = deque(
            window for level in levels for window in self._at_level.pop(level)
        )
        self.counts[:], closed = 0, []
        while pending:
            window = pending.popleft()
            while pending and (gap := self.capacity - fill(window)) > slack:
                window += _pop_tokens(pending[-1], gap)
                if not pending[-1]:
                    pending.pop()
            closed.append(window)
        return closed


def split_into_powers_of_two(window: Window) -> Iterator[Window]:
    """Split a window into windows whose token counts are distinct powers of two, longest first."""
    remainder = list(window)
    while remainder:
        yield _pop_tokens(remainder, 1 << fill(remainder).bit_length() - 1)


def _pop_tokens(window: Window, num_tokens: int) -> Window:
    """Remove and return up to ``num_tokens`` tokens from the front of a window."""
    popped = []
    while window and num_tokens:
        head, remainder = window[0].cut(num_tokens)
        window[:1] = [remainder] if len(remainder.ids) else []
        popped.append(head)
        num_tokens -= len(head.ids)
    return popped
