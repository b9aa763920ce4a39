"""Wu-Manber search for many byte strings at once.

A window of the shortest pattern's length slides over the text. The block of bytes
at its end says how far it may jump: as far as no pattern can end there. Only where
the jump is zero are the patterns with that block at that place compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

BLOCK_BYTES = 8
LONGEST_WINDOW = 255  # jumps are kept in single bytes


class PatternSet:
    """Search tables for a non-empty list of distinct, non-empty patterns."""

    def __init__(self, patterns: list[bytes]):
        self.window = min(LONGEST_WINDOW, *map(len, patterns))
        self.block = min(BLOCK_BYTES, self.window)
        farthest = self.window - self.block + 1
        self.mask = (1 << (8 * len(patterns) * farthest).bit_length()) - 1
        self.jumps = bytearray([farthest]) * (self.mask + 1)
        self.buckets: dict[bytes, list[bytes]] = {}
        for pattern in patterns:
            for end in range(self.block, self.window + 1):
                slot = crc32(pattern[end - self.block : end]) & self.mask
                self.jumps[slot] = min(self.jumps[slot], self.window - end)
            self.buckets.setdefault(pattern[self.window - self.block : self.window], []).append(pattern)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """(start, pattern) for every occurrence, in order of start."""
        jumps, mask, width, buckets = self.jumps, self.mask, self.block, self.buckets
        end, last = self.window, len(text)
        while end <= last:
            block = text[end - width : end]
            jump = jumps[crc32(block) & mask]
            if jump:
                end += jump
                continue
            start = end - self.window
            for pattern in buckets.get(block, ()):
                if text.startswith(pattern, start):
                    yield start, pattern
            end += 1
