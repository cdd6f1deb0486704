"""Vectorized CRC-32C (Castagnoli) over many messages. Python, Arrow and Spark SQL do not provide this checksum.

A CRC is linear: the CRC of two concatenated segments is the first segment's CRC, advanced over as many zero bytes
as the second contains, XOR the second segment's CRC. Adjacent 32-bit words can therefore be combined pairwise
until each message is reduced to a single word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from leadfunnel.llm.batches import lengths_to_offsets

# The Castagnoli polynomial in reflected bit order.
_POLYNOMIAL = np.uint32(0x82F63B78)
# This prefix takes the register from zero to the initial CRC state of all ones. Leading zero padding has no effect.
_INITIAL_STATE_BYTES = bytes.fromhex("54641f64")
_WORD_BYTES = 4


class Crc32c:
    """CRC-32C calculator that caches its lookup tables: 512 KiB per doubling of the longest message seen."""

    def __init__(self) -> None:
        table = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
        for _ in range(8 * _WORD_BYTES):
            table = (table >> 1) ^ ((table & 1) * _POLYNOMIAL)
        self._tables = [table]

    def of(self, messages: Sequence[bytes]) -> np.ndarray:
        """Compute the checksum of each message."""
        padded = [
            bytes(-len(message) % _WORD_BYTES) + _INITIAL_STATE_BYTES + message
            for message in messages
        ]
        words = np.frombuffer(b"".join(padded), "<u4")
        lengths = np.fromiter(map(len, padded), np.int64, len(padded)) // _WORD_BYTES
        level = 0
        while len(words) > len(lengths):
            words = np.insert(
                words, lengths_to_offsets(lengths)[:-1][lengths % 2 == 1], 0
            )
            words = self._advance(words[0::2], level) ^ words[1::2]
            lengths, level = (lengths + 1) // 2, level + 1
        return ~self._advance(words, 0)

    def _advance(self, registers: np.ndarray, level: int) -> np.ndarray:
        """Advance the CRC registers over 2 ** `level` zero words."""
        if level == len(self._tables):
            self._tables.append(self._advance(self._tables[-1], level - 1))
        low_table, high_table = self._tables[level]
        return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)
