"""CRC-32 of many spans of a byte buffer at once.

The checksum is linear: each byte adds, by XOR, a value that depends only on
the byte and on its distance from the span's end, and the length adds a
constant. Tables hold these values for near distances. Longer spans are cut
into blocks, counted from the end, which are folded in pairs: the farther one
is moved on by the nearer one's length.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 64
_ALL = np.uint32(0xFFFFFFFF)
_BYTES = np.arange(256, dtype=np.uint32)


def _move(values: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Each value moved on by some number of bytes; ``by`` has a table for each byte of a value."""
    moved = by[0][values & np.uint32(255)]
    for k in range(1, 4):
        moved = moved ^ by[k][values >> np.uint32(8 * k) & np.uint32(255)]
    return moved


def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Values of a byte by its distance from the end, and moves by 1, 2, 4, ... bytes."""
    last = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) for b in range(256)], np.uint32) ^ _ALL
    moves = [np.stack([last] + [_BYTES << np.uint32(8 * k - 8) for k in range(1, 4)])]
    while len(moves) < 40:
        moves.append(np.stack([_move(table, moves[-1]) for table in moves[-1]]))
    near = [last]
    while len(near) < BLOCK:
        near.append(_move(near[-1], moves[0]))
    return np.stack(near), moves


_NEAR, _MOVES = _tables()
_BLOCK_LEVEL = BLOCK.bit_length() - 1


def _length_values(lengths: np.ndarray) -> np.ndarray:
    """What the length alone adds to a checksum."""
    values = np.full(len(lengths), _ALL)
    for k in range(int(lengths.max(initial=0)).bit_length()):
        odd = np.flatnonzero(lengths >> k & 1)
        values[odd] = _move(values[odd], _MOVES[k])
    return values ^ _ALL


_SHORT = _length_values(np.arange(BLOCK + 1))


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for each pair; spans may overlap, and none is empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) + np.repeat(starts - first, lengths)
    distance = np.repeat(ends - 1, lengths) - place
    values = _NEAR[distance % BLOCK, data[place]]
    if lengths.max() <= BLOCK:
        return np.bitwise_xor.reduceat(values, first) ^ _SHORT[lengths]

    blocks = -(-lengths // BLOCK)
    span = np.repeat(np.arange(len(starts)), blocks)
    k = np.arange(len(span)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    head = lengths - (blocks - 1) * BLOCK  # the first block may be shorter
    sums = np.bitwise_xor.reduceat(values, first[span] + np.where(k > 0, head[span] + (k - 1) * BLOCK, 0))
    level = _BLOCK_LEVEL
    while len(sums) > len(starts):
        from_end = np.repeat(np.cumsum(blocks), blocks) - 1 - np.arange(len(sums))
        far = np.flatnonzero(from_end & 1)
        sums[far] = _move(sums[far], _MOVES[level])
        # a pair begins with its farther block, or with a span's odd first one
        begins = from_end & 1 == 1
        begins[np.cumsum(blocks) - blocks] = True
        sums = np.bitwise_xor.reduceat(sums, np.flatnonzero(begins))
        blocks = (blocks + 1) // 2
        level += 1
    return sums ^ _length_values(lengths)
