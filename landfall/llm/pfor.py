"""Patched frame-of-reference (PFOR) compression for 32-bit integers (Zukowski et al., 2006)."""

from typing import NamedTuple

import numpy as np

from landfall.llm.batches import downcast_unsigned, lengths_to_offsets

BLOCK = 128

_PLANE_BYTES = BLOCK // 8


class Blocks(NamedTuple):
    """Integers encoded in blocks of 128, each stored as a delta from the block minimum.

    A block of bit width w consists of w bit planes of 16 bytes, where plane k holds bit k of every delta. A delta that
    needs more bits is an exception: its position in the block and its remaining high bits are stored separately.
    `plane_starts` and `exception_starts` hold each block's start offsets, so any range can be decoded without reading
    earlier blocks.
    """

    bases: np.ndarray
    plane_starts: np.ndarray
    planes: np.ndarray
    exception_starts: np.ndarray
    exception_places: np.ndarray
    exception_highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray, percentile: float = 90) -> "Blocks":
        """Bit-pack each block at the width that fits `percentile` percent of it. The last block is edge-padded."""
        blocks = np.pad(
            values.astype(np.uint32, copy=False), (0, -len(values) % BLOCK), "edge"
        ).reshape(-1, BLOCK)
        bases = blocks.min(axis=1)
        blocks -= bases[:, None]
        percentile_deltas = np.sort(blocks, axis=1)[
            :, max(0, int(np.ceil(BLOCK * percentile / 100)) - 1)
        ]
        widths = np.frexp(percentile_deltas)[1].astype(np.uint32)
        planes = np.zeros((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
        for bit in range(planes.shape[1]):
            planes[:, bit] = np.packbits(
                blocks & (1 << bit) != 0, axis=1, bitorder="little"
            )
        blocks >>= widths[:, None]
        block_idx, positions = np.nonzero(blocks)
        return cls(
            downcast_unsigned(bases),
            downcast_unsigned(lengths_to_offsets(widths)),
            planes[np.arange(planes.shape[1]) < widths[:, None]].ravel(),
            downcast_unsigned(
                lengths_to_offsets(np.bincount(block_idx, minlength=len(blocks)))
            ),
            downcast_unsigned(positions),
            downcast_unsigned(blocks[block_idx, positions]),
        )

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the values from index `start` (inclusive) to `stop` (exclusive)."""
        first, last = start // BLOCK, -(-stop // BLOCK)
        plane_starts = self.plane_starts[first : last + 1].astype(np.int64)
        widths = np.diff(plane_starts)
        planes = np.zeros((len(widths), widths.max(initial=0), _PLANE_BYTES), np.uint8)
        stored_planes = self.planes.reshape(-1, _PLANE_BYTES)[
            plane_starts[0] : plane_starts[-1]
        ]
        planes[np.arange(planes.shape[1]) < widths[:, None]] = stored_planes
        blocks = np.zeros((len(widths), BLOCK), "<u4")
        for bit in reversed(range(planes.shape[1])):
            blocks <<= 1
            blocks |= np.unpackbits(planes[:, bit], axis=1, bitorder="little")
        exception_starts = self.exception_starts[first : last + 1].astype(np.int64)
        exception_slice = slice(exception_starts[0], exception_starts[-1])
        block_idx = np.repeat(np.arange(len(widths)), np.diff(exception_starts))
        high_bits = self.exception_highs[exception_slice].astype(np.uint32) << widths[
            block_idx
        ].astype(np.uint32)
        blocks[block_idx, self.exception_places[exception_slice]] |= high_bits
        blocks += self.bases[first:last, None]
        return blocks.ravel()[start - first * BLOCK : stop - first * BLOCK]
