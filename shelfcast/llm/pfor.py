"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. Each block stores deltas from its minimum, at the bit width
needed for a chosen percentile of them. The high bits of larger deltas go in an exception list.

All numbers are little-endian. An encoded buffer consists of:

    header      ``HEADER``
    index       one ``INDEX_ENTRY`` per block, plus a sentinel with the end offsets
    bit planes  per block, 16 bytes for each bit of its width, least significant bit first
    positions   per exception, its position in the block, as one byte
    high bits   per exception, its bits above the width, in ``high_bytes`` bytes
"""

import struct

import numpy as np

from shelfcast.llm.workers import sizes_to_offsets

BLOCK = 128
PLANE_BYTES = BLOCK // 8

MAGIC = b"PFR1"

# Magic, number of values, high_bytes.
HEADER = struct.Struct("<4sQB")

# Subtract a block's offsets from the next entry's to get its bit width and exception count.
INDEX_ENTRY = np.dtype(
    [("minimum", "<u4"), ("first_plane", "<u4"), ("first_exception", "<u4")]
)


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode ``values`` so that at least ``percentile`` percent of each block fits its bit width."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK), "edge"
    ).reshape(-1, BLOCK)
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    rank = int(np.ceil(BLOCK * percentile / 100)) - 1
    widths = np.frexp(np.partition(deltas, rank, axis=1)[:, rank])[1].astype(np.uint32)

    n_planes = int(widths.max(initial=0))
    planes = np.empty((len(blocks), n_planes, PLANE_BYTES), np.uint8)
    for bit in range(n_planes):
        packed = np.packbits((deltas & np.uint32(1 << bit)) != 0, bitorder="little")
        planes[:, bit] = packed.reshape(-1, PLANE_BYTES)

    high_bits = deltas >> widths[:, None]
    exception_blocks, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK)
    high_bytes = np.min_scalar_type(high_bits.max(initial=0)).itemsize

    index = np.zeros(len(blocks) + 1, INDEX_ENTRY)
    index["minimum"][:-1] = minima
    index["first_plane"] = sizes_to_offsets(widths)
    index["first_exception"] = sizes_to_offsets(
        np.bincount(exception_blocks, minlength=len(blocks))
    )
    sections = (
        index,
        planes[np.arange(n_planes) < widths[:, None]],
        positions.astype(np.uint8),
        high_bits[exception_blocks, positions].astype(f"<u{high_bytes}"),
    )
    return HEADER.pack(MAGIC, len(values), high_bytes) + b"".join(
        map(np.ndarray.tobytes, sections)
    )


def decode(encoded: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in the slice ``[start:stop]``, unpacking only the blocks it overlaps."""
    magic, n_values, high_bytes = HEADER.unpack_from(encoded)
    if magic != MAGIC:
        raise ValueError("these bytes are not patched frame-of-reference blocks")
    start, stop, _ = slice(start, stop).indices(n_values)
    if start >= stop:
        return np.zeros(0, "<u4")
    index, planes, positions, high_bits = _parse_sections(
        encoded, -(-n_values // BLOCK), high_bytes
    )
    index = index[start // BLOCK : (stop - 1) // BLOCK + 2]

    widths = np.diff(index["first_plane"])
    deltas = np.zeros((len(widths), BLOCK), "<u4")
    for bit in range(int(widths.max())):
        plane = planes.take(index["first_plane"][:-1] + bit, axis=0, mode="clip")
        plane[widths <= bit] = 0
        deltas |= np.unpackbits(plane, bitorder="little").reshape(
            -1, BLOCK
        ) << np.uint32(bit)

    exceptions = slice(index["first_exception"][0], index["first_exception"][-1])
    exception_blocks = np.repeat(
        np.arange(len(widths)), np.diff(index["first_exception"])
    )
    deltas[exception_blocks, positions[exceptions]] |= (
        high_bits[exceptions].astype(np.uint32) << widths[exception_blocks]
    )
    deltas += index["minimum"][:-1, None]
    return deltas.ravel()[start % BLOCK :][: stop - start]


def _parse_sections(
    encoded: bytes, n_blocks: int, high_bytes: int
) -> tuple[np.ndarray, ...]:
    index = np.frombuffer(encoded, INDEX_ENTRY, n_blocks + 1, HEADER.size)
    n_planes = int(index["first_plane"][-1])
    n_exceptions = int(index["first_exception"][-1])
    planes_offset = HEADER.size + index.nbytes
    positions_offset = planes_offset + n_planes * PLANE_BYTES
    return (
        index,
        np.frombuffer(encoded, np.uint8, n_planes * PLANE_BYTES, planes_offset).reshape(
            -1, PLANE_BYTES
        ),
        np.frombuffer(encoded, np.uint8, n_exceptions, positions_offset),
        np.frombuffer(
            encoded, f"<u{high_bytes}", n_exceptions, positions_offset + n_exceptions
        ),
    )
