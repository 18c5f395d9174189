"""NumPy helpers for ragged arrays: variable-length lists stored in one flat array."""

from collections.abc import Iterator

import numpy as np

from fieldwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)


def iter_range_chunks(
    starts: np.ndarray, lengths: np.ndarray, chunk_size: int = 2**19
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Expand ranges into positions, in chunks of at most `chunk_size` positions or a single range.

    Yields the slice of ranges in the chunk, the range index of each position, and the positions.
    """
    end_offsets, first_range = np.cumsum(lengths), 0
    while first_range < len(end_offsets):
        offset = end_offsets[first_range] - lengths[first_range]
        chunk = slice(
            first_range,
            max(
                first_range + 1,
                np.searchsorted(end_offsets, offset + chunk_size, "right"),
            ),
        )
        positions = np.repeat(
            starts[chunk] - end_offsets[chunk] + lengths[chunk], lengths[chunk]
        )
        positions += np.arange(offset, offset + len(positions))
        yield chunk, np.repeat(
            np.arange(first_range, chunk.stop), lengths[chunk]
        ), positions
        first_range = chunk.stop
