"""Split batches of text into bounded-size buffers to limit the memory use of n-gram kernels."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

STRETCH_SIZE = 1 << 21
PIECE_BITS = 13


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated text pieces, each starting with `lead` symbols used only as context."""

    symbols: str | bytes
    rows: np.ndarray
    lengths: np.ndarray
    lead: int

    def pieces(self) -> np.ndarray:
        """Return the piece index of each symbol."""
        return np.repeat(np.arange(len(self.rows), dtype=np.uint32), self.lengths)

    def counted(self) -> np.ndarray:
        """Return a mask of the symbols that end an n-gram. Each text symbol is selected once across all buffers."""
        mask = np.ones(len(self.symbols), bool)
        mask[
            (
                (np.cumsum(self.lengths) - self.lengths)[:, None] + np.arange(self.lead)
            ).ravel()
        ] = False
        return mask


def iter_text_buffers(
    texts: Iterable[tuple[int, str | bytes]], prefix: str | bytes, suffix: str | bytes
) -> Iterator[TextBuffer]:
    """Pad indexed texts and concatenate them into buffers. Long texts are split into pieces overlapping by `len(prefix)`."""
    row_indices, pieces, size = [], [], 0

    def build_buffer() -> TextBuffer:
        return TextBuffer(
            prefix[:0].join(pieces),
            np.array(row_indices),
            np.array([*map(len, pieces)]),
            len(prefix),
        )

    for row_index, text in texts:
        padded = prefix + text + suffix
        for start in range(len(prefix), len(padded), STRETCH_SIZE):
            row_indices.append(row_index)
            pieces.append(padded[start - len(prefix) : start + STRETCH_SIZE])
            size += len(pieces[-1])
            if size >= STRETCH_SIZE or len(row_indices) == 1 << PIECE_BITS:
                yield build_buffer()
                row_indices, pieces, size = [], [], 0
    if row_indices:
        yield build_buffer()


def group_by_label(labels: Iterable, texts: Iterable[str | bytes]) -> dict:
    """Group (row index, text) pairs by label."""
    texts_by_label = {}
    for row_index, (label, text) in enumerate(zip(labels, texts)):
        texts_by_label.setdefault(label, []).append((row_index, text))
    return texts_by_label


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))
