"""Convert between byte offsets and code point offsets in UTF-8 without decoding it."""

import numpy as np

# Minimum lead byte values of two-, three- and four-byte characters.
TWO_BYTES = 0xC0
THREE_BYTES = 0xE0
FOUR_BYTES = 0xF0


class MultibyteCharIndex:
    """Index of multibyte character offsets in valid UTF-8, with cumulative continuation byte counts.

    ASCII characters advance both offsets equally and are not stored, so pure ASCII input has an empty index.
    """

    def __init__(self, data: np.ndarray):
        self._at_byte = np.flatnonzero(data >= TWO_BYTES)
        lead_bytes = data[self._at_byte]
        self._excess = np.append(
            0, np.cumsum(1 + (lead_bytes >= THREE_BYTES) + (lead_bytes >= FOUR_BYTES))
        )
        self._at_char = self._at_byte - self._excess[:-1]

    def __len__(self) -> int:
        return len(self._at_byte)

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must be on character boundaries, to code point offsets."""
        return byte_offsets - self._excess[np.searchsorted(self._at_byte, byte_offsets)]

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return char_offsets + self._excess[np.searchsorted(self._at_char, char_offsets)]
