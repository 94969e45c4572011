"""Words and word n-grams of a batch of texts as 64-bit hashes, in numpy.

The texts of a batch are joined into one byte array, so finding and hashing
words takes a few array passes instead of a Python step per word. Hashes are
the same in every process. A missing text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_bytes(separators: Sequence[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Words between ASCII white space.
SPACED = _word_bytes([0x20, *range(0x09, 0x0E)])
# Runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _word_bytes([b for b in range(128) if not chr(b).isalnum()])
# Runs of ASCII letters and of all characters beyond ASCII.
LETTERS = _word_bytes([b for b in range(128) if not chr(b).isalpha()])

_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


class Words(NamedTuple):
    """Words of a batch: text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    data: bytes
    stems: np.ndarray

    def text_index(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def span(self, word: int, text: int) -> tuple[int, int]:
        """Code points before the word's start and end in its text."""
        at = self.text_starts[text]
        start = len(self.data[at:self.starts[word]].decode("utf-8"))
        return start, start + len(self.data[self.starts[word]:self.ends[word]].decode("utf-8"))


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text; nothing for a missing one."""
    return text.encode("utf-8") if isinstance(text, str) else b""


def chunks(texts: Sequence[str | None], size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` characters; a longer text is a range of its own."""
    first = total = 0
    for i, text in enumerate(texts):
        n = len(text) if isinstance(text, str) else 0
        if total and total + n > size:
            yield first, i
            first, total = i, 0
        total += n + 1
    if len(texts) > first:
        yield first, len(texts)


def find_words(texts: Sequence[str | None], table: np.ndarray = SPACED, fold_case: bool = False,
               stem: int = 0) -> Words:
    """Find and hash the words of every text; ``fold_case`` treats A-Z as a-z.

    ``stems`` are hashes of the words cut after ``stem`` bytes.
    """
    encoded = [encode(t) for t in texts]
    data = b"\n".join(encoded) + b"\n"
    text_starts = np.zeros(len(encoded) + 1, dtype=np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=text_starts[1:])
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 1, dtype=np.int8)
    inside[1:] = table[raw]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[raw] * _power_table(_BASE, len(raw))[:len(raw)], out=sums[1:])
    scale = _power_table(_INVERSE, len(raw))[starts]
    hashes = mix((sums[ends] - sums[starts]) * scale)
    stems = mix((sums[np.minimum(starts + stem, ends)] - sums[starts]) * scale) if stem else hashes
    return Words(hashes, np.searchsorted(starts, text_starts), starts, ends, text_starts, data, stems)


def grams(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words inside one text, and the first word of each."""
    n = len(words.hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        out = out * np.uint64(_BASE) + words.hashes[j:j + n]
    at = np.flatnonzero(np.arange(k, n + k) <= words.offsets[words.text_index()[:n] + 1])
    return mix(out[at]), at


def per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum of a value per word over the words of each text."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[words.offsets[1:]] - sums[words.offsets[:-1]]
