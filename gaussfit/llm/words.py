"""Words of many texts at once, as 64-bit hashes computed with NumPy."""

from __future__ import annotations

import numpy as np

_rng = np.random.Generator(np.random.PCG64(20240229))
#: A random value for each byte and a random odd factor for each place in a word.
_BYTE = _rng.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _rng.integers(1, 2**63, 1 << 16, np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes hashed at a time.
_SEGMENT = 1 << 20

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z; all others stay."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (a finaliser of multiply and xor-shift steps)."""
    v = values ^ (values >> np.uint64(30))
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                blanks: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every maximal run of non-blank bytes in texts laid end to end.

    Returns the words' 64-bit hashes, their start bytes, and for each text (and
    the end) the number of words before it.  Equal words have equal hashes; a
    word never runs from one text into the next.
    """
    inside = ~blanks[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    weights = np.where(blanks, np.uint64(0), _BYTE)
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        # whole words of about one segment; one longer word is hashed alone
        upto = max(done + 1, int(np.searchsorted(starts, starts[done] + _SEGMENT)))
        low, high = starts[done], starts[upto] if upto < len(starts) else len(data)
        own = starts[done:upto] - low
        lengths = np.diff(own, append=high - low)
        place = np.arange(high - low) - np.repeat(own, lengths)
        values = weights[data[low:high]] * _PLACE[place & 0xFFFF]
        hashes[done:upto] = np.add.reduceat(values, own)
        done = upto
    return mix(hashes), starts, np.searchsorted(starts, offsets)


def beginnings(data: np.ndarray, starts: np.ndarray, size: int,
               blanks: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first ``size`` bytes of the words at ``starts`` that are that long.

    Returns the hashes and the places of their words in ``starts``.
    """
    long_enough = np.flatnonzero(starts + size <= len(data))
    own = starts[long_enough]
    total, whole = np.zeros(len(own), np.uint64), np.ones(len(own), bool)
    for k in range(size):
        letters = data[own + k]
        whole &= ~blanks[letters]
        total += _BYTE[letters] * _PLACE[k]
    return mix(total[whole] + np.uint64(size)), long_enough[whole]
