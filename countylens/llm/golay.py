"""The perfect binary Golay code of length 23, used to hash fuzzily.

Every 23-bit word lies within three bits of exactly one of the 4,096 codewords.
Decoding a word and all words one bit away gives one to six codeword indices,
and two words at most two bits apart always share one of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH = 23
#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
CHECK_BITS = 11


def _remainder(word: int) -> int:
    for shift in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> shift & 1:
            word ^= GENERATOR << (shift - CHECK_BITS)
    return word


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders by byte position and value, and the error pattern of each remainder."""
    single = [_remainder(1 << bit) for bit in range(LENGTH)]
    by_byte = np.zeros((3, 256), np.uint32)
    for bit, remainder in enumerate(single):
        values = np.arange(256, dtype=np.uint32)
        by_byte[bit // 8] ^= np.where(values >> np.uint32(bit % 8) & 1, np.uint32(remainder), np.uint32(0))
    errors = np.zeros(1 << CHECK_BITS, np.uint32)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            remainder = 0
            for bit in bits:
                remainder ^= single[bit]
            errors[remainder] = sum(1 << bit for bit in bits)
    return by_byte, errors


BY_BYTE, ERRORS = _tables()


def decode(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each 23-bit word."""
    words = words.astype(np.uint32)
    remainder = BY_BYTE[0][words & 255] ^ BY_BYTE[1][words >> 8 & 255] ^ BY_BYTE[2][words >> 16]
    return (words ^ ERRORS[remainder]) >> CHECK_BITS


def decode_around(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, index)`` of every distinct codeword index found within one bit of each word."""
    flips = np.concatenate([[0], 1 << np.arange(LENGTH)]).astype(np.uint32)
    found = np.sort(decode(words.astype(np.uint32)[:, None] ^ flips[None, :]), axis=1)
    fresh = np.ones(found.shape, bool)
    fresh[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(fresh)[0], found[fresh]
