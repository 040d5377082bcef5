"""Fuzzy hashing with the perfect (23, 12) Golay code (Berkovich and El-Qawasmeh 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords, its *nearest* codeword.
Its *nearby* codewords are those nearest to the word itself or to any of its 23 single-bit neighbours; there are
either one or six. Two words within Hamming distance 2 share a neighbour, and therefore a nearby codeword.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0xC75


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word, as a polynomial over GF(2), modulo the generator polynomial."""
    for bit in range(WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that yield the nearby codewords, nearest first and padded with -1."""
    bits = 1 << np.arange(WORD_BITS)
    errors = np.array(
        [
            sum(flipped)
            for weight in range(4)
            for flipped in combinations(bits.tolist(), weight)
        ]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    neighbour_masks = bits ^ errors[_compute_syndromes(errors[:, None] ^ bits)]
    table = np.full((len(errors), 6), -1)
    for row, nearest_mask, other_masks in zip(
        table, errors.tolist(), neighbour_masks.tolist()
    ):
        corrections = list(dict.fromkeys([nearest_mask, *other_masks]))
        row[: len(corrections)] = corrections
    return table


_CORRECTIONS = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of each word's nearby codewords in six columns, nearest first and padded with -1."""
    corrections = _CORRECTIONS[_compute_syndromes(words)]
    return np.where(corrections < 0, -1, (words[:, None] ^ corrections) >> _CHECK_BITS)
