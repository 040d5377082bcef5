"""Round-trip tests for the compact encodings of cells and leaves."""

import numpy as np
import pytest

from redloom.estimators.parcels import (
    decode_cell_keys,
    encode_cell_keys,
    pack_cells,
    pack_integers,
    unpack_cells,
    unpack_integers,
)


def test_integers_of_every_width_round_trip():
    vectors = [
        np.array(values, np.int64)
        for values in ([], [0], [255, 1], [256, 0], [2**16, 7], [2**62, 2**32, 3])
    ]
    np.testing.assert_equal(unpack_integers(pack_integers(*vectors)), vectors)


@pytest.mark.parametrize("shape", [(1, 1), (300, 1), (300, 6), (5, 11)])
def test_cells_round_trip_through_key_encoding_and_packing(shape):
    bins = np.random.default_rng(0).integers(255, size=shape, dtype=np.uint8)
    assert np.array_equal(decode_cell_keys(encode_cell_keys(bins)), bins)
    assert np.array_equal(unpack_cells(pack_cells(bins)), bins)


def test_cells_sorted_by_key_compress_to_less_than_half_size():
    bins = np.random.default_rng(0).integers(64, size=(10_000, 3), dtype=np.uint8)
    assert (
        len(pack_cells(decode_cell_keys(encode_cell_keys(bins).sort())))
        < bins.nbytes / 2
    )
