"""Positions on the Hilbert curve, as table lookups that stay inside generated code."""

from functools import cache
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, shiftleft, shiftright

from doorstep.functions.columns import constant_array, grid_cell

WORLD_ORDER = 16
KEY_COUNT = 4**WORLD_ORDER

# The quadrants as (east, north) in visiting order: south-west, north-west, north-east, south-east.
_QUADRANTS = ((0, 0), (0, 1), (1, 1), (1, 0))
_STEP_BITS = 4
_STEP_CELLS = 2**_STEP_BITS


def hilbert_key() -> Column:
    """The place of a row's point on a curve through a fixed grid over the whole world."""
    x = grid_cell((col("longitude") + 180) / 360, WORLD_ORDER)
    y = grid_cell((col("latitude") + 90) / 180, WORLD_ORDER)
    return hilbert_index(x, y, WORLD_ORDER)


def hilbert_index(x: Column, y: Column, order: int) -> Column:
    """The index of cell (x, y) on the curve from (0, 0) to (2**order - 1, 0), up to order 28."""
    padding = -order % _STEP_BITS
    table = constant_array(_build_step_table())
    index = lit(0).cast("bigint")
    orientation = lit(0)
    for shift in reversed(range(0, order, _STEP_BITS)):
        column, row = (
            shiftright(shiftleft(axis, padding), shift).bitwiseAND(_STEP_CELLS - 1)
            for axis in (x, y)
        )
        entry = get(
            table,
            ((orientation * _STEP_CELLS + column) * _STEP_CELLS + row).cast("int"),
        )
        index = shiftleft(index, 2 * _STEP_BITS) + shiftright(entry, 2)
        orientation = entry.bitwiseAND(3)
    return shiftright(index, 2 * padding)


def hilbert_cell(index: int, order: int) -> tuple[int, int]:
    """The inverse of :func:`hilbert_index`, for one number."""
    x = y = 0
    for level in range(order):
        quadrant, last = index >> 2 * level & 3, 2**level - 1
        x, y = {0: (y, x), 3: (last - y, last - x)}.get(quadrant, (x, y))
        x, y = (
            place + (half << level) for place, half in zip((x, y), _QUADRANTS[quadrant])
        )
    return x, y


@cache
def _build_step_table() -> list[int]:
    """Per orientation and cell of a 16 x 16 block: its place, then two bits of new orientation."""
    table = []
    for swapped, mirrored, x, y in product(
        (0, 1), (0, 1), range(_STEP_CELLS), range(_STEP_CELLS)
    ):
        place = 0
        for bit in reversed(range(_STEP_BITS)):
            corner = tuple(
                axis >> bit & 1 ^ mirrored for axis in ((y, x) if swapped else (x, y))
            )
            quadrant = _QUADRANTS.index(corner)
            place = place * 4 + quadrant
            swapped ^= quadrant in (0, 3)
            mirrored ^= quadrant == 3
        table.append(place * 4 + swapped * 2 + mirrored)
    return table
