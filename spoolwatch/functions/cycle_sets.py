"""Sets of cycles encoded as 64-bit bitmasks.

Grouping by :func:`cycle_word_index` and aggregating with :func:`cycle_mask` finds an engine's distinct cycles
while shuffling up to 64 times fewer rows than ``distinct`` would.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, expr, when


def cycle_word_index() -> Column:
    """Return the index of the 64-bit word that holds a reading's cycle."""
    return expr("shiftright(cycle, 6) AS word")


def cycle_mask(condition: Column | None = None) -> Column:
    """Aggregate a word's cycles into a bitmask, using only the readings that match ``condition`` if given."""
    bit = expr("shiftleft(1L, cycle & 63)")
    return bit_or(bit if condition is None else when(condition, bit))


def decode_cycle_mask(mask: str) -> Column:
    """Decode a bitmask for the row's ``word`` into an ascending array of cycles."""
    return expr(
        f"filter(sequence(word * 64, word * 64 + 63), c -> bit_get({mask}, c & 63) = 1)"
    )
