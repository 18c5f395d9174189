"""Prefilter text tokens by prefix to find candidate matches for a set of addresses."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.addresses import pieces
from fieldwatch.functions.values import ColumnOrName, typed_literal

_PREFIX_LENGTH = 10
_N_LONGS = 1024


@dataclass(frozen=True)
class Openings:
    """A fixed-size, single-hash Bloom filter over the prefixes of lower-cased addresses.

    A token with any other prefix cannot match an address, so it can be dropped before the shuffle.
    `bitmap` has a bit set for each prefix hash, giving a false positive rate below 2% for a thousand
    addresses. `initials` holds the addresses' first bytes, with 128 for any non-ASCII character.
    """

    bitmap: list[int]
    initials: frozenset[int]

    @classmethod
    def of(cls, df: DataFrame, address_col: str) -> "Openings":
        slot, bit = _bit_position(F.col(address_col))
        rows = (
            df.filter(F.col(address_col) != "")
            .groupBy(slot.alias("slot"))
            .agg(
                F.bit_or(
                    F.call_function("shiftleft", F.lit(1).cast("long"), bit)
                ).alias("bits"),
                F.collect_set(F.least(F.ascii(address_col), F.lit(128))).alias(
                    "initials"
                ),
            )
            .collect()
        )
        bits_by_slot = {row.slot: row.bits for row in rows}
        initials = frozenset(initial for row in rows for initial in row.initials)
        return cls([bits_by_slot.get(slot, 0) for slot in range(_N_LONGS)], initials)

    def pieces_of(self, text: ColumnOrName) -> Column:
        """Return the distinct candidate links in `text` that pass the prefix filter."""
        bitmap = typed_literal(self.bitmap, "array<long>")
        char_patterns = (
            rf"\x{{{i:x}}}" if i < 128 else r"\P{ASCII}" for i in sorted(self.initials)
        )

        def might_contain(token: Column) -> Column:
            slot, bit = _bit_position(token)
            return F.getbit(F.get(bitmap, slot), bit) == 1

        return F.filter(pieces(text, f"[ {''.join(char_patterns)}]"), might_contain)


def _bit_position(address: Column) -> tuple[Column, Column]:
    prefix_hash = F.hash(F.left(address, F.lit(_PREFIX_LENGTH)))
    return F.shiftright(prefix_hash, 6).bitwiseAND(
        _N_LONGS - 1
    ), prefix_hash.bitwiseAND(63)
