"""A seeded shuffle of a whole table, with exact positions and no global sort.

Each row draws a ticket by hashing its keys, so the order depends on neither row order nor cluster
size. Tickets are uniform, so their leading bits cut the table into even buckets. Counting the
buckets tells where each one starts, and only the rows within a bucket are ever sorted.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions import literals
from noctispec.plans.session import get_parallelism

_MAX_BUCKET_BITS = 16


def ticket(keys: Sequence[str], seed: int, stratum: str = "0") -> str:
    """SQL for a row's ticket. Having no sign, tickets sort in the same order as the buckets of their leading bits."""
    columns = ", ".join(keys)
    leading = f"shiftrightunsigned(xxhash64({seed}L, {columns}), 1)"
    tiebreak = f"xxhash64({columns}, {seed}L)"
    return f"named_struct('stratum', bigint({stratum}), 'leading', {leading}, 'tiebreak', {tiebreak})"


def _get_bucket_bits(rows: DataFrame) -> int:
    return min(_MAX_BUCKET_BITS, (16 * get_parallelism(rows.sparkSession)).bit_length())


def compute_sample_cutoffs(
    rows: DataFrame, group: str, keys: Sequence[str], seed: int, share: Fraction
) -> DataFrame:
    """Per ``group``, the ``last_ticket`` among the first ``share`` of its rows, rounded up.

    Each group is drawn as a ``Lottery`` of its own would draw it, but any number of them share two passes.
    """
    drawn = rows.selectExpr(group, f"{ticket(keys, seed)} AS ticket").selectExpr(
        "*", f"shiftright(ticket['leading'], {63 - _get_bucket_bits(rows)}) AS bucket"
    )
    size = f"sum(count) OVER (PARTITION BY {group})"
    wanted = f"({size} * {share.numerator} + {share.denominator - 1}) DIV {share.denominator}"
    earlier = f"sum(count) OVER (PARTITION BY {group} ORDER BY bucket) - count"
    buckets = (
        drawn.groupBy(group, "bucket")
        .count()
        .selectExpr("*", f"{wanted} - ({earlier}) AS last_place")
    )
    return (
        drawn.join(buckets.filter("last_place BETWEEN 1 AND count"), [group, "bucket"])
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {group}, bucket ORDER BY ticket) AS place",
        )
        .filter("place = last_place")
        .selectExpr(group, "ticket AS last_ticket")
    )


class SeededShuffle:
    """The shuffled order of ``rows``, which must be unique in ``keys``.

    ``stratum`` is an expression from 0 to ``n_strata - 1``; lower strata come first in the order.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        seed: int,
        stratum: str = "0",
        n_strata: int = 1,
    ):
        bits = _get_bucket_bits(rows)
        self._rows = rows
        self._ticket = ticket(keys, seed, stratum)
        self._bucket = f"int(shiftleft({stratum}, {bits}) + shiftright({self._ticket}['leading'], {63 - bits}))"

        counted = rows.groupBy(F.expr(f"{self._bucket} AS bucket")).count().toArrow()
        sizes = np.zeros(n_strata << bits, dtype=np.int64)
        sizes[counted["bucket"].to_numpy()] = counted["count"].to_numpy()
        self._starts = np.cumsum(sizes) - sizes
        self.stratum_sizes: list[int] = sizes.reshape(n_strata, -1).sum(axis=1).tolist()

    def position(self) -> str:
        """A window expression for each row's place in the order, from 0."""
        within_bucket = (
            f"row_number() OVER (PARTITION BY {self._bucket} ORDER BY {self._ticket})"
        )
        return f"({literals.long_array(self._starts)}[{self._bucket}] + {within_bucket} - 1)"

    def is_among_first(self, how_many: Callable[[int], int]) -> str:
        """A predicate for the first ``how_many(n)`` of the ``n`` rows.

        It compares tickets with the last one drawn, so it needs no shuffle and applies to any
        table that has the keys.
        """
        last = how_many(sum(self.stratum_sizes)) - 1
        if last < 0:
            return "false"
        bucket = int(np.searchsorted(self._starts, last, side="right")) - 1
        (drawn,) = (
            self._rows.filter(f"{self._bucket} = {bucket}")
            .selectExpr(f"{self._ticket} AS ticket", f"{self.position()} AS position")
            .filter(f"position = {last}")
            .collect()
        )
        fields = ", ".join(
            f"'{name}', {value}L" for name, value in drawn.ticket.asDict().items()
        )
        return f"({self._ticket} <= named_struct({fields}))"
