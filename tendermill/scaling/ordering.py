"""Running totals, row numbers and lag values over groups of any size.

A window function processes each group in a single task. This module instead range-partitions the rows into
blocks, splitting large groups across tasks. Window functions run within each block, and the few groups that
cross a block boundary are corrected with aggregates carried over from the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tendermill.storage.scratch import materialize

# One task handles a group of this many rows in well under a second.
UNSPLIT_GROUP_ROWS = 100_000

_GROUP, _BLOCK = "_group", "_block"


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 if there are no rows."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups. Create with ``of``, add columns, then read the result from ``rows``."""

    _rows: DataFrame
    _window: WindowSpec
    _order: Sequence[str]
    _is_split: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        largest: int | None = None,
    ) -> Self:
        """Group rows by ``keys`` (empty for a global ordering) and sort them by ``order_by``, which must be unique.

        ``largest`` is a known upper bound on group size. If it is small enough, groups are not split.
        """
        if keys and largest is not None and largest <= UNSPLIT_GROUP_ROWS:
            return cls(
                df, Window.partitionBy(*keys).orderBy(*order_by), order_by, False
            )
        blocks = df.repartitionByRange(*keys, *order_by).withColumns(
            {
                _GROUP: F.struct(*keys) if keys else F.lit(0),
                _BLOCK: F.spark_partition_id(),
            }
        )
        # Range boundaries are sampled, so materialize the blocks to keep them consistent across reads.
        return cls(
            materialize(blocks),
            Window.partitionBy(_GROUP, _BLOCK).orderBy(*order_by),
            order_by,
            True,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal group and block columns."""
        return self._rows.drop(_GROUP, _BLOCK)

    def with_running_totals(self, **amounts: Column) -> Self:
        """Add a per-group running total of each non-null amount, including the current row."""
        cumulative_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._extend(
            within_block={
                name: F.sum(amount).over(cumulative_window)
                for name, amount in amounts.items()
            },
            per_block={name: F.sum(amount) for name, amount in amounts.items()},
            across_blocks=F.sum,
            combine=lambda local_total, offset: local_total
            + F.coalesce(offset, F.lit(0)),
        )

    def with_row_number(self, name: str) -> Self:
        """Add a 1-based row number within each group, as a 64-bit integer."""
        return self.with_running_totals(**{name: F.lit(1)})

    def with_previous(self, name: str, columns: Sequence[str]) -> Self:
        """Add a struct of ``columns`` from the previous row in the group, or null for the first row."""
        values = F.struct(*columns)
        return self._extend(
            within_block={name: F.lag(values).over(self._window)},
            per_block={name: F.max_by(values, F.struct(*self._order))},
            across_blocks=F.last,
            combine=F.coalesce,
        )

    def _extend(
        self,
        within_block: Mapping[str, Column],
        per_block: Mapping[str, Column],
        across_blocks: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        local_results = self._rows.withColumns(dict(within_block))
        if not self._is_split:
            return replace(self, _rows=local_results)

        preceding_blocks = (
            Window.partitionBy(_GROUP)
            .orderBy(_BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover = F.struct(
            *(
                across_blocks(name).over(preceding_blocks).alias(name)
                for name in per_block
            )
        )
        block_carryovers = (
            self._rows.groupBy(_GROUP, _BLOCK)
            .agg(*(agg_expr.alias(name) for name, agg_expr in per_block.items()))
            .select(
                _GROUP,
                _BLOCK,
                F.when(F.count("*").over(preceding_blocks) > 0, carryover).alias(
                    "_carried"
                ),
            )
            .filter(F.col("_carried").isNotNull())
        )
        # Safe to broadcast: at most one group continues into each block, so there are fewer rows than shuffle partitions.
        joined = local_results.join(
            F.broadcast(block_carryovers), [_GROUP, _BLOCK], "left"
        )
        combined = {
            name: combine(F.col(name), F.col("_carried")[name]) for name in per_block
        }
        return replace(self, _rows=joined.withColumns(combined).drop("_carried"))
