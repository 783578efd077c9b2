"""A grouped, ordered DataFrame with skew-safe window operations.

`Window.partitionBy(series)` sends a whole series to one task. `Ordered` checks the group sizes
first. If every group fits in a task, its methods use plain windows. Otherwise, groups are split into
blocks and the windows run per block. State crosses block boundaries in one of two ways: as a carry
computed from one summary row per block, or as overlap rows copied from just before the block.
Both give the same results as a plain window. Blocks are shuffled once and stored in buckets, so
neither computing the carries nor running later windows shuffles the rows again.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import integer_divide
from cyclewatch.ordering.blocks import (
    GroupSizes,
    assign_blocks,
    find_oversized_groups,
    measure_groups,
    order_key,
    split_by_group_keys,
)
from cyclewatch.ordering.scans import Scan, position, unbounded_window
from cyclewatch.schema import SEQ, SERIES, require_columns
from cyclewatch.workspace import store, store_bucketed

_HELPER_PREFIX = "__cw_"

# Maximum number of overlap rows passed to a block as one carry, and of subgroup carries to broadcast.
_MAX_LEAD_ROWS = 256
_MAX_BROADCAST_CARRIES = 1_000_000

TrailingWindow = Callable[[int | Column], WindowSpec]


def helper_column(name: str) -> str:
    """Return the name of a helper column, which operators share and `Ordered.frame` drops."""
    return _HELPER_PREFIX + name


BLOCK = helper_column("block")
BLOCKS = helper_column("blocks")
POSITION = helper_column("position")
_LEAD, _EDGE, _IS_OWN = map(helper_column, ("lead", "edge", "is_own"))


@dataclass(frozen=True)
class Ordered:
    """`rows` grouped by `keys` and ordered by `order`.

    Key and order columns are never null, and together they uniquely identify a row. `windowed` means
    the rows are the output of a window: already partitioned, but expensive to recompute.
    `dealt` means they are split into blocks and hash-partitioned by block into `sizes.tasks` partitions.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sizes: GroupSizes
    windowed: bool = False
    dealt: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = (SERIES,),
        order: Sequence[str] = (SEQ,),
        bound: GroupSizes | None = None,
    ) -> Ordered:
        """Measure the groups and split them if needed. Measuring is skipped if a known upper `bound` fits."""
        require_columns(df.columns, [*keys, *order], "Ordering rows")
        if bound and bound.fits:
            return cls(df, tuple(keys), tuple(order), bound._replace(is_exact=False))
        sizes = measure_groups(df, keys)
        if not sizes.fits:
            df = assign_blocks(df, BLOCK, keys, order, sizes)
        return cls(df, tuple(keys), tuple(order), sizes)

    @property
    def is_cut(self) -> bool:
        return not self.sizes.fits

    @property
    def columns(self) -> list[str]:
        return self.rows.columns

    @property
    def frame(self) -> DataFrame:
        """The DataFrame without helper columns."""
        return self.rows.drop(*self._helpers())

    @property
    def partition(self) -> list[str]:
        """The window partition columns. Each partition is small enough for one task."""
        return [*self.keys, BLOCK] if self.is_cut else list(self.keys)

    def window(self, within: Sequence[str] = ()) -> WindowSpec:
        """Return the ordered window over one block, or over a whole group if groups are not split."""
        return Window.partitionBy(*self.partition, *within).orderBy(*self.order)

    def _helpers(self) -> list[str]:
        return [name for name in self.columns if name.startswith(_HELPER_PREFIX)]

    def with_rows(self, df: DataFrame) -> Ordered:
        """Return a copy backed by `df`, which has the same rows and blocks but may have different columns."""
        return replace(self, rows=df)

    def with_columns(self, columns: Mapping[str, Column]) -> Ordered:
        return self.with_rows(self.rows.withColumns(dict(columns)))

    def drop(self, *columns: str) -> Ordered:
        return self.with_rows(self.rows.drop(*columns))

    def select(self, *columns: str) -> Ordered:
        """Select `columns` along with the key, order and helper columns."""
        return self.with_rows(
            self.rows.select(
                *dict.fromkeys([*self.keys, *self.order, *columns, *self._helpers()])
            )
        )

    def where(self, condition: Column) -> Ordered:
        """Filter the rows and drop the helper columns that this invalidates, such as positions."""
        stale_cols = [name for name in self._helpers() if name != BLOCK]
        return self.with_rows(self.rows.where(condition).drop(*stale_cols))

    def stored(self, label: str) -> Ordered:
        """Materialize the rows, preserving any hash partitioning by block."""
        if not self.dealt:
            return replace(self, rows=store(self.rows, label), windowed=False)
        df = store_bucketed(
            self.rows, label, self.sizes.tasks, self.partition, self.order
        )
        return replace(self, rows=df, windowed=False)

    def stored_if_cut(self, label: str) -> Ordered:
        """Materialize if groups are split. Call after expensive steps, as each later carry rereads the rows."""
        return self.stored(label) if self.is_cut else self

    def by_length(self, operator: Callable[[Ordered], Ordered]) -> Ordered:
        """Apply a per-group `operator` so that only oversized groups incur the overhead of splitting."""
        if not self.is_cut or 2 * self.sizes.longest > self.sizes.total:
            return operator(self)
        oversized = find_oversized_groups(self.rows, self.keys, self.sizes.limit)
        small_df, large_df = split_by_group_keys(self.rows, self.keys, oversized)
        bound = self.sizes._replace(longest=self.sizes.limit, is_exact=False)
        small_result = operator(
            Ordered(small_df.drop(BLOCK), self.keys, self.order, bound)
        )
        # Oversized groups take several passes; each would otherwise launch as many tasks as the whole table needs.
        large_sizes = self.sizes._replace(
            total=oversized.agg(F.sum("count")).first()[0] or 0
        )
        large_result = operator(Ordered(large_df, self.keys, self.order, large_sizes))
        return replace(large_result, sizes=self.sizes).with_more(
            small_result.rows.withColumn(BLOCK, F.lit(0))
        )

    def with_more(self, df: DataFrame) -> Ordered:
        """Union with `df` by name, filling missing columns with nulls."""
        return replace(
            self, rows=self.rows.unionByName(df, allowMissingColumns=True), dealt=False
        )

    def _hashed(self) -> Ordered:
        return replace(
            self,
            rows=self.rows.repartition(self.sizes.tasks, *self.partition),
            dealt=self.is_cut,
        )

    def for_windows(self) -> Ordered:
        """Repartition as needed so that task size does not grow with the table. Call this before using `window`."""
        if self.is_cut:
            partitioned = self if self.dealt else self._hashed().stored("blocks")
        elif self.windowed:
            partitioned = self
        elif self.sizes.hash_unevenly:
            partitioned = self.with_rows(
                self.rows.repartitionByRange(self.sizes.tasks, *self.keys)
            )
        else:
            partitioned = (
                self._hashed() if self.sizes.tasks > self.sizes.cores else self
            )
        return replace(partitioned, windowed=True)

    def scan(self, scans: Mapping[str, Scan], within: Sequence[str] = ()) -> Ordered:
        """Add a column per scan, computed over each group or over the subgroups defined by `within`."""
        within = [name for name in within if name not in self.keys]
        window = self.window(within)
        local_exprs = {
            name: scan.local(window, order_key(self.order))
            for name, scan in scans.items()
        }
        if not self.is_cut:
            return self.for_windows().with_columns(local_exprs)

        carry_cols = {name: helper_column(f"carry_{name}") for name in scans}
        source = self.for_windows()
        summaries = source.summarize_blocks(
            within, {name: scan.summary for name, scan in scans.items()}
        )
        summary_window = self.across_blocks(within)
        carries = summaries.select(
            *self.partition,
            *within,
            *(
                scan.carry(F.col(name), summary_window).alias(carry_cols[name])
                for name, scan in scans.items()
            ),
        )
        needs_carry_cols = {
            name: helper_column(f"needs_carry_{name}") for name in scans
        }
        local_exprs |= {
            needs_carry_cols[name]: scan.needs_carry(window)
            for name, scan in scans.items()
        }
        merged_exprs = {
            name: F.when(
                F.col(needs_carry_cols[name]),
                scan.merge(F.col(carry_cols[name]), F.col(name)),
            ).otherwise(F.col(name))
            for name, scan in scans.items()
        }
        result = (
            source.with_columns(local_exprs)
            .with_carries(carries, within)
            .with_columns(merged_exprs)
        )
        return result.drop(*carry_cols.values(), *needs_carry_cols.values())

    def summarize_blocks(
        self, within: Sequence[str], summaries: Mapping[str, Callable[[Column], Column]]
    ) -> DataFrame:
        """Aggregate to one row per block. Each summary takes the sort key and returns an aggregate expression."""
        aggregates = [
            summary(order_key(self.order)).alias(name)
            for name, summary in summaries.items()
        ]
        return self.rows.groupBy(*self.partition, *within).agg(*aggregates)

    def across_blocks(self, within: Sequence[str] = ()) -> WindowSpec:
        """Return the window over a group's block summaries."""
        return Window.partitionBy(*self.keys, *within).orderBy(BLOCK)

    def with_carries(self, carries: DataFrame, within: Sequence[str] = ()) -> Ordered:
        """Join one row of carries to each block. The carries are materialized so that Spark knows their size."""
        join_keys = [*self.partition, *within]
        non_null_carries = carries.dropna(
            how="all",
            subset=[name for name in carries.columns if name not in join_keys],
        )
        non_null_carries = store(non_null_carries, "carries")
        # Without a broadcast, the extra join keys would force one shuffle here and another for the next window.
        if (
            within
            and self.sizes.tasks > self.sizes.cores
            and non_null_carries.count() <= _MAX_BROADCAST_CARRIES
        ):
            non_null_carries = F.broadcast(non_null_carries)
        joined = self.rows.join(non_null_carries, join_keys, "left")
        return self.with_rows(
            joined.select(*dict.fromkeys([*self.columns, *joined.columns]))
        )

    def numbered(self) -> Ordered:
        """Add the helper column `POSITION`, a zero-based row index within each group, if it is missing."""
        return self if POSITION in self.columns else self.scan({POSITION: position()})

    def sliding(
        self,
        lookback: int | Column,
        compute: Callable[[DataFrame, TrailingWindow], DataFrame],
    ) -> Ordered:
        """Add columns that depend on the current row and at most `lookback` preceding rows.

        `compute(df, trailing)` adds them, where `trailing(n)` is the window over the last `n` rows.
        `lookback` and `n` may be columns that are constant within a group.
        """
        source = (
            self.numbered() if self.is_cut or isinstance(lookback, Column) else self
        )
        if not self.is_cut:
            source = source.for_windows()
            return source.with_rows(compute(source.rows, self._trailing))

        max_lookback = (
            (source.rows.agg(F.max(lookback)).first()[0] or 0)
            if isinstance(lookback, Column)
            else lookback
        )
        can_reuse_blocks = source.dealt and max_lookback <= min(
            _MAX_LEAD_ROWS, self.sizes.block_rows
        )
        overlapping = (
            source._with_leads(max_lookback)
            if can_reuse_blocks
            else source._recut(lookback)
        ).for_windows()
        return overlapping.with_rows(
            compute(overlapping.rows, self._trailing)
            .where(F.col(_IS_OWN))
            .drop(_IS_OWN)
        )

    def _with_leads(self, lookback: int) -> Ordered:
        """Prepend copies of the `lookback` preceding rows to each block, passed as a carry so no other rows are shuffled."""
        row_index = F.col(POSITION)
        boundary = F.col(_EDGE)
        overlap = F.col(_LEAD)
        copied_cols = [name for name in self.columns if name not in self.partition]
        with_block_end = self.with_columns(
            {_EDGE: F.max(row_index).over(unbounded_window(self.window()))}
        )
        tail = F.collect_list(
            F.when(row_index > boundary - lookback, F.struct(*copied_cols))
        )
        tails = with_block_end.summarize_blocks(
            (), {_LEAD: lambda _: tail, _EDGE: lambda _: F.min(row_index)}
        )
        # Blocks may be small after a filter, but each has at least one row, so `lookback` blocks are enough.
        preceding_rows = F.flatten(
            F.collect_list(overlap).over(
                self.across_blocks().rowsBetween(-max(lookback, 1), -1)
            )
        )
        overlaps = tails.withColumn(_LEAD, preceding_rows)
        overlaps = overlaps.withColumn(
            _LEAD, F.filter(overlap, lambda row: row[POSITION] >= boundary - lookback)
        )

        exploded = F.explode_outer(
            F.when(row_index == boundary, F.array_append(overlap, F.lit(None)))
        )
        overlapping = self.with_carries(overlaps).with_columns({_LEAD: exploded})
        values = {
            name: F.when(overlap.isNull(), F.col(name)).otherwise(overlap[name])
            for name in copied_cols
        }
        return overlapping.with_columns(values | {_IS_OWN: overlap.isNull()}).drop(
            _LEAD, _EDGE
        )

    def _recut(self, lookback: int | Column) -> Ordered:
        """Re-split by position into blocks of at least `lookback` rows, so each row is copied to at most one other block."""
        block_rows = F.greatest(F.lit(lookback), F.lit(self.sizes.block_rows))
        primary_block = integer_divide(F.col(POSITION), block_rows)
        last_block = integer_divide(
            F.least(F.col(POSITION) + lookback, F.lit(self.sizes.longest)), block_rows
        )
        overlapping = self.with_columns(
            {BLOCK: F.explode(F.sequence(primary_block, last_block))}
        )._hashed()
        return overlapping.with_columns({_IS_OWN: F.col(BLOCK) == primary_block})

    def _trailing(self, count: int | Column) -> WindowSpec:
        if isinstance(count, int):
            return self.window().rowsBetween(1 - count, Window.currentRow)
        # Frame bounds must be literals, so scale the positions so that `count` rows span one unit.
        return (
            Window.partitionBy(*self.partition)
            .orderBy(F.col(POSITION) / (count - 0.5))
            .rangeBetween(-1, 0)
        )

    def attach(
        self,
        lookup: DataFrame,
        join_keys: Sequence[str],
        block_index: DataFrame | None = None,
    ) -> Ordered:
        return replace(
            self,
            rows=attach(self.rows, lookup, join_keys, block_index),
            dealt=self.dealt and tuple(join_keys) == self.keys,
        )


def attach(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    block_index: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table that is unique on `join_keys`. If groups are split, the block ID salts the join.

    Passing a `block_index` that lists the `BLOCKS` containing each key avoids an extra pass over `df`.
    """
    if BLOCK not in df.columns:
        return df.join(lookup, list(join_keys), "left")
    has_block_index = block_index is not None and BLOCKS in block_index.columns
    key_blocks = (
        block_index.withColumn(BLOCK, F.explode(BLOCKS)) if has_block_index else df
    )
    salted_lookup = (
        key_blocks.select(*join_keys, BLOCK).distinct().join(lookup, list(join_keys))
    )
    return df.join(store(salted_lookup, "lookup"), [*join_keys, BLOCK], "left")


def series_operator(operator: Callable[..., Any]) -> Callable[..., Any]:
    """Decorate an operator on `Ordered` readings so that it can also accept and return a DataFrame.

    Passing `Ordered` between operators measures the series only once and reuses the shuffle.
    """

    @functools.wraps(operator)
    def wrapper(readings: DataFrame | Ordered, *args: Any, **kwargs: Any) -> Any:
        if isinstance(readings, Ordered):
            return operator(readings, *args, **kwargs)
        result = operator(Ordered.of(readings), *args, **kwargs)
        return result.frame if isinstance(result, Ordered) else result

    return wrapper
