"""Window functions that can be computed block by block.

Each is an ordinary window function plus the logic to continue it across block boundaries: a summary
of every block, a carry computed from the other blocks' summaries, and a merge step that applies it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


class Scan(NamedTuple):
    """A window function decomposed into per-block and cross-block steps.

    `local(window, order)` computes the value within a block. `summary(order)` aggregates a block.
    `carry(summary, summary_window)` computes what other blocks contribute, or null if nothing.
    `merge(carry, local)` computes the value over the whole group for rows where
    `needs_carry(window)` is true; for all other rows the local value is already correct.
    """

    local: Callable[[WindowSpec, Column], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    needs_carry: Callable[[WindowSpec], Column] = lambda _: F.lit(True)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_carry(carry: Column, local: Column) -> Column:
    return local + F.coalesce(carry, F.lit(0))


def previous(value: Column) -> Scan:
    """Return a scan for `value` in the previous row, or null in the first row."""
    return Scan(
        local=lambda window, _: F.lag(value).over(window),
        summary=lambda order: F.max_by(value, order),
        carry=lambda summary, summary_window: F.lag(summary).over(summary_window),
        merge=lambda carry, _: carry,
        needs_carry=lambda window: F.row_number().over(window) == 1,
    )


def previous_where(condition: Column, value: Column) -> Scan:
    """Return a scan for `value`, even if null, in the last preceding row that matches `condition`."""

    def last_matching_value(order: Column) -> Column:
        return F.max_by(value, F.when(condition, order))

    return Scan(
        local=lambda window, order: last_matching_value(order).over(before(window)),
        summary=lambda order: F.when(
            F.bool_or(condition), F.struct(last_matching_value(order).alias("value"))
        ),
        carry=lambda summary, summary_window: F.last(summary, ignorenulls=True).over(
            before(summary_window)
        ),
        merge=lambda carry, _: carry["value"],
        needs_carry=lambda window: F.count_if(condition).over(before(window)) == 0,
    )


def first_value(value: Column) -> Scan:
    """Return a scan for `value`, even if null, in the group's first row."""
    return Scan(
        local=lambda window, _: F.first(value).over(cumulative_window(window)),
        summary=lambda order: F.min_by(value, order),
        carry=lambda summary, summary_window: F.first(
            F.struct(summary.alias("value"))
        ).over(before(summary_window)),
        merge=lambda carry, local: F.when(carry.isNull(), local).otherwise(
            carry["value"]
        ),
    )


def position() -> Scan:
    """Return a scan for the zero-based row index within the group."""
    return Scan(
        local=lambda window, _: F.row_number().over(window).cast("long") - 1,
        summary=lambda _: F.count(F.lit(1)),
        carry=lambda summary, summary_window: F.sum(summary).over(
            before(summary_window)
        ),
        merge=_add_carry,
    )


def running_sum(value: Column) -> Scan:
    """Return a scan for the sum of `value` up to and including the current row. `value` must not be null."""
    return Scan(
        local=lambda window, _: F.sum(value).over(cumulative_window(window)),
        summary=lambda _: F.sum(value),
        carry=lambda summary, summary_window: F.sum(summary).over(
            before(summary_window)
        ),
        merge=_add_carry,
    )


def running_max(value: Column) -> Scan:
    """Return a scan for the maximum non-null `value` up to and including the current row."""
    return Scan(
        local=lambda window, _: F.max(value).over(cumulative_window(window)),
        summary=lambda _: F.max(value),
        carry=lambda summary, summary_window: F.max(summary).over(
            before(summary_window)
        ),
        merge=lambda carry, local: F.greatest(carry, local),
    )


def group_total(value: Column) -> Scan:
    """Return a scan for the sum of `value` over the whole group. `value` must not be null."""

    def total_if_split(summary: Column, summary_window: WindowSpec) -> Column:
        return F.when(
            F.count(summary).over(unbounded_window(summary_window)) > 1,
            F.sum(summary).over(unbounded_window(summary_window)),
        )

    return Scan(
        local=lambda window, _: F.sum(value).over(unbounded_window(window)),
        summary=lambda _: F.sum(value),
        carry=total_if_split,
        merge=lambda carry, local: F.coalesce(carry, local),
    )
