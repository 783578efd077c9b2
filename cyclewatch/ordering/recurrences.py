"""Row-by-row recurrences, rewritten as running sums so that they run in parallel without Python UDFs."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import integer_divide
from cyclewatch.ordering.ordered import BLOCK, POSITION, Ordered, helper_column
from cyclewatch.ordering.scans import before, cumulative_window

# The minimum weight used within a stripe: far below double precision, well above underflow.
_MIN_WEIGHT = 1e-250
_MAX_STRIPE_ROWS = 2**40

_SUM, _CARRY, _PART, _START = map(helper_column, ("sum", "carry", "part", "start"))
_STRIPE, _WEIGHT = map(helper_column, ("stripe", "weight"))


class Count:
    """Running integer sum `s[t] = s[t-1] + value[t]`, exact up to 2**53."""

    def __init__(self, value: Column) -> None:
        self.value = value
        self.stripe = F.lit(0).cast("long")
        self.weight = F.lit(1.0)
        self.fading = F.lit(0.0)

    def added_to(self, ordered: Ordered, name: str, carry_in: Column) -> Ordered:
        return ordered.with_columns(
            {
                name: F.sum(self.value + carry_in.cast("long")).over(
                    cumulative_window(ordered.window())
                )
            }
        )


class DecayedSum:
    """Exponentially decayed sum `s[t] = decay * s[t-1] + value[t]`, where `decay` is constant within a group.

    With weights `w[t] = decay ** (end - t)`, `s[t]` is the running sum of `w * value` divided by
    `w[t]`. Weights would underflow over a long group, so positions are divided into stripes, each with
    its own `end` and as long as `_MIN_WEIGHT` allows. A row also needs the total of the previous
    stripe. Older values have decayed by more than that factor and are negligible in double precision.
    """

    def __init__(self, value: Column, decay: Column) -> None:
        rows_to_min_weight = F.try_divide(F.lit(math.log(_MIN_WEIGHT)), F.log(decay))
        row_index = F.col(POSITION)
        stripe_rows = F.ceil(
            F.least(rows_to_min_weight, F.lit(float(_MAX_STRIPE_ROWS)))
        )
        self.value = value
        self.stripe = integer_divide(row_index, stripe_rows)
        self.weight = F.pow(decay, stripe_rows - 1 - row_index % stripe_rows)
        self.fading = F.pow(decay, stripe_rows)

    def added_to(self, ordered: Ordered, name: str, carry_in: Column) -> Ordered:
        weighted = ordered.with_columns({_STRIPE: self.stripe, _WEIGHT: self.weight})
        weighted = weighted.with_columns(
            {_PART: self.value * F.col(_WEIGHT) + carry_in}
        )
        stripe_running_sum = F.sum(_PART).over(
            cumulative_window(ordered.window([_STRIPE]))
        )
        previous_stripe_sum = F.sum(_PART).over(
            Window.partitionBy(*ordered.partition).orderBy(_STRIPE).rangeBetween(-1, -1)
        )
        total = (
            stripe_running_sum
            + F.coalesce(previous_stripe_sum, F.lit(0.0)) * self.fading
        )
        return weighted.with_columns({name: total / F.col(_WEIGHT)}).drop(
            _PART, _STRIPE, _WEIGHT
        )


def running_sums(ordered: Ordered, sums: Mapping[str, Count | DecayedSum]) -> Ordered:
    """Add a column per running sum, starting from 0 in each group. The sums must not depend on each other.

    Split groups need only one aggregation pass and one join for their carries, regardless of the number of sums.
    """
    result = ordered.numbered().for_windows()
    carry_ins = dict.fromkeys(sums, F.lit(0.0))
    if ordered.is_cut:
        result = result.with_carries(_compute_block_carries(result, sums))
        is_block_start = F.col(POSITION) == F.col(_START)
        carry_ins = {
            name: F.coalesce(F.when(is_block_start, F.col(_CARRY + name)), F.lit(0.0))
            for name in sums
        }
    for name, recurrence in sums.items():
        result = recurrence.added_to(result, name, carry_ins[name]).drop(_CARRY + name)
    return result.drop(_START)


def _compute_block_carries(
    ordered: Ordered, sums: Mapping[str, Count | DecayedSum]
) -> DataFrame:
    """Return each block's start position and, for each sum, the weighted total carried in from preceding rows."""
    stripes = {_STRIPE + name: recurrence.stripe for name, recurrence in sums.items()}
    grouped = ordered.rows.withColumns(stripes).groupBy(*ordered.partition, *stripes)

    def build_contributions(name: str) -> list[Column]:
        """Emit a partial sum for later blocks in its stripe, and a decayed copy with a null block for the next stripe."""
        total = F.sum(sums[name].value * sums[name].weight)
        stripe = F.col(_STRIPE + name)
        entries = (stripe, F.col(BLOCK), total), (
            stripe + 1,
            F.lit(None),
            total * F.max(sums[name].fading),
        )
        return [
            F.struct(
                F.lit(name).alias(_SUM),
                target_stripe.alias(_STRIPE),
                block.alias(BLOCK),
                partial_sum.alias(_PART),
            )
            for target_stripe, block, partial_sum in entries
        ]

    contribution_array = F.array(
        *(contribution for name in sums for contribution in build_contributions(name))
    ).alias(_PART)
    contributions = grouped.agg(
        F.min(POSITION).alias(_START), contribution_array
    ).select(*ordered.keys, _START, F.inline(_PART))
    if len(sums) > 1:
        # Short stripes also fragment the partial sums of long stripes. Re-aggregate to keep the window small.
        contributions = contributions.groupBy(*ordered.partition, _SUM, _STRIPE)
        contributions = contributions.agg(
            F.min(_START).alias(_START), F.sum(_PART).alias(_PART)
        )
    preceding_window = before(
        Window.partitionBy(*ordered.keys, _SUM, _STRIPE).orderBy(
            F.asc_nulls_first(BLOCK)
        )
    )
    carries = contributions.withColumn(
        _CARRY, F.sum(_PART).over(preceding_window)
    ).where(F.col(BLOCK).isNotNull())
    first_carries = (
        F.min_by(_CARRY, F.when(F.col(_SUM) == name, F.col(_START))).alias(
            _CARRY + name
        )
        for name in sums
    )
    return carries.groupBy(*ordered.partition).agg(
        F.min(_START).alias(_START), *first_carries
    )


def floored_sum(
    ordered: Ordered, name: str, increment: Column, within: Sequence[str] = ()
) -> Ordered:
    """Add the CUSUM `s[t] = max(0, s[t-1] + increment[t])`, starting from 0 in each group or `within` subgroup.

    This equals the running sum of the increments minus its running minimum (Page, 1954). For a block
    that starts at level `c` instead of 0, it is the greater of that value and `c` plus the running sum.
    """
    window = cumulative_window(ordered.window(within))
    running_min = F.least(F.min(_PART).over(window), F.lit(0.0))
    summed = ordered.for_windows().with_columns({_PART: F.sum(increment).over(window)})
    local = summed.with_columns({name: F.col(_PART) - running_min})
    if not ordered.is_cut:
        return local.drop(_PART)

    summaries = local.summarize_blocks(
        within,
        {
            "total": lambda order: F.max_by(_PART, order),
            "level": lambda order: F.max_by(name, order),
        },
    )
    summary_window = ordered.across_blocks(within)
    summaries = summaries.withColumn(
        "walk", F.sum("total").over(cumulative_window(summary_window))
    )
    anchor = F.max_by(F.struct("level", "walk"), F.col("level") - F.col("walk")).over(
        cumulative_window(summary_window)
    )
    summaries = summaries.withColumn(
        "closing", anchor["level"] + (F.col("walk") - anchor["walk"])
    )
    carries = summaries.select(
        *ordered.partition, *within, F.lag("closing").over(summary_window).alias(_CARRY)
    )
    merged = F.greatest(F.col(name), F.col(_CARRY) + F.col(_PART))
    return (
        local.with_carries(carries, within)
        .with_columns({name: merged})
        .drop(_CARRY, _PART)
    )
