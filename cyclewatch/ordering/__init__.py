"""Window functions and exact percentiles for groups of any size, including those too large for a single task."""

from cyclewatch.ordering.blocks import MAX_GROUP_ROWS, GroupSizes, measure_groups
from cyclewatch.ordering.ordered import (
    POSITION,
    Ordered,
    helper_column,
    series_operator,
)
from cyclewatch.ordering.quantiles import describe, quantiles, with_quantiles
from cyclewatch.ordering.scans import (
    first_value,
    group_total,
    position,
    previous,
    previous_where,
    running_max,
    running_sum,
)

__all__ = [
    "MAX_GROUP_ROWS",
    "POSITION",
    "GroupSizes",
    "Ordered",
    "describe",
    "first_value",
    "group_total",
    "helper_column",
    "measure_groups",
    "position",
    "previous",
    "previous_where",
    "quantiles",
    "running_max",
    "running_sum",
    "series_operator",
    "with_quantiles",
]
