"""Generic table operators.

They take column names and know nothing about hospitals; the reports in
``wardlens.plans`` bind them to the encounter schema. Each returns a lazy
``DataFrame``; none collects to the driver.
"""

from wardlens.operators.filters import filter_equals, filter_in, filter_period, validate_period
from wardlens.operators.aggregate import (
    aggregate_by,
    aggregate_where,
    per_period_rate,
    rate_by,
    ratio_of_totals,
    column_totals,
    complete_domain,
    count_by,
    mean_by,
    measures_to_rows,
    pivot_counts,
    rate,
    ratio,
    sum_by,
    summarize,
    value_counts,
)
from wardlens.operators.ranking import arg_max, flag_top_n, order_by_domain, share_of_total, sort_by, top_k
from wardlens.operators.prepare import (
    clean_amount,
    clean_flag,
    label_by_edges,
    label_by_ranges,
    normalize_labels,
    parse_timestamps,
    with_calendar,
)
from wardlens.operators.present import compare_to_target, format_measures, scale_measures, shape_report

__all__ = [
    "aggregate_by",
    "aggregate_where",
    "clean_amount",
    "clean_flag",
    "label_by_edges",
    "label_by_ranges",
    "normalize_labels",
    "parse_timestamps",
    "per_period_rate",
    "rate_by",
    "ratio_of_totals",
    "with_calendar",
    "arg_max",
    "column_totals",
    "compare_to_target",
    "complete_domain",
    "count_by",
    "filter_equals",
    "filter_in",
    "filter_period",
    "flag_top_n",
    "format_measures",
    "mean_by",
    "measures_to_rows",
    "order_by_domain",
    "pivot_counts",
    "rate",
    "ratio",
    "scale_measures",
    "shape_report",
    "share_of_total",
    "sort_by",
    "sum_by",
    "summarize",
    "top_k",
    "validate_period",
    "value_counts",
]
