"""General-purpose table operators: temporal joins, subtotals, diffs, quantiles and JSON profiling."""
