"""DataFrame-to-DataFrame operators: quality, quantiles, profiling, flows,
country mapping, ranking and splitting, models and metrics, sketches."""
