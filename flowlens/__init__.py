"""flowlens: Spark-native analytics for origin-to-destination records.

The library works on tables of migration records (one row per movement from an
origin country to a destination country) and offers:

* data quality: null, duplicate and IQR-outlier quarantines, the clean table;
* profiling: moments, quantiles, correlations, histograms and grids;
* flow analysis: corridor volumes, growth over years, country name mapping;
* modelling: a rule-based label, an exact reproducible split and a
  logistic-regression classifier with stored, reloadable models;
* streaming versions of the quality and flow counters.

Every operator takes Spark DataFrames and column names and returns a lazy
DataFrame, so Catalyst plans the whole query from scan to sink.
"""

__version__ = "0.1.0"
