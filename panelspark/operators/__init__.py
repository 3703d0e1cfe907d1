"""DataFrame operators: reshapes, joins, de-duplication, panel windows, statistics, estimators."""
