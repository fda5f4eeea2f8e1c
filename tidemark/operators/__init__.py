"""DataFrame -> DataFrame operators: relational, joins, aggregates, windows,
ordering, set operations, sequences, forecasting and user functions."""
