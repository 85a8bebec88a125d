"""DataFrame-to-DataFrame operators: records, stations, joins, metrics,
ordering and pairs.  Each takes and returns a DataFrame and adds no action."""
