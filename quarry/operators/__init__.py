"""DataFrame operators: relational steps, ranking, joins, statistics, pairs."""
