"""DataFrame operators: cleaning, sampling, joins, metrics and reports."""
