"""DataFrame operators: scaling, ordering, joins, cleaning, profiling, time grids."""
