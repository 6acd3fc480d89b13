"""Domain-independent DataFrame operators: joins, ranking, statistics and graph algorithms."""
