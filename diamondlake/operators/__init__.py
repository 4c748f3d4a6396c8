"""DataFrame operators: deduplication, cleaning, run expectancy, the two-K rule, leaders, checks."""
