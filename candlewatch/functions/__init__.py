"""Column-expression helpers: division and finiteness rules, time conversions, ranking."""
