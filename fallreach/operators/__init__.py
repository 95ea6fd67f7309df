"""General DataFrame operators: spatial joins, skew-safe joins and rankings, graph algorithms."""
