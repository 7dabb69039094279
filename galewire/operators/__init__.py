"""Domain-independent DataFrame operators: joins, graph algorithms and rankings."""
