"""Table operators: the fraud rule, skew-safe running aggregates, window
aggregates, window joins, lateness and bounded-memory sketches."""
