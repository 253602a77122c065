"""Query plan building blocks shared by the operators: snapshots, skew-tolerant joins, and ranking."""
