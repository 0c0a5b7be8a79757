"""Table readers and writers, data layout and the deterministic generator."""
