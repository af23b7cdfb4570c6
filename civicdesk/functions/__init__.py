"""Column-level building blocks: lenient parsing, JSON shapes, filters, clocks."""
