"""Table I/O for raw inputs, declared outputs and scratch storage."""
