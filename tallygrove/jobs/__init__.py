"""Batch job entry points. Each takes its inputs and an output directory, and writes versioned tables there."""
