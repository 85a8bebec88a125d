"""Column expressions: field parsing for observation, station and pair lines,
and small helpers for text, paths and key buckets.  All are built from
Spark's own functions, so they run inside the JVM's generated code."""

from isobar.functions import observations, pairs, text

__all__ = ["observations", "pairs", "text"]
