"""Fixed-size, mergeable sketches for approximate aggregation."""

# 2**14 registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14


def distinct_sketch(value: str) -> str:
    """Return an aggregate expression that builds a HyperLogLog sketch of non-null values."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return f"hll_sketch_agg(xxhash64({value}), {DISTINCT_PRECISION})"
