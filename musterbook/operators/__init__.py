"""Domain-agnostic distributed operators that tolerate key skew."""
