"""Optimizer and codegen workarounds for expensive per-row expressions."""

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so later filters do not recompute them.

    Spark inlines a projected expression into every filter that references it. It cannot do that
    with the output of a generator, so the columns are generated from a single-element array.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def without_whole_stage_codegen(expression: str) -> str:
    """Wrap ``expression`` in a no-op that excludes its projection from whole-stage codegen.

    The projection is still compiled, but into many small methods. This helps with dozens of map
    lookups, whose loops take many seconds to JIT-compile when fused into one method.
    """
    return f"transform(array({expression}), same -> same)[0]"
