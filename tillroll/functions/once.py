"""Predicate pushdown barriers that prevent re-evaluation of expensive expressions.

Spark pushes a filter below a projection by inlining the projection's expressions into the
predicate, so filtering on a parsed value would parse it again. A filter on a generator's output is
never pushed down, and a generator that emits exactly one row leaves the result unchanged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline


def pushdown_barrier(value: Column | str) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown."""
    return explode(array(value))


def expand_struct_once(struct: Column) -> Column:
    """Expand ``struct`` into one column per field, evaluating it only once."""
    return inline(array(struct))
