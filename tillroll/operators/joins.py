"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``.

    Also use this when ``left`` may be skewed on the join keys. Adaptive query execution splits a
    skewed partition only if no other operator relies on the join's shuffles. A plain join shares
    them with any adjacent aggregate or window on the same keys; a null-safe join never does.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows that have no match in ``existing`` on ``keys``.

    A direct anti join would shuffle the large ``existing`` side. A semi join first reduces it to
    the matching keys, which needs only a scan whenever ``incoming`` is small enough to broadcast.
    """
    matched_keys = null_safe_join(
        existing.select(*keys), incoming.select(*keys), keys, "left_semi"
    )
    return null_safe_join(incoming, matched_keys, keys, "left_anti")
