"""Expressions and transformations shared by all document operators. None of them runs Python on executors."""

import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillroll.workspace import materialize, materialize_with_metrics

MAX_EXAMPLES = 200_000


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def sanitise_utf8(text: Column | str) -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # On ASCII text lower() gives the same result as translate() at a tenth of the cost.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_literal(text: Column, separator: str, limit: int = -1) -> Column:
    """Split on a literal separator rather than a regex."""
    return split(text, re.escape(separator), limit)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that sorts by id and uses a text hash to disambiguate duplicate or null ids."""
    return struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("variant")
    )


def deduplicate_by_verdict(
    docs: DataFrame, key: Column, verdicts: DataFrame
) -> DataFrame:
    """Return one full row of ``docs`` for each ``key`` that ``verdicts`` marks as ``kept``.

    ``verdicts`` has one row per row of ``docs``. Only dropped or duplicated keys are joined, so the
    texts are not shuffled as long as there are few enough such keys for Spark to broadcast.
    """
    per_key = verdicts.groupBy("key").agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    affected_keys, metrics = materialize_with_metrics(
        per_key.filter("NOT kept OR n_rows > 1"), repeated=count_if("kept")
    )
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row"))
    deduped = keyed_docs.join(affected_keys, "key", "left_anti")
    if metrics["repeated"]:
        deduped = deduped.union(
            keyed_docs.join(
                affected_keys.filter("kept"), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    id_col: str,
    text_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Materialize the ``text`` and ``label`` of at most ``max_examples`` labelled ids.

    Above that limit, ids are sampled by hash. The limit keeps the labels small enough to broadcast,
    which avoids shuffling the corpus. Null ids and labels are ignored and duplicate labels count
    once; an id with two different labels yields an example for each.
    """
    valid_labels = (
        labels.select(col(id_col).alias("id"), label.alias("label")).dropna().distinct()
    )
    sample_key = pmod(xxhash64("id"), lit(1 << 53)) / (1 << 53)
    n_labels = valid_labels.count()
    if n_labels > max_examples:
        valid_labels = (
            valid_labels.filter(sample_key < 2 * max_examples / n_labels)
            .orderBy(sample_key, "id", "label")
            .limit(max_examples)
        )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    return materialize(
        texts.join(broadcast(valid_labels), "id").select(
            "id", sanitise_utf8("text").alias("text"), "label"
        )
    )
