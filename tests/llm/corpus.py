"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id key row name value bucket block node component_id kept score predicted label verdict host path rule "
    "fingerprint n_copies n_tokens rate weight part kinds token_ids vector width"
).split()


def make_df(spark, records, schema):
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    df = spark.createDataFrame(records, schema).coalesce(2)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, records):
    return make_df(spark, records, "doc_id bigint, text string")


def generate_text(seed, n_words, alphabet="abcdefghilmnoprstu"):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    vocab_rng = random.Random(alphabet)
    vocab = ["".join(vocab_rng.choices(alphabet, k=2 + i % 7)) for i in range(600)]
    rng = random.Random(seed)
    words = rng.choices(
        vocab, [1 / (rank + 3) for rank in range(len(vocab))], k=n_words
    )
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return " ".join(sentences)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("EvalPython|InPandas|InArrow", get_physical_plan(df)))


def brute_force_components(ids, edges):
    """Map each id to the smallest id in its connected component, propagating labels until convergence."""
    component_ids = {node: node for node in ids}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
