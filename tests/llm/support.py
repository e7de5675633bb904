"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba de ki lo mu ra se ti vo zu ñe ür".split()


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(seed, num_sentences, length=8):
    return " ".join(
        " ".join(generate_words(f"{seed}/{i}", length)).capitalize() + "."
        for i in range(num_sentences)
    )


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential ids from 0, spread across several partitions."""
    return create_df(spark, list(enumerate(texts)), DOCS_SCHEMA).repartition(3)


def make_dirty_df(df, key, *conflicting_columns):
    """Add a duplicate and a null-key copy of every row, plus columns with conflicting names."""
    null_key_df = df.withColumn(key, lit(None).cast("long"))
    return (
        df.union(df)
        .union(null_key_df)
        .withColumns({name: lit("mine") for name in conflicting_columns})
    )


def brute_force_components(num_nodes, is_linked):
    """Label each node with the smallest index in its connected component by checking all pairs."""
    labels = list(range(num_nodes))
    for a in range(num_nodes):
        for b in range(a):
            if labels[a] != labels[b] and is_linked(a, b):
                min_label, max_label = sorted((labels[a], labels[b]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
