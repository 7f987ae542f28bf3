"""Small synthetic corpora and pure Python reference implementations for the corpus tests."""

import re
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "band document id ids lines node places rank removed result row size text_hash vector words"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng, n_words, alphabet="abcdefghijklmnopé"):
    """Generate text from random words, so that long n-grams are unlikely to repeat by chance."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def table(spark, rows, **dtypes):
    """Build a DataFrame with three partitions from tuples."""
    records = [dict(zip(dtypes, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(dtypes))
    ).repartition(3)


def make_documents_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_embeddings_df(spark, rows):
    """Build a DataFrame from ``(vec_id, embedding)`` pairs."""
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def with_conflicting_columns(df):
    """Add columns that could collide with an operator's internal ones, each set to its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def brute_force_components(items, is_linked):
    """Return ``(id, n_links, component_id, kept)`` rows by comparing all pairs of items.

    ``items`` maps each ID to its item.
    """
    n_links = dict.fromkeys(items, 0)
    components = {key: {key} for key in items}
    for a, b in combinations(items, 2):
        if is_linked(items[a], items[b]):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return [
        (key, n_links[key], min(components[key]), key == min(components[key]))
        for key in items
    ]
