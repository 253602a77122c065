"""Synthetic documents and pages shared across test modules."""

import random

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.helpers import TEXTS_SCHEMA, frame

PAGES_SCHEMA = "page_id bigint, url string, html string"
ITEMS_SCHEMA = "item_id bigint, text string"
VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "_id _tie row key n line data digest set first kept measured reference host shard a.b".split()
INTERNAL_COLUMN_NAMES += "vector rank score item term".split()
# Invalid rows that get filtered out, followed by duplicate ids, mismatched dimensions and a zero vector.
EDGE_CASE_VECTORS = [
    (None, [1.0, 1.0], 0),
    *(
        (100 + n, vector, 0)
        for n, vector in enumerate(
            [None, [], [1.0, None], [np.nan, 1.0], [1.0, -np.inf]]
        )
    ),
    *[
        (110, [0.75, 0.5], 1),
        (110, [0.75, 0.5], 1),
        (110, [0.875, 0.0], 0),
        (111, [0.5, 0.75], None),
    ],
    *[
        (120, [1.0, 0.0, 0.5], 0),
        (121, [1.0, 0.25, 0.5], 0),
        (122, [0.875, 0.0, 0.5], 1),
        (123, [1.0], 0),
    ],
    *[(130, [0.0, -0.0], 0), (-(2**63), [0.5, 0.5], 1), (2**63 - 1, [0.5, 0.5], 1)],
]

_COMMON_WORDS = "the of and to in a is that it was for on".split()


def random_prose(seed, n_words):
    """Generate sentences of random words mixed with common stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choices(_COMMON_WORDS, range(len(_COMMON_WORDS), 0, -1))[0]
        return "".join(
            rng.choices("abcdefghilmnoprstuéß", k=rng.randint(3, 8))
        ) + rng.choice([""] * 9 + [".", ","])

    return " ".join(generate_word() for _ in range(n_words))


def clustered_vectors(seed, n_rows, n_dimensions, n_clusters, noise_scale):
    """Generate vectors of roughly unit norm clustered around random centroids."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_clusters, n_dimensions))[
        rng.integers(n_clusters, size=n_rows)
    ]
    return (
        centroids + noise_scale * rng.normal(size=centroids.shape)
    ) / n_dimensions**0.5


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES))


def documents(spark, data, schema=TEXTS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns that collide with internal column names."""
    return with_conflicting_columns(frame(spark, data, schema).repartition(3))


def token_ids(tokenizer_file, texts, end_id=2):
    """Encode each full text with ``tokenizers``, append ``end_id`` and return the ids as little-endian bytes."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]
