"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.sources.records import table_from_list

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    key document set size count copies rate cell lot cutoff spans matches verdict words position random assign hex
    id vector buckets message call result salt origin tie col
""".split()


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        table_from_list(spark, list(rows), schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("x")))
    )


def generate_words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"e{rng.randrange(3)}"], [words[pos], "added"]]
        )
    return words
