"""Helpers for building synthetic test corpora."""

import random

from pyspark.sql.functions import lit

from textsignal.llm.tables import SCHEMAS

SYLLABLES = "ka lo mi ne su ta ri vo pe zu ba do fi gé hü".split()


def generate_words(count, seed, syllables=SYLLABLES):
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count, seed, syllables=SYLLABLES):
    """Generate a text of ``count`` synthetic words."""
    return " ".join(generate_words(count, seed, syllables))


def table(spark, name, rows):
    """Create a corpus table from tuples of its leading columns, padding the rest with nulls."""
    n_columns = SCHEMAS[name].count(",") + 1
    padded_rows = [(*row, *[None] * (n_columns - len(row))) for row in rows]
    return spark.createDataFrame(padded_rows, SCHEMAS[name])


def documents(spark, rows):
    """Create a ``documents`` DataFrame from tuples of its leading columns."""
    return table(spark, "documents", rows)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("clash") for name in names})
