"""Small document tables made up for the tests, with the odd rows that corpora hold."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def prose(seed: int, n: int, letters: str = "abcdefghij") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None], source="s", **columns) -> DataFrame:
    """One document per text, ids from 0; ``n_chars`` follows from the text."""
    langs = columns.get("langs", [None] * len(texts))
    sources = source if isinstance(source, list) else [source] * len(texts)
    rows = [(i, t, lang, s, None if t is None else len(t)) for i, (t, lang, s) in enumerate(zip(texts, langs, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
