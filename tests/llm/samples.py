"""Documents made up for the tests of the text operators."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, spans int"
SYLLABLES = "ka lo mi ren tas ul vor bi ze qua".split()


def words(n: int, seed: int = 0) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4))) for _ in range(n)]


def prose(n: int, seed: int = 0) -> str:
    return " ".join(words(n, seed))


def documents(spark: SparkSession, texts: list, langs: list | None = None) -> DataFrame:
    """Documents 0, 1, ... with extra columns whose names the operators use themselves."""
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame(
        [(i, text, lang, "web", "extra", -1) for i, (text, lang) in enumerate(zip(texts, langs))],
        SCHEMA)
