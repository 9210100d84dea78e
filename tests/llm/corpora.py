"""Small test corpora. All words, sentences and documents are synthetic."""

from collections.abc import Iterable
from itertools import accumulate, product
from random import Random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
_SYLLABLES = "ba ke li mo nu ré sa to vi zo".split()
WORDS = [
    "".join(syllables)
    for length in (1, 2, 3)
    for syllables in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(WORDS) + 2)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "\ufeff😀 naïve  日本語\u00a0 text\u2003 \x00 it's\n\n  indented <|endoftext|>  <|endoftext|>end ",
    "x" * 30_000,
]


def words(rng: Random, num_words: int) -> list[str]:
    return rng.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate ten-word sentences with Zipf-distributed word frequencies."""
    sampled_words = words(rng, num_words)
    return " ".join(
        " ".join(sampled_words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
