"""Small corpora for the tests. All texts are synthetic."""

import random
import re
import string
import zlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Same text twice.",
    "Same text twice.",
    "  leading,   inner and trailing   ",
    "It's  THEY'RE we'll 'tis 1234 12.5%",
    "nul\x00byte and \x1c\x1f separators\x85next\u00a0line\u2028end\u3000 \u3000wide",
    "Příliš ŽLUŤOUČKÝ kůň, e\u0301 \u0301 İstanbul ΟΔΟΣ ẞ \u212a ﬁn",
    "日本語のテキスト 한국어 \U0001f600\U0001f468\u200d\U0001f469 \U0010ffff\ufffd",
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id block bucket centre component_id copies count draw kept key label learned place rank row "
    "score shard size spans target turn vector weight words"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from synthetic words, of which a few are frequent and most are rare."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru sa te vi wo za".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, enumerate(texts))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema="doc_id bigint, text string"
):
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(list(rows), schema).coalesce(2)
    return df.withColumns({name: F.lit("extra") for name in INTERNAL_COLUMN_NAMES})


def apply_column_function(
    spark: SparkSession, texts: Iterable[str | None], column: Column
) -> list:
    """Evaluate a column expression on each text and return the values in input order."""
    return [
        row[1]
        for row in sorted(corpus(spark, texts).select("doc_id", column).collect())
    ]
