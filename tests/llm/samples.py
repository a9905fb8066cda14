"""Small test corpora. All texts, including any PII, are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "text_key row_key copy size density spans start length leak edits fingerprint _partner_0 a.b".split()
EDGE_CASE_CHARACTERS = (
    "aAbe'sltrv  \t\n\r\x0b\x1c\x85\xa0 ​12²٣.!<|>éÉéßİΣ世😀\U0001e4d0\x00"
)


def generate_text(
    num_words: int, seed: int, syllables: str = "ba de ki lo mu né ra so tu vi"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for idx in rng.sample(range(len(words)), num_changes):
        words[idx] = generate_text(1, rng.randrange(10**9))
    return " ".join(words)


# Null, empty, blank and very long texts, null IDs, duplicate rows, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, generate_text(20_000, 4)),
    (None, generate_text(90, 5)),
    (None, None),
    *[(6, generate_text(90, 6))] * 2,
    (7, generate_text(90, 7)),
    (7, "😀 one"),
    (-8, generate_text(90, 5)),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_df(spark, schema, rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )
