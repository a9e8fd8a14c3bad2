"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import create_literal_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ble wh sh".split(),
    "de": "ch ung keit ver ge sch lich ö ü ß pf tz ein zu ber ach".split(),
    "fi": "ka ssa kk uu ää lla inen ko ty pi va mme ja oi ksi ry".split(),
}
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row size key item position group node digest host document cut spans label".split()
)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate text in a synthetic language in which a few short words are frequent."""
    rng = random.Random(seed)
    lengths = rng.choices((1, 2, 3, 4), (3, 2, 3, 2), k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def replace_words(text: str, positions: Sequence[int], seed: int = 0) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


# Covers nulls in each column, empty and very long texts, duplicate rows, and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "12345 !!!"),
    (5, generate_text(5, 60)),
    (5, generate_text(5, 60)),
    (5, generate_text(6, 60)),
    (None, generate_text(7, 60)),
    (None, None),
    (-8, "a\x00b é 漢字 🙂"),
    (9, generate_text(9, 90_000)),
    (2**62, "z" * 300_000),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], clash: bool = False
) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame, adding conflicting columns if `clash`."""
    docs = create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    return with_conflicting_columns(docs) if clash else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: Sequence) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
