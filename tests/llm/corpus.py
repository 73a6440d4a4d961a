"""Small test corpora. All texts, including the malformed and toxic ones, are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.functions.text import fold_name

CLASHING_NAMES = "row shard slot chunk rank salt ids node root fingerprint score kept n_words pool toxic".split()
INSULTS = ["dimwit", "nitwit", "blockhead", "numbskull", "dummkopf", "crétin"]
LABEL_SCHEMA = "doc_id bigint, toxic int"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pö".split()
_STOP_WORDS = "the of and to a in".split()


def prose(seed: int, n_words: int) -> str:
    """Generate lines of synthetic words mixed with English stop words."""
    rng = Random(seed)
    words = [
        rng.choice(_STOP_WORDS) if rng.random() < 0.3 else _generate_word(rng)
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def insulting(seed: int, n_words: int) -> str:
    rng = Random(seed)
    words = prose(seed, n_words).split(" ")
    for insult in rng.choices(INSULTS, k=2 + n_words // 100):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A to Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", fold_name(text or ""))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame of (id, text) rows, plus `CLASHING_NAMES` columns and a dotted column name."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    return df.withColumns({name: lit("other") for name in [*CLASHING_NAMES, "a.b"]})


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "two Words",
    "  ÉCOLE École  école\u00a0x\u2003 y\x1c z\x85 \u3000 end \n\n",
    "it's they'll I'M 'quoted' 1234567, 3.14... a.b,c",
    "<|endoftext|> a  <|endoftext|>b <|startoftext|><|endof",
    "漢字 かな 😀👩\u200d👩\u200d👧 e\u0301 \u0301x İ ΣΑΣ ß \x00 \ufffd \ua7ce.",
    "x" * 30_000,
    "again " * 3_000,
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    prose(1, 40_000),
    prose(2, 300),
    prose(2, 300),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -3),
    (2**62, prose(3, 80)),
    (2**62, prose(3, 80)),
    (None, prose(4, 60)),
]
