"""Score toxicity with a weighted lexicon, using Aho-Corasick matching after normalizing homoglyphs and leetspeak."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from landfall.llm.columns import text_or_empty

THRESHOLD = 0.5
# Smoothing term added to the word count to limit the effect of a single hit in a very short text.
PRIOR_WORDS = 100

# Allowlist of common phrases that use a potentially offensive word harmlessly.
EXCEPTION_PHRASES = (
    "clown fish",
    "dumb luck",
    "garbage collect*",
    "idiot proof",
    "killer whale*",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash cans",
)

# Maps each Latin letter to its Cyrillic and Greek homoglyphs and its leetspeak digits and symbols.
_HOMOGLYPHS = {
    "a": "АаΑα4@",
    "b": "ВΒ8",
    "c": "Сс",
    "d": "ԁ",
    "e": "ЕеΕ3",
    "g": "ɡ69",
    "h": "НһΗ",
    "i": "ІіΙιı1",
    "j": "Јј",
    "k": "КΚκ",
    "l": "ӏ",
    "m": "МΜ",
    "n": "Ν",
    "o": "ОоΟο0",
    "p": "РрΡρ",
    "s": "Ѕѕ5$",
    "t": "ТΤτ7",
    "u": "υ",
    "v": "ν",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}
_NUMBER = re.compile(r"[0-9](?<![\w@$].)[0-9]*+(?![\w@$])")
_INNER_EXCLAMATION = re.compile(r"!(?<=\w!)(?=[a-z])")


class TextNormalizer(dict):
    """Normalizes text into words for matching. Acts as a translation table that caches each character's mapping."""

    def __init__(self):
        super().__init__(
            {
                ord(glyph): letter
                for letter, glyphs in _HOMOGLYPHS.items()
                for glyph in glyphs
            }
        )

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(chr(code_point))
        if character.isupper() and character.lower() != character:
            self[code_point] = character.lower().translate(self)
        elif (
            character.islower()
            and len(upper := character.upper()) == 1
            and upper in "".join(_HOMOGLYPHS.values())
        ):
            self[code_point] = self[ord(upper)]
        else:
            self[code_point] = (
                character if category[0] in "LMN" else "" if category == "Cf" else " "
            )
        return self[code_point]

    def words(self, text: str) -> list[str]:
        """Return lowercase words with invisible characters removed and homoglyphs and leetspeak normalized.

        Accents are preserved because they distinguish words. Standalone numbers are not leetspeak and all map to 2.
        """
        return next(self.readings(text))

    def readings(self, text: str) -> Iterator[list[str]]:
        """Yield the normalized words with `1` mapped to `i`, then with `1` mapped to `l` if any word contains it."""
        normalized = _INNER_EXCLAMATION.sub(
            "i", _NUMBER.sub("2", unicodedata.normalize("NFKC", text))
        )
        yield normalized.translate(self).split()
        if "1" in normalized:
            yield normalized.replace("1", "l").translate(self).split()


class TermMatcher:
    """Matches terms in a single pass over a text. Terms match whole words; a trailing `*` allows a prefix match."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._folding = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for term_id, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if words := self._folding.words(term):
                pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def strengths(self, text: str) -> dict[int, float]:
        """Map each matched term's index to the square root of its smoothed frequency, ignoring exception phrases."""
        variants = list(self._folding.readings(text))
        counts = reduce(or_, map(self._hits, variants))
        return {
            term_id: math.sqrt(count / (len(variants[0]) + PRIOR_WORDS))
            for term_id, count in counts.items()
        }

    def _hits(self, words: Sequence[str]) -> Counter[int]:
        normalized = f" {' '.join(words)} "
        exception_mask = bytearray(len(normalized))
        hits = []
        for end, (term_id, length) in (
            self._automaton.iter(normalized) if len(self._automaton) else ()
        ):
            if term_id is None:
                exception_mask[end - length + 2 : end] = b"\1" * (length - 2)
            else:
                hits.append((term_id, end - length + 2))
        return Counter(term_id for term_id, start in hits if not exception_mask[start])


@dataclass(frozen=True)
class Lexicon:
    """Term weights, set manually or trained by `learn_lexicon`. `bias` is the log odds of a text with no matches."""

    weights: Mapping[str, float]
    bias: float
    exceptions: Sequence[str] = EXCEPTION_PHRASES


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score the full text from 0 to 1 as the sigmoid of the bias plus the weighted sum of term strengths."""

    @arrow_udf("double")
    def toxicity_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(lexicon.weights, lexicon.exceptions)
        weights = list(lexicon.weights.values())
        for texts in batches:
            features = (matcher.strengths(text.as_py() or "").items() for text in texts)
            log_odds = (
                lexicon.bias + sum(weights[term_id] * value for term_id, value in terms)
                for terms in features
            )
            yield pa.array(
                [(1 + math.tanh(logit / 2)) / 2 for logit in log_odds], pa.float64()
            )

    return toxicity_score(text)


def score_toxicity(
    docs_df: DataFrame, lexicon: Lexicon, text_col: str = "text"
) -> DataFrame:
    """Add or replace the toxicity `score` column without a shuffle.

    Null or empty text is scored as having no matches. Duplicate rows get equal scores, and empty input returns no rows.
    """
    return docs_df.withColumn("score", toxicity(text_or_empty(text_col), lexicon))


def drop_toxic(
    docs_df: DataFrame,
    lexicon: Lexicon,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return docs_df.filter(toxicity(text_or_empty(text_col), lexicon) < threshold)
