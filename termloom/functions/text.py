"""Text normalisation, tokenization and query keyword extraction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.arrays import bind
from termloom.functions.stop_words import STOP_WORDS

# English contractions, removed together with their stem. The order matters for words such as "shouldn't've".
CONTRACTIONS: tuple[str, ...] = (
    r"\w+'ll",
    r"\w+'re",
    r"\w+'ve",
    r"\w+'s",
    r"i'm",
    r"\w+'t",
)

# A pattern starting with \w+ can only match at the start of a word or the end of the previous match.
# Anchoring it there stops the regex from retrying at every character, which is quadratic in word length.
_AT_WORD_START = r"(?:\G|(?<!\w))"


@dataclass(frozen=True)
class TextRules:
    """Text preprocessing configuration.

    :param contractions: Java regular expressions whose matches are removed. Applied in order, ignoring ASCII case.
    :param stop_words: words to remove, matched case-insensitively.
    :param apostrophes: optional prefilter; words containing none of these characters skip the patterns.
        Only valid if every match of ``contractions`` contains one and no pattern looks across a space.
        Enabled automatically for the standard patterns.
    """

    contractions: Sequence[str] = CONTRACTIONS
    stop_words: Sequence[str] = STOP_WORDS
    apostrophes: str = ""

    def __post_init__(self) -> None:
        for name in ("contractions", "stop_words"):
            if isinstance(getattr(self, name), str):
                raise TypeError(
                    f"{name} must be a collection of strings, not one string"
                )
            object.__setattr__(self, name, tuple(getattr(self, name)))


STANDARD_RULES = TextRules()


def strip_contractions(text: Column, rules: TextRules = STANDARD_RULES) -> Column:
    """Remove contractions, preserving case and whitespace."""

    def remove_matches(segment: Column) -> Column:
        for pattern in rules.contractions:
            anchor = _AT_WORD_START if pattern.startswith(r"\w+") else ""
            segment = F.regexp_replace(segment, f"(?i){anchor}{pattern}", "")
        return segment

    apostrophes = rules.apostrophes or (
        "'" if rules.contractions == CONTRACTIONS else ""
    )
    if not apostrophes:
        return remove_matches(text)

    def has_apostrophe(segment: Column) -> Column:
        return reduce(or_, (segment.contains(char) for char in apostrophes))

    segments = F.transform(
        F.split(text, " "),
        lambda s: F.when(has_apostrophe(s), remove_matches(s)).otherwise(s),
    )
    return F.when(has_apostrophe(text), F.concat_ws(" ", segments)).otherwise(text)


def strip_punctuation(text: Column) -> Column:
    """Remove the 32 ASCII punctuation characters without inserting spaces."""
    return F.regexp_replace(text, r"\p{Punct}+", "")


def tokenize(text: Column) -> Column:
    """Lowercase and split on ASCII whitespace. Null text returns an empty array."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")


def raw_words(text: Column, rules: TextRules = STANDARD_RULES) -> Column:
    """Clean and tokenize text, keeping stop words."""
    return tokenize(strip_punctuation(strip_contractions(text, rules)))


def remove_stop_words(
    tokens: Column, rules: TextRules = STANDARD_RULES, *, lowercased: bool = False
) -> Column:
    """Remove stop words case-insensitively, preserving order, duplicates and null elements.

    :param lowercased: whether the tokens are already lowercase, which skips the per-token conversion.
    """
    stop_words = _lowercase_literals(rules.stop_words)
    return F.filter(
        tokens,
        lambda token: token.isNull()
        | ~(token if lowercased else F.lower(token)).isin(*stop_words),
    )


def standard_words(text: Column, rules: TextRules = STANDARD_RULES) -> Column:
    """Return the cleaned tokens to index, excluding stop words and preserving order and duplicates."""
    return remove_stop_words(raw_words(text, rules), rules, lowercased=True)


def typed_keywords(query_text: Column) -> Column:
    """Return a query's sorted, distinct keywords without normalisation. Only control characters are trimmed."""
    keywords = F.regexp_extract_all(
        F.coalesce(query_text, F.lit("")), F.lit(r"[^\x00-\x20](?:\S*[^\x00-\x20])?"), 0
    )
    return F.sort_array(F.array_distinct(keywords))


def normalised_keywords(
    query_text: Column, rules: TextRules = STANDARD_RULES
) -> Column:
    """Return a query's sorted, distinct keywords, using the same preprocessing as for documents."""
    return F.sort_array(F.array_distinct(standard_words(query_text, rules)))


def extract_title_line(text: Column) -> Column:
    """Return the text before the first line feed, or the whole text if there is none."""
    return F.substring_index(text, "\n", 1)


def split_sentences(text: Column) -> Column:
    """Split text into trimmed sentences at line feeds and after ``.``, ``!`` or ``?`` followed by whitespace."""
    sentences = F.split(text, r"\n|(?<=[.!?])\s")
    return F.array_remove(
        F.transform(
            sentences, lambda sentence: F.btrim(sentence, F.lit(" \t\n\v\f\r"))
        ),
        "",
    )


def normalise_name(name: Column) -> Column:
    """Lowercase a name, pad it with spaces, and collapse each run of punctuation and whitespace to one space."""
    return F.regexp_replace(
        F.concat(F.lit(" "), F.lower(name), F.lit(" ")), r"[\p{Punct}\s]+", " "
    )


def character_trigrams(text: Column) -> Column:
    """Return all overlapping trigrams of Unicode code points."""

    def build_trigrams(chars: Column) -> Column:
        third_chars = F.slice(chars, 3, F.size(chars))
        return F.transform(
            third_chars,
            lambda char, i: F.concat(F.get(chars, i), F.get(chars, i + 1), char),
        )

    return bind(F.split(text, ""), build_trigrams)


@lru_cache(maxsize=8)
def _lowercase_literals(words: tuple[str, ...]) -> tuple[Column, ...]:
    return tuple(F.lit(word.lower()) for word in words)
