"""Tokenization, text statistics and readability metrics. All regex patterns run in linear time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    try_divide,
)

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_VOWEL = "[aeiouyAEIOUY]"

ASCII_TOKEN = r"\w+"
UNICODE_TOKEN = r"[\p{L}\p{M}\p{N}_]+"
WORD = f"{_WORD_CHARACTER}+"
ASCII_WHITESPACE = r"\s+"
NON_WHITESPACE_TOKEN = r"\P{IsWhite_Space}+"
SENTENCE_MARK = "[.!?]"
VOWEL_GROUP = f"{_VOWEL}+"
# These two patterns consume the rest of the sentence or word, so they match at most once in each.
SENTENCE_WITH_WORD = f"{_WORD_CHARACTER}[^.!?]*"
WORD_WITH_VOWEL = f"{_VOWEL}{_WORD_CHARACTER}*"

# Flesch-Kincaid grade level coefficients.
GRADE_PER_WORD_IN_SENTENCE = 0.39
GRADE_PER_SYLLABLE_IN_WORD = 11.8
GRADE_OFFSET = -15.59


def tokens(text: Column, unicode: bool = False) -> Column:
    """Split text into lowercase tokens, preserving order. Null text yields an empty array.

    By default, non-ASCII characters act as delimiters. With ``unicode``, accented words are kept intact.
    """
    return _matches(lower(_or_empty(text)), UNICODE_TOKEN if unicode else ASCII_TOKEN)


def text_metrics(text: Column) -> dict[str, Column]:
    """Return length, word and punctuation metrics, keyed by column name.

    ``word_count`` and ``sentence_count`` count the substrings between delimiters, including empty ones.
    For null text, the three counts are null and the two ratios are 0.
    """
    words = _matches(_or_empty(text), WORD)
    punctuation_count = _count(text, SENTENCE_MARK)
    return {
        "text_length": length(text),
        "word_count": _count(text, ASCII_WHITESPACE) + 1,
        "sentence_count": punctuation_count + 1,
        "avg_word_length": _ratio_or_zero(
            length(array_join(words, "")), array_size(words)
        ),
        "punctuation_ratio": _ratio_or_zero(
            punctuation_count, _count(text, NON_WHITESPACE_TOKEN)
        ),
    }


def readability_metrics(text: Column) -> dict[str, Column]:
    """Return the Flesch-Kincaid grade and its underlying counts, keyed by column name.

    Each vowel group counts as one syllable, as does each word without vowels. The grade is null for
    text without words.
    """
    text = _or_empty(text)
    words = _count(text, WORD)
    sentences = _count(text, SENTENCE_WITH_WORD)
    syllables = _count(text, VOWEL_GROUP) + words - _count(text, WORD_WITH_VOWEL)
    grade = (
        GRADE_PER_WORD_IN_SENTENCE * try_divide(words, sentences)
        + GRADE_PER_SYLLABLE_IN_WORD * try_divide(syllables, words)
        + GRADE_OFFSET
    )
    return {
        "words": words,
        "sentences": sentences,
        "syllables": syllables,
        "readability_grade": grade,
    }


def _or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def _matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
