"""String expressions for whitespace, special tokens, word splitting, lowercasing and strict integer parsing."""

import re
from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# The encoder's special tokens: padding, unknown, start, end and mask.
SPECIAL_TOKENS = PAD, UNK, CLS, SEP, MASK = (
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "[MASK]",
)

# Unicode White_Space and the separators U+001C to U+001F, matching Python's str.strip.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MIN_TEXT_LENGTH = 3

# A run of Latin letters, ASCII digits and decimal points. Letters go up to U+024F, excluding the symbols U+00D7 and U+00F7.
_LATIN_RUN = r"(?:[0-9A-Za-zÀ-ÖØ-öø-\u024f]++|(?<=[0-9])\.(?=[0-9]))++"


def long_enough(text: Column, min_length: int = MIN_TEXT_LENGTH) -> Column:
    """Check whether the text has at least ``min_length`` code points after trimming whitespace."""
    return F.length(F.trim(text, F.lit(WHITE_SPACE))) >= min_length


def parse_int64(text: Column) -> Column:
    """Parse the text as a decimal 64-bit integer; null if it is invalid or has surrounding whitespace."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def _may_contain_tokens(text: Column, tokens: Sequence[str]) -> Column:
    """Check for the tokens' common prefix, a cheap prefilter that lets most texts skip the regex."""
    return text.contains(commonprefix(list(tokens)))


def _split_around_tokens(text: Column, tokens: Sequence[str]) -> Column:
    """Split the text on the tokens, keeping them. Overlaps resolve to the leftmost, then longest, match."""
    token_pattern = "|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    return F.regexp_extract_all(
        text, F.lit(f"(?s){token_pattern}|(?:(?!{token_pattern}).)++"), 0
    )


def _lower_code_points(text: Column) -> Column:
    # Capital sigma is the only letter whose lowercase form depends on context,
    # and the UNICODE collation makes the mapping independent of the system locale.
    sigma_replaced = F.replace(text, F.lit("Σ"), F.lit("σ"))
    return F.lower(F.collate(sigma_replaced, "UNICODE")).cast("binary").cast("string")


def lower_except_tokens(text: Column, tokens: Sequence[str] = SPECIAL_TOKENS) -> Column:
    """Lowercase each code point independently, leaving the given tokens unchanged."""
    segments = F.transform(
        _split_around_tokens(text, tokens),
        lambda segment: F.when(segment.isin(*tokens), segment).otherwise(
            _lower_code_points(segment)
        ),
    )
    return F.when(
        _may_contain_tokens(text, tokens), F.array_join(segments, "")
    ).otherwise(_lower_code_points(text))


def split_at_tokens(text: Column, tokens: Sequence[str] = SPECIAL_TOKENS) -> Column:
    """Split the text into the given tokens and the segments between them, preserving order.

    Trailing whitespace is trimmed from each segment, and empty segments are dropped.
    """
    whitespace = F.lit(WHITE_SPACE)
    segments = F.when(
        _may_contain_tokens(text, tokens), _split_around_tokens(text, tokens)
    ).when(text.isNotNull(), F.array(text))
    return F.array_remove(
        F.transform(segments, lambda segment: F.rtrim(segment, whitespace)), ""
    )


def split_words(text: Column, tokens: Sequence[str] = SPECIAL_TOKENS) -> Column:
    """Split the segments from ``split_at_tokens`` into words without dropping any characters.

    Each given token is one word, as is each maximal run of Latin letters, digits and decimal points between digits.
    Every other code point, including whitespace, is a separate word.
    """

    def split_segment(segment: Column) -> Column:
        runs_and_characters = F.regexp_extract_all(
            segment, F.lit(f"(?s){_LATIN_RUN}|."), 0
        )
        return F.when(segment.isin(*tokens), F.array(segment)).otherwise(
            runs_and_characters
        )

    return F.flatten(F.transform(split_at_tokens(text, tokens), split_segment))
