"""Column expressions for text: tokens, case tests, punctuation counts, sentences.

All of these are built-in Spark SQL expressions (regular expressions and
higher-order array functions), so they run inside whole-stage code generation
with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# ASCII punctuation: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ (Java's POSIX class).
ASCII_PUNCTUATION = tuple("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_EDGE_PUNCTUATION = "^\\p{Punct}+|\\p{Punct}+$"


def split_whitespace(text: Column) -> Column:
    """Pieces of ``text`` between runs of Unicode white space, empty pieces removed."""
    return F.filter(F.split(text, WHITESPACE_CLASS + "+"), lambda x: x != F.lit(""))


def strip_token(raw: Column) -> Column:
    """Strip leading and trailing ASCII punctuation unless two or fewer characters
    would remain; emoticons such as ``:)`` and ``<3`` survive whole."""
    stripped = F.regexp_replace(raw, _EDGE_PUNCTUATION, "")
    return F.when(F.char_length(stripped) <= 2, raw).otherwise(stripped)


def tokens(text: Column) -> Column:
    """The scoring tokens of ``text``: an array of strings, empty for blank text."""
    # The stripped form is computed once per piece and then chosen from, since
    # expressions inside a lambda are not shared; the regular expression runs only
    # for pieces that start or end with punctuation.
    def strip(x: Column) -> Column:
        edge = F.substring(x, 1, 1).isin(*ASCII_PUNCTUATION) | F.substring(x, -1, 1).isin(
            *ASCII_PUNCTUATION
        )
        cut = F.when(edge, F.regexp_replace(x, _EDGE_PUNCTUATION, "")).otherwise(x)
        return F.struct(x.alias("raw"), cut.alias("cut"))

    pairs = F.transform(split_whitespace(text), strip)
    return F.transform(
        pairs, lambda p: F.when(F.char_length(p["cut"]) <= 2, p["raw"]).otherwise(p["cut"])
    )


def is_all_caps(token: Column) -> Column:
    """True when the token has cased letters and all of them are upper case."""
    return (F.upper(token) == token) & (F.lower(token) != token)


def count_char(text: Column, char: str) -> Column:
    """Occurrences of one character in ``text``."""
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(char), F.lit("")))


def is_blank(text: Column) -> Column:
    """True when ``text`` has no character outside Unicode white space."""
    return F.regexp_replace(text, WHITESPACE_CLASS + "+", "") == F.lit("")


# Words after which a period does not end a sentence (case-sensitive), for texts without
# learned abbreviations.
ABBREVIATIONS = ("Mr.", "Mrs.", "Ms.", "Dr.", "St.", "e.g.", "i.e.", "vs.")

# Marks a sentence boundary between the substitution and the split; the text is
# not expected to contain NUL characters.
_BOUNDARY = "\u0000"


def sentence_break_pattern(abbreviations: tuple[str, ...] = ABBREVIATIONS) -> str:
    """Regex for a sentence end: a run of ``.!?``, closing quotes or brackets,
    then spaces or tabs; no break when the word ending there is an abbreviation."""
    alternatives = "|".join(
        "".join("\\" + c if c in ".?*+()[]{}|^$\\" else c for c in a) for a in abbreviations
    )
    no_abbrev = f"(?<!(?:^|{WHITESPACE_CLASS})(?:{alternatives}))" if abbreviations else ""
    return "([.!?]++[\"')\\]]*+)" + no_abbrev + "[ \\t]+"


def split_sentences(line: Column, abbreviations: tuple[str, ...] = ABBREVIATIONS) -> Column:
    """Sentences of one line, trimmed of spaces and tabs, empty pieces dropped."""
    marked = F.regexp_replace(line, sentence_break_pattern(abbreviations), "$1" + _BOUNDARY)
    pieces = F.transform(F.split(marked, _BOUNDARY), lambda p: F.trim(p, F.lit(" \t")))
    return F.filter(pieces, lambda p: p != F.lit(""))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)
