"""Text expressions that reproduce the classifier's text stages.

The classifier lower-cases a comment and splits it at every ASCII whitespace
character (space, tab, line feed, vertical tab, form feed, carriage return).
Empty tokens from leading or adjacent separators stay, trailing empty tokens
are dropped; so empty text gives one empty token and whitespace-only text
none.  A no-break space does not split.  The expressions here run inside the
JVM, so they stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at which the tokenizer splits: Java's \s class.
SPLIT_CLASS = "[ \\t\\n\\x0B\\f\\r]"
# Characters collapsed when texts are compared up to case and spacing.
SPACING_CLASS = "[ \\t\\n\\x0B\\f\\r\\u00A0]+"
# Characters a blank text may consist of: spaces, tabs, line breaks, form feeds, no-break spaces.
BLANK_CLASS = "[ \\t\\n\\r\\f\\u00A0]+"
STOP_WORDS_LOCALE = "en_US"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Lower-cased whitespace tokens, exactly as the classifier's tokenizer makes them."""
    lowered = F.lower(as_col(text))
    # Java's split drops trailing empty strings; removing trailing separators
    # first does the same, and whitespace-only text yields no token at all.
    trimmed = F.regexp_replace(lowered, SPLIT_CLASS + "+\\z", "")
    return F.when(
        (F.length(trimmed) == 0) & (F.length(lowered) > 0), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, SPLIT_CLASS, -1))


def english_stop_words() -> list[str]:
    """The classifier's stop words: Spark's default English list (181 words)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def remove_stop_words(token_array: Column | str, stop_words: list[str] | None = None) -> Column:
    """Drop stop words, ignoring case, keeping order and repeats of other tokens."""
    words = [w.lower() for w in (stop_words or english_stop_words())]
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(as_col(token_array), lambda t: ~F.array_contains(stop, F.lower(t)))


def filtered_tokens(text: Column | str) -> Column:
    return remove_stop_words(tokens(text))


def normalized_text(text: Column | str) -> Column:
    """Text compared up to case and spacing.

    Lower-cased, each run of spaces, tabs, line breaks, form feeds, vertical
    tabs and no-break spaces replaced by one space, then trimmed.
    """
    collapsed = F.regexp_replace(F.lower(as_col(text)), SPACING_CLASS, " ")
    return F.btrim(collapsed, F.lit(" "))


def is_blank(text: Column | str) -> Column:
    """Non-null text that is empty or holds only spaces, tabs, line breaks, form feeds or no-break spaces."""
    c = as_col(text)
    return c.isNotNull() & (F.length(F.regexp_replace(c, BLANK_CLASS, "")) == 0)
