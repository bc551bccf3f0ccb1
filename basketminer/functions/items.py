"""Column expressions for items, basket lines and the printed text formats.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; no Python is evaluated per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that cannot appear in a printed itemset: the level format uses
# TAB between key and count, a line break between records, and ", " and
# brackets inside the key.
UNPRINTABLE_PATTERN = r"[\t\r\n,\[\]]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_item(c: Column | str) -> Column:
    """An item as mined: the text with every U+0020 space deleted.

    Only the plain space is removed; tabs, no-break spaces, case and accents
    are kept, and no Unicode normalization is done.
    """
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def drop_trailing_cr(c: Column | str) -> Column:
    """Drops one carriage return at the very end of a line (a CRLF remnant)."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def split_tokens(line: Column | str) -> Column:
    """Splits a basket line on commas and drops zero-length tokens.

    Quotes are literal, so ``"x,y",z`` gives three tokens. An empty line gives
    an empty array. Every other token is kept unchanged.
    """
    return F.array_remove(F.split(_col(line), ",", -1), "")


def strip_token_spaces(tokens: Column | str) -> Column:
    """Deletes every U+0020 from each token of an array.

    A token made only of spaces becomes the empty string and stays an item.
    Tokens hold no comma (they were split on it), so the array is joined on
    commas, cleaned in one ``replace`` and split again; this keeps the work in
    generated code instead of a per-element lambda.
    """
    tokens = _col(tokens)
    rejoined = F.split(F.replace(F.array_join(tokens, ","), F.lit(" "), F.lit("")), ",", -1)
    return F.when(F.size(tokens) == 0, tokens).otherwise(rejoined)


def printed_key(itemset: Column | str, k: Column | str | None = None) -> Column:
    """The printed key of an itemset: the bare item at level 1, else ``[a, b]``."""
    itemset = _col(itemset)
    size = F.size(itemset) if k is None else _col(k)
    bracketed = F.concat(F.lit("["), F.array_join(itemset, ", "), F.lit("]"))
    return F.when(size == 1, F.element_at(itemset, 1)).otherwise(bracketed)


def level_line(itemset: Column | str, support_count: Column | str, k: Column | str | None = None) -> Column:
    """One line of a level file: key, TAB, count in decimal."""
    return F.concat(printed_key(itemset, k), F.lit("\t"), _col(support_count).cast("string"))


def is_printable_itemset(itemset: Column | str) -> Column:
    """True when no item holds a tab, CR, LF, comma or bracket."""
    return ~F.array_join(_col(itemset), "").rlike(UNPRINTABLE_PATTERN)


def percent_text(support_count: Column | str, antecedent_count: Column | str) -> Column:
    """Confidence as printed in the rule report.

    The ratio is rounded to 32-bit float, multiplied by 100 in 32-bit float and
    printed as the shortest decimal that reads back as that float (Spark's
    float-to-string cast), for example ``40.56225`` for 101/249. The ratio is
    divided in double and then rounded; for 24-bit operands that equals the
    float division.
    """
    ratio = (_col(support_count) / _col(antecedent_count)).cast("float")
    return (ratio * F.lit(100).cast("float")).cast("float").cast("string")


def rule_line(antecedent: Column | str, consequent: Column | str, support_count: Column | str,
              antecedent_count: Column | str) -> Column:
    """One line of the rule report: ``[x1, x2]==>[y1][P]``."""
    return F.concat(
        F.lit("["), F.array_join(_col(antecedent), ", "), F.lit("]==>["),
        F.array_join(_col(consequent), ", "), F.lit("]["),
        percent_text(support_count, antecedent_count), F.lit("]"),
    )


def wall_clock(moment: dt.datetime) -> Column:
    """A wall-clock timestamp literal (no time zone), for comparing with stored wall-clock times.

    Built from its text, so the literal is the same whatever the session or
    process time zone.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
