"""Text rules: missing-value tokens, Unicode trimming, email checks, label fills."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field values that count as missing, compared exactly (case-sensitive and
#: untrimmed). These are the strings a pandas CSV reader turns into NaN by
#: default, so extracts keep the meaning they had in pandas-based tooling.
MISSING_TOKENS = (
    "", "N/A", "n/a", "NA", "NULL", "null", "None", "nan", "NaN", "-nan", "-NaN",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

#: Characters that Python's str.strip() removes: ASCII whitespace, the four
#: information separators U+001C..U+001F, and the Unicode White_Space set.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
              "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def quoted(name: str) -> str:
    """A column's name as Spark parses it back to that one column, dots and spaces included."""
    return f"`{name.replace('`', '``')}`"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null when the value is one of ``tokens`` (exact match), else the value."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip_unicode(c: Column | str) -> Column:
    """Remove outer whitespace the way Python does, tabs and no-break spaces included.

    Without a list of characters Spark's ``trim`` only removes ASCII spaces. With one it is
    slow, so text that begins and ends with a visible ASCII character is taken as it is.
    """
    c = _col(c)
    visible = [F.substring(c, at, 1).between("!", "~") for at in (1, -1)]
    return F.when(visible[0] & visible[1], c).otherwise(F.trim(c, F.lit(WHITESPACE)))


def blank_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != F.lit(""), c)


def clean_text(c: Column | str) -> Column:
    """Trimmed text; an empty result becomes null."""
    return blank_to_null(strip_unicode(c))


def normalize_email(c: Column | str) -> Column:
    """Trimmed, lower-cased address; empty becomes null."""
    return blank_to_null(F.lower(strip_unicode(c)))


def is_valid_email(c: Column | str) -> Column:
    """Loose address check: an '@' and a dot after the last '@'. Never null.

    Deliberately permissive (``a@@b.c`` passes) because it flags rather than
    rejects rows.
    """
    c = _col(c)
    return F.coalesce(
        c.contains("@") & F.substring_index(c, "@", -1).contains("."), F.lit(False))


def fill_unknown(c: Column | str, label: str = "Unknown") -> Column:
    """Null or empty text becomes ``label``."""
    c = _col(c)
    return F.coalesce(blank_to_null(c), F.lit(label))
