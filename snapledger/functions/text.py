"""Text clean-up used for matcher requests and employer names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it (29 characters):
# tab, line feed, vertical tab, form feed, carriage return, the file/group/
# record/unit separators U+001C-U+001F, space, next line U+0085, no-break
# space U+00A0, ogham space mark U+1680, en quad through hair space
# U+2000-U+200A, line separator U+2028, paragraph separator U+2029, narrow
# no-break space U+202F, medium mathematical space U+205F, ideographic space
# U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept.

    Spark's `trim` removes only the ASCII space, so the full set is passed to
    `btrim` explicitly. Null stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def clean_field(c: Column | str) -> Column:
    """Matcher request field: stripped text, with null turned into ''."""
    return F.coalesce(strip_unicode(c), F.lit(""))
