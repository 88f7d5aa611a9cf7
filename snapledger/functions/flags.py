"""The stored expiry flag.

Stored tables keep `isExpired` as the text 'True' or 'False'. Only the exact
text 'False' means active; null, 'false', ' False' and anything else is not
active, and converts to a null boolean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_active(flag: Column | str = "isExpired") -> Column:
    """True exactly when the stored flag is the text 'False' (never null)."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(c == F.lit("False"), F.lit(False))


def flag_to_bool(flag: Column | str = "isExpired") -> Column:
    """'True' -> true, 'False' -> false, anything else -> null."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return (F.when(c == F.lit("True"), F.lit(True))
            .when(c == F.lit("False"), F.lit(False))
            .otherwise(F.lit(None).cast(T.BooleanType())))


def flag_to_text(flag: Column | str = "isExpired") -> Column:
    """Boolean flag back to the stored text form."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return (F.when(c, F.lit("True")).when(~c, F.lit("False"))
            .otherwise(F.lit(None).cast(T.StringType())))


def is_valid_flag(flag: Column | str = "isExpired") -> Column:
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(c.isin("True", "False"), F.lit(False))
