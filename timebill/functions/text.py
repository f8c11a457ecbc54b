"""String helpers with Java's trimming and blank rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim removes every character up to U+0020 at both ends.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"


def java_trim(col: Column) -> Column:
    return F.regexp_replace(col, _JAVA_TRIM, "")


def is_blank(col: Column) -> Column:
    """NULL or only white space (Java's ``Character.isWhitespace``)."""
    return col.isNull() | col.rlike(r"^\p{javaWhitespace}*$")


def duration_text(secs: Column) -> Column:
    """Seconds as '1h 2m 3s' with zero parts left out; zero gives '0s'."""
    s = F.coalesce(secs.cast("bigint"), F.lit(0))
    h, m, r = F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60
    parts = F.concat_ws(
        " ",
        F.when(h != 0, F.concat(h.cast("string"), F.lit("h"))),
        F.when(m != 0, F.concat(m.cast("string"), F.lit("m"))),
        F.when(r != 0, F.concat(r.cast("string"), F.lit("s"))),
    )
    return F.when(s == 0, F.lit("0s")).otherwise(parts)
