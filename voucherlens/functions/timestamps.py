"""Parse time text into UTC timestamps, independent of the session time zone.

Assignment exports write times in a few ISO-like forms.  Spark's plain string
cast accepts far more than that (bare dates, any offset, leading blanks), so
each parser first checks the text against the forms it accepts (one regular
expression match) and then casts a normalised ``yyyy-MM-ddTHH:mm:ss[.ffffff]Z``
string.  The explicit ``Z`` makes the
result the same instant whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' with a space or 'T', an optional fraction of up to six
# digits and an optional 'Z' or '+00:00' suffix.
ASSIGNMENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|\+00:00)?$"
)

# The two forms a recommendation request may use: 'yyyy-MM-dd HH:mm:ss' and
# 'yyyy-MM-ddTHH:mm:ss.SSSZ' (exactly three fraction digits and a literal Z).
REQUEST_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?: (\d{2}:\d{2}:\d{2})|T(\d{2}:\d{2}:\d{2}\.\d{3})Z)$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_utc(c: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss[.f]Z' from text already known to be in an accepted form.

    Built with substring and concat, which are much cheaper per row than a
    regular-expression replacement.
    """
    suffix = F.when(c.endswith("Z"), 1).when(c.endswith("+00:00"), 6).otherwise(0)
    clock = c.substr(F.lit(12), F.length(c) - suffix - F.lit(11))
    return F.concat(c.substr(1, 10), F.lit("T"), clock, F.lit("Z"))


def parse_assignment_time(c: Column | str) -> Column:
    """Timestamp from assignment time text; null for any other text or null."""
    c = _as_col(c)
    return F.when(c.rlike(ASSIGNMENT_TIME_PATTERN), _iso_utc(c).try_cast("timestamp"))


def parse_request_time(c: Column | str) -> Column:
    """Timestamp from request time text in one of its two accepted forms."""
    c = _as_col(c)
    return F.when(c.rlike(REQUEST_TIME_PATTERN), _iso_utc(c).try_cast("timestamp"))


def parse_with_pattern(c: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp from text in one datetime pattern, null when it does not fit.

    The pattern is read in the session time zone, as Spark's ``to_timestamp``
    does; use :func:`parse_assignment_time` for zone-independent parsing.
    """
    return F.try_to_timestamp(_as_col(c), F.lit(pattern))


def parse_auto(c: Column | str) -> Column:
    """Timestamp from ISO-like text without a stated pattern.

    This is the lenient conversion used while exploring the export; it accepts
    the same forms as :func:`parse_assignment_time`.
    """
    return parse_assignment_time(c)
