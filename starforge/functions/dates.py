"""Date parsing, parts and names as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions._cols import col_of

_DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{2}|\d{4})$"


def parse_day_first_date(s, literal: bool = False) -> Column:
    """Parse ``dd/MM/yy`` (year 20yy) or ``dd/MM/yyyy`` into a DATE.

    Anything else, including impossible days such as 31/02, gives NULL.
    With ``literal`` every year is forced into 20xx, as a load that glues
    ``20`` in front of the last two digits would do.
    """
    s = col_of(s)
    dd = F.regexp_extract(s, _DAY_FIRST, 1)
    mm = F.regexp_extract(s, _DAY_FIRST, 2)
    yy = F.regexp_extract(s, _DAY_FIRST, 3)
    if literal:
        year = F.concat(F.lit("20"), F.substring(yy, -2, 2))
    else:
        year = F.when(F.length(yy) == 2, F.concat(F.lit("20"), yy)).otherwise(yy)
    iso = F.concat_ws("-", year, mm, dd)
    return F.when(s.rlike(_DAY_FIRST), F.try_to_date(iso, "yyyy-MM-dd"))


def date_parts(d) -> dict[str, Column]:
    """Year, month, day and weekday (1 = Sunday .. 7 = Saturday)."""
    d = col_of(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "week_day": F.dayofweek(d),
    }


def date_names(d) -> dict[str, Column]:
    """Full English month and weekday names."""
    d = col_of(d)
    return {"month_name": F.date_format(d, "MMMM"), "week_day_name": F.date_format(d, "EEEE")}


def parse_timestamp(s, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text into a TIMESTAMP_NTZ; unparseable text gives NULL."""
    return F.try_to_timestamp(col_of(s), F.lit(fmt)).cast("timestamp_ntz")


def audit_stamp(as_of=None) -> dict[str, Column]:
    """The time and user to stamp on changed rows; pass ``as_of`` for repeatable runs."""
    ts = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    return {"at": ts, "user": F.current_user()}
