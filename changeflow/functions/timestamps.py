"""Day-first timestamp text to ISO-8601 text, keeping nanoseconds.

The credit feed writes versions as ``dd-MM-yy HH:mm:ss.SSSSSSSSS a``: day first,
two-digit year (2000-2099), 24-hour hours, nine fraction digits and an AM/PM
marker that must agree with the hour.  The ISO form is ``yyyy-MM-ddTHH:mm``, then
``:ss`` when seconds or fraction are nonzero, then the fraction in the fewest of
3, 6 or 9 digits that hold it exactly.  It orders as time, so it can serve as a
version.  Text that does not match exactly, or names a date that does not exist,
gives null.  No time zone is involved: everything is text and calendar checks.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DAY_FIRST = r"^([0-9]{2})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{9}) (AM|PM)\z"


def day_first_to_iso(text: Column) -> Column:
    def g(i):
        return F.regexp_extract(text, DAY_FIRST, i)

    dd, mm, yy, hh, mi, ss, frac, ampm = (g(i) for i in range(1, 9))
    hour = hh.try_cast("int")
    date_text = F.concat(F.lit("20"), yy, F.lit("-"), mm, F.lit("-"), dd)
    real_date = F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")).isNotNull()
    ok = (
        text.rlike(DAY_FIRST)
        & real_date
        & (hour <= 23) & (mi.try_cast("int") <= 59) & (ss.try_cast("int") <= 59)
        & (((ampm == "AM") & (hour <= 11)) | ((ampm == "PM") & (hour >= 12)))
    )
    short = (
        F.when(frac == "000000000", F.lit(""))
        .when(F.substring(frac, 4, 6) == "000000", F.concat(F.lit("."), F.substring(frac, 1, 3)))
        .when(F.substring(frac, 7, 3) == "000", F.concat(F.lit("."), F.substring(frac, 1, 6)))
        .otherwise(F.concat(F.lit("."), frac))
    )
    seconds = F.when((ss != "00") | (frac != "000000000"), F.concat(F.lit(":"), ss, short)).otherwise(F.lit(""))
    iso = F.concat(date_text, F.lit("T"), hh, F.lit(":"), mi, seconds)
    return F.when(ok, iso)


#: :func:`day_first_to_iso` for SQL.  Matching texts have every part at a fixed place.
DAY_FIRST_TO_ISO_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION day_first_to_iso(moment STRING) RETURNS STRING RETURN
CASE WHEN moment RLIKE r'{DAY_FIRST}'
      AND try_to_timestamp(concat('20', substr(moment, 7, 2), '-', substr(moment, 4, 2), '-', substr(moment, 1, 2)), 'yyyy-MM-dd') IS NOT NULL
      AND substr(moment, 10, 2) BETWEEN if(moment LIKE '%PM', '12', '00') AND if(moment LIKE '%PM', '23', '11')
      AND substr(moment, 13, 2) <= '59' AND substr(moment, 16, 2) <= '59'
THEN concat('20', substr(moment, 7, 2), '-', substr(moment, 4, 2), '-', substr(moment, 1, 2), 'T', substr(moment, 10, 5),
  CASE WHEN substr(moment, 16, 12) = '00.000000000' THEN ''
       WHEN substr(moment, 19, 9) = '000000000' THEN concat(':', substr(moment, 16, 2))
       WHEN substr(moment, 22, 6) = '000000' THEN concat(':', substr(moment, 16, 6))
       WHEN substr(moment, 25, 3) = '000' THEN concat(':', substr(moment, 16, 9))
       ELSE concat(':', substr(moment, 16, 12)) END)
END"""


def register_day_first_to_iso(spark: SparkSession) -> None:
    """Make ``day_first_to_iso`` a function of the session's SQL."""
    spark.sql(DAY_FIRST_TO_ISO_SQL)
