"""The shop's clock: requests carry UTC times, the shop works on +07:00 wall time."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefront.functions.text import col_of

# The shop's fixed offset from UTC in hours (Asia/Bangkok keeps no daylight saving).
SHOP_OFFSET_HOURS = 7


def shop_time(utc_ts) -> Column:
    """A zone-less UTC time shifted to the shop's +07:00 wall clock."""
    return col_of(utc_ts) + F.make_dt_interval(hours=F.lit(SHOP_OFFSET_HOURS))


def shop_now() -> dt.datetime:
    """The shop's wall-clock time at this moment."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None) + dt.timedelta(hours=SHOP_OFFSET_HOURS)


def shop_date(utc_ts) -> Column:
    """The shop's calendar date at a UTC instant."""
    return F.to_date(shop_time(utc_ts))


def epoch_millis(ts) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to a zone-less time read as UTC.

    Built from the calendar fields, so no session time zone is involved.
    """
    ts = col_of(ts)
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days * 86_400_000
        + F.hour(ts).cast("bigint") * 3_600_000
        + F.minute(ts).cast("bigint") * 60_000
        + F.floor(seconds * 1000).cast("bigint")
    )
