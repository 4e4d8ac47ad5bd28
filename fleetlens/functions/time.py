"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with an optional fraction and a mandatory zone
# designator, either Z or +hh:mm / -hh:mm.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def parse_iso_instant(text: Column) -> Column:
    """Instant of an ISO-8601 timestamp with zone; any other text gives null.

    The regular expression rejects bare digits and zone-less text, which a
    plain cast would read as a year or as session-local time.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double; negative when out of order."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00`` in UTC; the fraction only when non-zero.

    Built from epoch microseconds (calendar day plus time of day), so no
    session time zone, daylight-saving gap or repeated hour is involved.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    in_day = micros - day.cast("bigint") * F.lit(86_400_000_000)
    secs = F.floor(in_day / F.lit(1_000_000)).cast("bigint")
    frac = in_day - secs * F.lit(1_000_000)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(secs / 3600)), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
                        two(F.pmod(secs, F.lit(60))))
    fraction = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(F.date_from_unix_date(day).cast("string"), F.lit("T"), clock,
                                           fraction, F.lit("+00:00")))
