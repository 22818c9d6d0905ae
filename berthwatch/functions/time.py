"""Event-time handling as Column expressions, independent of the session time zone.

Report times are UTC text, yyyy-MM-dd'T'HH:mm:ss.  Parsing never fails a query: anything that is
not a real calendar time in that layout becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layout of a report time once surrounding white space is removed; a space may stand for T.
_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$"
# White space ignored around a report time: space, tab, line feed, vertical tab, form feed, CR.
_WHITE_SPACE = " \t\n\u000b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text="BaseDateTime") -> Column:
    """UTC timestamp from report time text, or NULL when it is not a valid time.

    Leading and trailing white space is ignored and a space may replace the T.  Impossible
    values such as 2026-05-04 25:61:07 or February 30 give NULL, as do NULL, empty text and junk.
    The explicit Z makes the result independent of the session zone.
    """
    s = F.btrim(_col(text), F.lit(_WHITE_SPACE))
    return F.when(s.rlike(_TIME_TEXT), F.concat(s, F.lit("Z")).try_cast("timestamp"))


def epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_col(ts))


def minute_gap(t1, t2) -> Column:
    """Gap between two report times in whole minutes, rounded half up: round(|dt s| / 60)."""
    gap = F.abs(F.unix_seconds(_col(t1)) - F.unix_seconds(_col(t2)))
    return F.round(gap / 60.0)


def max_gap_seconds(band_minutes: int) -> int:
    """Largest whole-second gap g with round(g / 60) < band_minutes, halves rounding up."""
    return 60 * band_minutes - 31


def window_starts(ts, size_s: int = 60, slide_s: int = 30) -> Column:
    """Array of the start times (epoch seconds) of the sliding windows holding ``ts``.

    Windows start at every multiple of ``slide_s`` since 1970-01-01 UTC and last ``size_s``.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    k = size_s // slide_s
    last = F.floor(F.unix_seconds(_col(ts)) / slide_s) * slide_s
    return F.array(*[last - slide_s * i for i in reversed(range(k))])


def later_window_end(ts, size_s: int = 60, slide_s: int = 30) -> Column:
    """End (epoch seconds) of the latest sliding window holding ``ts``."""
    return F.floor(F.unix_seconds(_col(ts)) / slide_s) * slide_s + size_s


def utc_wall_clock(ts) -> Column:
    """Timestamp without time zone holding the UTC wall-clock reading of ``ts``."""
    micros = F.unix_micros(_col(ts))
    day = 86_400_000_000
    seconds = F.pmod(micros, F.lit(day)).cast("decimal(18,0)") / F.lit(1_000_000)
    since = F.make_dt_interval(
        F.floor(micros / day).cast("int"), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")
    )
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def utc_text(ts) -> Column:
    """``ts`` as a UTC report time whatever the session zone; fractions of a second are dropped."""
    return F.translate(F.substring(utc_wall_clock(ts).cast("string"), 1, 19), " ", "T")
