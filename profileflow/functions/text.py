"""Text normalizations used to compare stored values."""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc_lower(s: pd.Series) -> pd.Series:
    # Used only when ICU is not on the classpath: NFC composition and lower-casing
    # per Arrow batch in Python.
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x).lower())


@functools.lru_cache(maxsize=1)
def _icu_available() -> bool:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("com.ibm.icu.text.Normalizer")
        return True
    except Exception:  # no ICU on the classpath: fall back to Python
        return False


def nfc(c: Column) -> Column:
    """Unicode NFC composition of a text column, on the JVM.

    Spark has no normalization function, but it ships ICU (used for collations),
    whose static ``Normalizer.compose(text, false)`` is NFC; ``reflect`` calls it.
    Only values with non-ASCII characters are passed to it, as ASCII text is
    already in NFC.
    """
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))
    return F.when(c.rlike(r"[^\x00-\x7F]"), composed).otherwise(c)


def trim_white(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks, Unicode spaces)."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def email_norm(email: Column) -> Column:
    """Email without surrounding white space, in NFC form, lower-cased; NULL stays NULL."""
    t = trim_white(email)
    if _icu_available():
        return F.lower(nfc(t))
    return F.when(t.rlike(r"[^\x00-\x7F]"), _nfc_lower(t)).otherwise(F.lower(t))


def digits(c: Column, minimum: int = 7) -> Column:
    """The column with every non-digit removed, or NULL when fewer than ``minimum`` remain."""
    d = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(d) >= minimum, d)


def offset_minutes(tz: Column) -> Column:
    """Signed minutes of a UTC offset text like ``+5:45``, ``-3:30`` or ``0:00``.

    The text must be exactly an optional sign, hours 0 to 14, a colon and
    minutes 00 to 59; anything else, surrounding spaces included, gives NULL.
    """
    pattern = r"^([+-]?)([0-9]{1,2}):([0-5][0-9])\z"
    hours = F.regexp_extract(tz, pattern, 2).cast("int")
    minutes = F.regexp_extract(tz, pattern, 3).cast("int")
    sign = F.when(F.regexp_extract(tz, pattern, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    ok = tz.rlike(pattern) & (hours <= 14)
    return F.when(ok, sign * (hours * 60 + minutes)).cast("int")


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_minute(ts: Column) -> Column:
    """Timestamp truncated to the UTC minute, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
