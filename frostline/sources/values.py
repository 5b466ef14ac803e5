"""Typing rules for reading values that arrive as text (topic payloads and CSV fields)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 with 'Z' or a +/-HH:MM offset; an optional fraction of a second is accepted.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# The same as most devices write it, which a plain cast reads in a fraction of the time.
PLAIN_ISO_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Zoneless device clock text, read in a caller-given zone.
LOCAL_PATTERN = "yyyy-MM-dd HH:mm:ss"
LOCAL_WITH_ZONE_PATTERN = "yyyy-MM-dd HH:mm:ss VV"

# Decimal text as CSV exports write numbers: optional sign, digits, optional decimal point.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A JSON number, as a string may hold it.
JSON_NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def evaluate_once(df):
    """Pass ``df`` through a one-row generator so its columns are computed exactly once.

    A filter on a decoded column (say ``status = 'accepted'``) would otherwise be pushed below
    the decoding projection with every alias inlined, repeating the parse in the predicate. A
    generator is a point filters are not pushed through, so the decode runs once per record.
    """
    from pyspark.sql import functions as F

    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_reading_time(text: Column, zone: str = "UTC") -> Column:
    """Parse either timestamp encoding; NULL when the text matches neither.

    Text with an offset is an instant. Zoneless text is read in ``zone`` by appending the zone
    id, so the result never depends on the session time zone.
    """
    iso = F.try_to_timestamp(text, F.lit(ISO_PATTERN))
    local = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(F.concat(text, F.lit(" " + zone)), F.lit(LOCAL_WITH_ZONE_PATTERN)),
    )
    return F.when(text.rlike(PLAIN_ISO_TEXT), text.try_cast("timestamp")).otherwise(F.coalesce(iso, local))


def parse_bool_text(text: Column, allow_digits: bool) -> Column:
    """'true'/'false' in any case (and '1'/'0' when allowed) to a boolean; NULL otherwise."""
    low = F.lower(text)
    true_words = ["true", "1"] if allow_digits else ["true"]
    false_words = ["false", "0"] if allow_digits else ["false"]
    return F.when(low.isin(true_words), F.lit(True)).when(low.isin(false_words), F.lit(False))
