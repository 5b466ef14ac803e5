"""Property tests: random readings survive encoding, decoding and file round trips exactly."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frostline.schemas import READING
from frostline.session import work_path
from frostline.sources import files, messages

# Generated values are made up for the test; text covers quotes, commas, line breaks and
# letters outside ASCII.
TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
NUM = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
TS = st.one_of(
    st.none(),
    st.integers(min_value=1_700_000_000, max_value=1_800_000_000).map(
        lambda s: dt.datetime.fromtimestamp(s, tz=dt.timezone.utc)
    ),
)
ROW = st.tuples(TS, TEXT, TEXT, NUM, NUM, NUM, NUM, TEXT, st.one_of(st.none(), st.booleans()))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=25))
def test_encode_decode_identity(spark, rows):
    raw = spark.createDataFrame(rows, READING)
    recs = messages.encode_readings(raw).select(
        F.lit(0).alias("topic_partition"),
        F.monotonically_increasing_id().alias("topic_offset"),
        F.current_timestamp().alias("published_at"),
        F.col("value").cast("binary").alias("value"),
    )
    back = messages.accepted_readings(messages.decode_messages(recs), with_position=False)
    assert back.count() == raw.count()
    assert _same(back, raw)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=25))
def test_file_round_trips(spark, rows):
    raw = spark.createDataFrame(rows, READING)
    csv_path, json_path = work_path(spark, "prop_csv"), work_path(spark, "prop_json")
    files.write_readings_csv(raw, csv_path)
    files.write_readings_json_lines(raw, json_path)
    # CSV may read an empty string back as NULL; nothing else may change.
    empty_as_null = raw.select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in raw.dtypes]
    )
    assert _same(files.read_readings_csv(spark, csv_path), empty_as_null)
    assert _same(files.read_readings_json(spark, json_path), raw)


def _csv_field(text, quote):
    return '"' + text.replace('"', '""') + '"' if quote or any(ch in text for ch in ',"') else text


FIELD_TEXT = st.text(alphabet=st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), max_size=8)
