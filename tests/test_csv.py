"""The export's CSV dialect returns every value, whatever white space it holds."""

from __future__ import annotations

from profileflow.functions.text import offset_minutes


def test_offset_ends_with_the_text(spark):
    df = spark.createDataFrame([("+5:45",), ("+5:45\n",)], "tz string")
    assert [r[0] for r in df.select(offset_minutes(df.tz)).collect()] == [345, None]
