"""CSV fields of any length, and characters behind a value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from layerhouse.sources.extracts import fields, typed_value

LONG = '"' + "x," * 500_000 + '"'
QUOTES = '"' + '""' * 20_000 + '"'


@pytest.mark.parametrize("field", [LONG, QUOTES])
def test_long_quoted_fields(spark, field):
    df = spark.createDataFrame([(f"1,{field},",)], "line string")
    assert df.select(fields(F.col("line")).alias("f")).first().f == ["1", field, ""]


@pytest.mark.parametrize("line", ['"ab"\r', 'a"b', '"ab', '1,"a"b'])
def test_malformed_lines_have_no_fields(spark, line):
    assert spark.createDataFrame([(line,)], "line string").select(fields(F.col("line")).alias("f")).first().f is None


@pytest.mark.parametrize(("value", "kind"), [("10\r", "int"), ("10\n", "bigint"), ("2024-01-01\r", "date"), ("20240101\n", "date")])
def test_line_ends_behind_a_value_do_not_convert(spark, value, kind):
    df = spark.createDataFrame([(value,)], "raw string")
    assert df.select(typed_value(F.col("raw"), kind).alias("v")).first().v is None
