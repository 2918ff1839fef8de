import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import cells as C
from tessera.sources.tabs import normalize_headers


def one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_headers_trimmed_and_lowercased(spark):
    df = spark.createDataFrame([(1,)], "` Customer_ID ` int")
    assert normalize_headers(df).columns == ["customer_id"]


def test_strip_removes_unicode_edges_and_blanks(spark):
    assert one(spark, ["\t C1 \n", " a b ", "   ", None], C.strip_text) == ["C1", "a b", None, None]


def test_trimming_searches_only_cells_with_an_unusual_edge(spark):
    values = ["C1", "C1\u3000", "\xa0C1", "~x\t", "\x7f", "é ", "!", " ", "", None]
    every_edge = one(spark, values, lambda c: F.btrim(c, F.lit(C.WHITE_SPACE)))
    assert one(spark, values, C.trimmed) == every_edge
    assert one(spark, values, C.strip_text) == [v or None for v in every_edge]
    assert "CASE WHEN" in str(C.trimmed(F.col("x")))


def test_iso_dates_read_as_their_layout_does(spark):
    values = ["0001-01-01", "9999-12-31", "2024-02-29", "2023-02-29", "2023-13-01", "2023-01-5T", "2023-1-05", "2023-01-05\n"]
    by_layout = one(spark, values, lambda c: F.to_date(F.try_to_timestamp(C.trimmed(c), F.lit("yyyy-MM-dd"))))
    assert one(spark, values, C.parse_date) == by_layout


def test_blank_cells_become_null_but_text_is_kept(spark):
    assert one(spark, [" x ", "", " \t", None], C.blank_to_null) == [" x ", None, None, None]


def test_dates(spark):
    got = one(spark, ["2025-08-26", "8/26/2025", "8/26/2025 17:11:55", " 2025-08-26 ", "2/30/2025", "31/12/2019",
                      "None", ""], C.parse_date)
    d = datetime.date(2025, 8, 26)
    assert got == [d, d, d, d, None, None, None, None]


def test_decimals_round_half_up_and_read_exponents(spark):
    assert one(spark, ["4.25", "1.15", "10"], lambda c: C.parse_decimal(c, T.DecimalType(2, 1))) == [
        Decimal("4.3"), Decimal("1.2"), None]
    assert one(spark, ["1e3", "1.2345e+03", "-49.00", "NaN", "***", ""],
               lambda c: C.parse_decimal(c, T.DecimalType(18, 2))) == [
        Decimal("1000.00"), Decimal("1234.50"), Decimal("-49.00"), None, None, None]


def test_integers(spark):
    assert one(spark, ["25", "25.0", "3.4e1", "25.5", "", "abc", "-1"], C.parse_int) == [25, 25, 34, None, None, None, -1]


def test_flags_never_null(spark):
    assert one(spark, ["1", "1.0", "TRUE", "true", "0", "2", "yes", "", None], C.parse_flag) == [
        True, True, True, True, False, False, False, False, False]
