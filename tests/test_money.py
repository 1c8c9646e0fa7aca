"""div_half_up must round exactly once, half away from zero, for any sign and scale."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ordermart.functions.money import div_half_up


def _expected(num, den, places=2, times=1):
    if den == 0:
        return None
    q = Decimal(num) * times / Decimal(den)
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_div_half_up_cases(spark):
    cases = [("2.01", 2), ("1.005", 1), ("-2.01", 2), ("0.00", 5), ("10.00", 3), ("12.50", 0),
             ("99999999.99", 7), ("-0.05", 10), ("1.15", 2), ("7.00", -4)]
    rows = [(Decimal(a).quantize(Decimal("0.001")), b) for a, b in cases]
    df = spark.createDataFrame(rows, "a decimal(12,3), b long")
    got = [r.q for r in df.select(div_half_up(F.col("a"), F.col("b"), num_scale=3).alias("q")).collect()]
    assert got == [_expected(a, b) for a, b in rows]


def test_share_of_total(spark):
    df = spark.createDataFrame([(Decimal("85.00"), Decimal("132.02")), (Decimal("47.02"), Decimal("132.02"))],
                               "a decimal(18,2), b decimal(18,2)")
    got = [r.q for r in df.select(div_half_up(F.col("a"), F.col("b"), 2, 2, 2, times=100).alias("q")).collect()]
    assert got == [Decimal("64.38"), Decimal("35.62")]
