import random

import pytest
from pyspark.sql import functions as F

from taxilane.operators import models as M
from taxilane.operators.ingest import RIDE_KEY


def _training(spark, rows):
    return spark.createDataFrame(rows, "cost double, rate_code int, duration int, distance double")


def test_exact_coefficients_and_flat_fare(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(200):
        d, k = rng.randint(60, 3000), rng.uniform(0.5, 20)
        rows.append((2 + 0.5 * d + 1.25 * k, 1, d, k))
        rows.append((52.0, 2, d, k))
    rows += [(5.0, 3, 100, 1.0), (6.0, 3, 200, 2.0)]                      # too few rows
    rows += [(float(i), 4, i, 2.0 * i) for i in range(1, 20)]             # collinear inputs
    fit = {r["rateCode"]: r for r in M.fit_fare_formulas(_training(spark, rows)).collect()}
    assert fit[1]["intercept"] == pytest.approx(2) and fit[1]["coeff_seconds"] == pytest.approx(0.5)
    assert fit[1]["coeff_km"] == pytest.approx(1.25) and fit[1]["rows"] == 200
    assert fit[2]["intercept"] == pytest.approx(52) and abs(fit[2]["coeff_km"]) < 1e-9
    assert fit[3]["intercept"] is None and fit[3]["rows"] == 2
    assert fit[4]["coeff_seconds"] is None


def test_predictions_and_mse(spark):
    rows = [(10.0, 1, 100, 1.0), (12.0, 1, 200, 2.0), (15.0, 1, 300, 2.5), (30.0, 1, 50, 9.0), (None, 1, 60, 1.0)]
    t = _training(spark, rows)
    preds = M.fare_predictions(t, M.fit_fare_formulas(t))
    assert preds.count() == 5
    mse = M.regression_mse(preds).first()
    pdf = preds.toPandas().dropna()
    assert mse["rows"] == 4 and mse["mse"] == pytest.approx(((pdf.cost - pdf.prediction) ** 2).mean())


def test_split_is_stable_and_near_seventy_thirty(spark):
    n = 20000
    df = spark.range(n).select(F.concat(F.lit("M"), (F.col("id") % 97).cast("string")).alias("medallion"),
                               F.concat(F.lit("H"), F.col("id").cast("string")).alias("hack_license"),
                               F.timestamp_seconds(F.col("id") * 7).cast("timestamp_ntz").alias("pickup_datetime"))
    a = M.assign_side(df)
    b = M.assign_side(df.repartition(13).orderBy(F.rand(5)))
    sa = {tuple(r[k] for k in RIDE_KEY): r["side"] for r in a.collect()}
    sb = {tuple(r[k] for k in RIDE_KEY): r["side"] for r in b.collect()}
    assert sa == sb
    share = sum(1 for v in sa.values() if v == "test") / n
    assert abs(share - 0.3) <= 3 * (0.21 / n) ** 0.5 + 1 / n


def test_sample_bounds(spark):
    df = spark.range(10000)
    s = M.sample_rows(df, 0.2, 500)
    assert s.count() == 500
    small = M.sample_rows(spark.range(1000), 0.2, 500).count()
    assert abs(small - 200) <= 3 * (0.16 * 1000) ** 0.5 + 1
