import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from taxilane.operators import models as M
from taxilane.plans import jobs
from taxilane.plans import queries as Q


@pytest.fixture(scope="module")
def rides_path(spark, small_dir):
    return Q.rides_path(spark, small_dir)


def test_fare_models_reload_and_refit(spark, rides_path, tmp_path):
    out = str(tmp_path / "fare")
    summary = {r["rateCode"]: r for r in jobs.run_fare_models(spark, rides_path, out).collect()}
    split = spark.read.parquet(f"{out}/split")
    refit = {r["rateCode"]: r for r in M.fit_fare_formulas(split.where(F.col("side") == "train")).collect()}
    saved = spark.read.parquet(f"{out}/predictions")
    for code, row in summary.items():
        if row["intercept"] is None:
            continue
        assert row["intercept"] == pytest.approx(refit[code]["intercept"], rel=1e-6, abs=1e-6)
        assert row["coeffs"][0] == pytest.approx(refit[code]["coeff_seconds"], rel=1e-6, abs=1e-9)
        assert row["coeffs"][1] == pytest.approx(refit[code]["coeff_km"], rel=1e-6, abs=1e-9)
        a, b = row["formula"].replace(" * seconds + ", "|").replace(" * km + ", "|").split("|")[:2]
        assert float(a) == pytest.approx(row["coeffs"][0], abs=1e-12) and float(b) == pytest.approx(row["coeffs"][1], abs=1e-12)
        mine = saved.where(F.col("rate_code") == code)
        mse = mine.agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0]
        assert row["mse"] == pytest.approx(mse)
        model = PipelineModel.load(f"{out}/models/rate_code={code}")
        test = split.where((F.col("side") == "test") & (F.col("rate_code") == code))
        again = sorted(r[0] for r in model.transform(test).select("prediction").collect())
        assert again == pytest.approx(sorted(r[0] for r in mine.select("prediction").collect()))


def test_congestion_model_beats_the_mean(spark, rides_path, tmp_path):
    out = str(tmp_path / "gbt")
    m = jobs.run_congestion_model(spark, rides_path, out).first()
    split = spark.read.parquet(f"{out}/split")
    assert m["train_rows"] == split.where(F.col("side") == "train").count()
    assert m["test_rows"] == split.where(F.col("side") == "test").count()
    assert m["mse"] < m["baseline_mse"]
    model = PipelineModel.load(f"{out}/model")
    saved = sorted(r[0] for r in spark.read.parquet(f"{out}/predictions").select("prediction").collect())
    again = sorted(r[0] for r in model.transform(split.where(F.col("side") == "test")).select("prediction").collect())
    assert again == pytest.approx(saved)


def test_ingest_refuses_to_overwrite(spark, small_dir, tmp_path):
    out = str(tmp_path / "rides")
    args = [f"{small_dir}/trip_records.parquet", f"{small_dir}/fare_records.parquet",
            f"{small_dir}/borough_zones.parquet", out]
    jobs.run_ingest(spark, *args)
    with pytest.raises(Exception):
        jobs.run_ingest(spark, *args)
