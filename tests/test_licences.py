import datetime as dt
import random

from taxilane.operators import licences
from taxilane.session import shared_dir

SCHEMA = "hack_license string, medallion string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def _t(s):
    return dt.datetime(2013, 1, 1) + dt.timedelta(seconds=s)


def _plain(rows):
    out = []
    for licence in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == licence]
        runs = [r for r in own if r[3] and r[3] > r[2]]
        times = sorted({t for r in runs for t in r[2:]})
        used = [len({r[1] for r in runs if r[2] <= t < r[3]}) for t in times]
        peak = max(used, default=0)
        shared = sum(int((b - a).total_seconds()) for a, b, n in zip(times, times[1:], used) if n >= 2)
        out.append((licence, len(own), len({r[1] for r in own}), peak, times[used.index(peak)] if peak else None, shared))
    return sorted(out, key=lambda r: r[0])


def test_use_of_licences_equals_a_plain_sweep_however_many_slices(spark):
    # Made-up rides: licence "P" drives many taxis at once; the others have few rides, some without a usable drop-off.
    draw = random.Random(3)
    rows = []
    for i in range(500):
        start = draw.randrange(0, 200_000, 100)
        rows.append(("P", f"M{draw.randrange(12)}", _t(start), None if i % 17 == 0 else _t(start + draw.randrange(-200, 4000, 100))))
    rows += rows[:20]
    rows += [("A", "M1", _t(0), _t(10)), ("A", "M2", _t(10), _t(20)), ("A", "M2", _t(5), _t(5)), ("B", "M1", _t(9), None)]
    rides = spark.createDataFrame(rows, SCHEMA)
    for slices in (1, 9):
        assert sorted(map(tuple, licences.licence_use(rides, slices).collect())) == _plain(rows)


def test_rides_of_shared_licences_are_set_aside(spark, tmp_path):
    rows = [("A", "M1", _t(0), _t(10)), ("A", "M2", _t(9), _t(20)), ("A", "M3", _t(90), _t(99)), ("B", "M1", _t(0), _t(10)), ("B", "M2", _t(10), _t(20))]
    use = licences.write_shared_licences(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert {r.hack_license: r.peak_taxis for r in use.collect()} == {"A": 2, "B": 1}
    assert sorted(r.medallion for r in spark.read.parquet(f"{tmp_path}/rides").collect()) == ["M1", "M2", "M3"]
    empty = licences.licence_use(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0


def test_slices_of_use_grow_with_the_rides(spark, tmp_path):
    rows = [("A", f"M{i % 7}", _t(100 * i), _t(100 * i + 150)) for i in range(400)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    shared = f"{shared_dir(spark)}/use-slices-*"
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        use = licences.write_shared_licences(spark.createDataFrame(rows, SCHEMA).repartition(12), str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r.rides, r.taxis, r.peak_taxis, r.shared_seconds) for r in use] == [(400, 7, 2, 399 * 50)]
    assert spark.read.parquet(shared).where("hack_license = 'A'").agg({"slice": "max"}).first()[0] > 12
