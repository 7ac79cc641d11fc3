"""Physical-layout helpers shared by the operators.

* :func:`spread` - give CPU-heavy per-row work enough partitions. Only an input of a
  few splits (some GB at most) that leaves half of the task slots idle is redistributed over them;
  others pass through untouched, however many slots there are.
* :func:`enough_partitions` - give joins and aggregates as many partitions as their input needs.
* :func:`fence` - evaluate a projection exactly once. Catalyst pushes filters
  below projections by inlining the projected expressions, so a filter on a
  parsed or computed column re-evaluates the parse (or the zone lookup) that
  produced it. Passing the rows through a one-element ``inline`` generator
  keeps filters above it; the generator is code-generated and copies nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FEW_PARTITIONS = 32  # about 4 GB at Spark's usual split size
SHUFFLED_PER_SPLIT = 4  # a compressed split of 128 MB unpacks to some 600 MB of shuffled rows


def spread(df: DataFrame) -> DataFrame:
    slots = df.sparkSession.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    return df.repartition(slots) if partitions < FEW_PARTITIONS and 2 * partitions <= slots else df


@contextmanager
def enough_partitions(*tables: DataFrame) -> Iterator[int]:
    """Within it, jobs over ``tables`` shuffle into enough partitions for each to be sorted in a task's memory.

    Raises the session's number of shuffle partitions with the splits of the tables and puts it back afterwards. Adaptive
    execution joins partitions that turn out small. Only jobs that run within it profit, not plans made there and run later.
    Gives the number that the tables need, for steps that take one.
    """
    conf, name = tables[0].sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    needed = SHUFFLED_PER_SPLIT * sum(table.rdd.getNumPartitions() for table in tables)
    conf.set(name, str(max(int(before), needed)))
    try:
        yield needed
    finally:
        conf.set(name, before)


def fence(df: DataFrame) -> DataFrame:
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
