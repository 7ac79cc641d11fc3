"""Zone outlines: areas, claim order, edges and the grid-cell index.

Point-in-polygon for every pickup and drop-off is the hottest step of the
ingest. Instead of testing each point against every outline edge, the zones
are indexed on a grid of cells 2^-bits degrees wide (exact binary fractions,
so a point's cell is computed without rounding error):

* a cell no outline edge passes through is wholly inside or wholly outside a
  zone; its status is decided once, at build time, from the cell centre;
* a cell an outline passes through ("mixed") carries, per zone ring, the edges
  a horizontal ray from any point of that cell can meet, so the point is then
  judged exactly by ray casting over a handful of edges.

Points reach the index through an equi-join on the cell. The index depends on
the zone outlines only, not on the ride data; its size is checked before it is
broadcast, and the join falls back to a shuffle join beyond the limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilane.functions import geometry as G
from taxilane.session import shared_dir

DEFAULT_BITS = 9
# A broadcast index may hold at most this many cells and edge references.
MAX_BROADCAST_CELLS = 4_000_000
MAX_BROADCAST_EDGE_REFS = 8_000_000
# Coordinates beyond this magnitude (degrees) cannot lie in any outline cell.
_COORD_LIMIT = 1.0e6


def _ring_area(pts: Column) -> Column:
    n = F.size(pts)
    twice = F.aggregate(
        F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>")),
        F.lit(0.0),
        lambda acc, i: acc + (pts[i][0] * pts[i + 1][1] - pts[i + 1][0] * pts[i][1]))
    return F.abs(twice) / 2


def polygon_area(geometry: Column) -> Column:
    """Planar area: per polygon |outer| minus |holes|, summed over the polygons."""
    def one(poly):
        holes = F.aggregate(F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0))),
                            F.lit(0.0), lambda acc, r: acc + _ring_area(r))
        return _ring_area(poly[0]) - holes
    return F.aggregate(geometry, F.lit(0.0), lambda acc, p: acc + one(p))


def zone_priority(zones: DataFrame, label: str = "borough", code: str = "borough_code") -> DataFrame:
    """Area and claim order: lower code first, then larger area, then file position.

    The window has no partition key on purpose: it orders the zone table, which
    is a fixed handful of outlines, not ride data.
    """
    with_area = zones.select("feature_pos", label, code, polygon_area(F.col("geometry")).alias("area"))
    w = Window.orderBy(F.col(code).asc_nulls_last(), F.col("area").desc(), F.col("feature_pos"))
    return with_area.withColumn("priority", F.row_number().over(w))


def zone_edges(zones: DataFrame) -> DataFrame:
    """One row per outline edge: feature_pos, poly, ring, hole, k (position in ring), x1, y1, x2, y2.

    A ring whose last point differs from its first is closed with one more edge.
    """
    polys = zones.select("feature_pos", F.posexplode("geometry").alias("poly", "rings"))
    rings = polys.select("feature_pos", "poly", F.posexplode("rings").alias("ring", "pts"))
    n = F.size("pts")
    pts = F.col("pts")
    idx = F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))
    seg = F.transform(idx, lambda i: F.struct(pts[i][0].alias("x1"), pts[i][1].alias("y1"),
                                              pts[i + 1][0].alias("x2"), pts[i + 1][1].alias("y2")))
    last = pts[n - 1]
    closing = F.when((n >= 3) & ((last[0] != pts[0][0]) | (last[1] != pts[0][1])),
                     F.array(F.struct(last[0].alias("x1"), last[1].alias("y1"),
                                      pts[0][0].alias("x2"), pts[0][1].alias("y2")))) \
        .otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))
    return (rings.select("feature_pos", "poly", "ring", (F.col("ring") > 0).alias("hole"),
                         F.posexplode(F.concat(seg, closing)).alias("k", "e"))
            .select("feature_pos", "poly", "ring", "hole", "k", "e.x1", "e.y1", "e.x2", "e.y2"))


@dataclass
class ZoneIndex:
    """Grid-cell index of a zone table.

    ``cells`` has one row per cell any zone covers or crosses: ``cell_x``,
    ``cell_y`` and ``entries``, the covering zones in claim order, each a struct
    ``priority, feature_pos, label, mixed, rings``.
    """

    cells: DataFrame
    bits: int
    broadcastable: bool

    @property
    def scale(self) -> float:
        return float(2 ** self.bits)


def _edge_bands(edges: DataFrame, scale: float) -> DataFrame:
    """Explode each edge over the grid rows its y-range touches."""
    S = F.lit(scale)
    return (edges
            .withColumn("minx", F.least("x1", "x2")).withColumn("maxx", F.greatest("x1", "x2"))
            .withColumn("miny", F.least("y1", "y2")).withColumn("maxy", F.greatest("y1", "y2"))
            .withColumn("j", F.explode(F.sequence(F.floor(F.col("miny") * S),
                                                  F.floor(F.col("maxy") * S)))))


def build_zone_index(zones: DataFrame, priority: DataFrame, label: str, bits: int = DEFAULT_BITS,
                     check_size: bool = True) -> ZoneIndex:
    """Build the grid-cell index of ``zones`` (typed zone rows, see sources.geojson).

    The index is written once to the session's checkpoint folder, which cuts
    its lineage: lookups never re-run the build.

    ``priority`` holds ``feature_pos, priority`` (see :func:`zone_priority`) and
    ``label`` names the column reported for a holding zone.
    """
    scale = float(2 ** bits)
    S = F.lit(scale)
    eps = F.lit(1e-9)
    # The build reads these small tables from several branches; keep them until the index is written.
    bands = _edge_bands(zone_edges(zones), scale).persist()

    # Cells each edge passes through: clip the edge to the row, widen slightly.
    j0, j1 = F.col("j") / S, (F.col("j") + 1) / S
    ylo, yhi = F.greatest(F.col("miny"), j0), F.least(F.col("maxy"), j1)
    slope = F.try_divide(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    xa = F.when(F.col("y1") == F.col("y2"), F.col("minx")).otherwise(F.col("x1") + (ylo - F.col("y1")) * slope)
    xb = F.when(F.col("y1") == F.col("y2"), F.col("maxx")).otherwise(F.col("x1") + (yhi - F.col("y1")) * slope)
    xl = F.greatest(F.col("minx"), F.least(xa, xb) - eps)
    xh = F.least(F.col("maxx"), F.greatest(xa, xb) + eps)
    mixed = (bands.select("feature_pos", "j", F.explode(F.sequence(F.floor(xl * S), F.floor(xh * S))).alias("i"))
             .distinct().persist())

    # Mixed cells keep, per ring, the band edges reaching at least the cell's left side.
    edge_struct = F.struct("x1", "y1", "x2", "y2")
    band_edges = bands.select("feature_pos", "j", "poly", "ring", "hole", "maxx", edge_struct.alias("e"))
    mixed_rings = (mixed.join(band_edges, ["feature_pos", "j"])
                   .where(F.col("maxx") >= F.col("i") / S)
                   .groupBy("feature_pos", "i", "j", "poly", "ring", "hole")
                   .agg(F.collect_list("e").alias("edges"))
                   .groupBy("feature_pos", "i", "j")
                   .agg(F.collect_list(F.struct("poly", "hole", "edges")).alias("rings")))

    # Other cells inside a zone's bounding box: classify the cell centre once.
    bbox = bands.groupBy("feature_pos").agg(
        F.floor(F.min("minx") * S).alias("i0"), F.floor(F.max("maxx") * S).alias("i1"),
        F.min("j").alias("bj0"), F.max("j").alias("bj1"))
    cells = (bbox.select("feature_pos", F.explode(F.sequence("i0", "i1")).alias("i"), "bj0", "bj1")
             .select("feature_pos", "i", F.explode(F.sequence("bj0", "bj1")).alias("j"))
             .join(mixed, ["feature_pos", "i", "j"], "left_anti"))
    cy = (F.col("j") + 0.5) / S
    crossings = (bands.where((F.col("y1") > cy) != (F.col("y2") > cy))
                 .select("feature_pos", "j", "poly", "ring", "hole",
                         (F.col("x1") + (cy - F.col("y1")) * slope).alias("xc"))
                 .groupBy("feature_pos", "j", "poly", "ring", "hole")
                 .agg(F.collect_list("xc").alias("xs")))
    cx = (F.col("i") + 0.5) / S
    ring_state = (cells.join(crossings, ["feature_pos", "j"])
                  .select("feature_pos", "i", "j", "poly", "hole",
                          ((F.size(F.filter("xs", lambda x: x > cx)) % 2) == 1).alias("odd"))
                  .groupBy("feature_pos", "i", "j")
                  .agg(F.collect_list(F.struct("poly", "hole", "odd")).alias("rs")))
    rs = F.col("rs")
    held = F.exists(rs, lambda r: (~r["hole"]) & r["odd"] & ~F.exists(
        rs, lambda h: h["hole"] & (h["poly"] == r["poly"]) & h["odd"]))
    inside_cells = ring_state.where(held).select("feature_pos", "i", "j")

    rings_type = mixed_rings.schema["rings"].dataType.simpleString()
    attrs = priority.select("feature_pos", "priority", F.col(label).cast("string").alias("label"))
    entries = (inside_cells.select("feature_pos", "i", "j", F.lit(False).alias("mixed"),
                                   F.lit(None).cast(rings_type).alias("rings"))
               .unionByName(mixed_rings.select("feature_pos", "i", "j", F.lit(True).alias("mixed"), "rings"))
               .join(attrs, "feature_pos"))
    index = (entries.groupBy(F.col("i").alias("cell_x"), F.col("j").alias("cell_y"))
             .agg(F.sort_array(F.collect_list(F.struct("priority", "feature_pos", "label", "mixed", "rings")))
                  .alias("entries")))

    shared_dir(index.sparkSession)
    index = index.checkpoint(eager=True)
    bands.unpersist()
    mixed.unpersist()
    broadcastable = True
    if check_size:
        stats = index.agg(F.count(F.lit(1)).alias("cells"), F.sum(F.aggregate(
            "entries", F.lit(0), lambda acc, e: acc + F.coalesce(F.aggregate(
                e["rings"], F.lit(0), lambda a, r: a + F.size(r["edges"])), F.lit(0)))).alias("refs")).first()
        broadcastable = (stats["cells"] <= MAX_BROADCAST_CELLS
                         and (stats["refs"] or 0) <= MAX_BROADCAST_EDGE_REFS)
    return ZoneIndex(index, bits, broadcastable)


def cell_of(coord: Column, scale: float) -> Column:
    """Grid cell number of a coordinate; NULL when absent or absurdly large."""
    return F.when(F.abs(coord) < F.lit(_COORD_LIMIT), F.floor(coord * F.lit(scale)))


def attach_entries(df: DataFrame, index: ZoneIndex, x: str, y: str, out: str) -> DataFrame:
    """Left-join each row's point (columns ``x``, ``y``) to its cell's zone entries.

    The index side is projected the same way for every lookup, so several
    lookups in one plan (pickup and drop-off) share a single broadcast.
    """
    idx = index.cells.select(F.col("cell_x").alias("_ix"), F.col("cell_y").alias("_iy"),
                             F.col("entries").alias("_ie"))
    if index.broadcastable:
        idx = F.broadcast(idx)
    keyed = (df.withColumn("_px", cell_of(F.col(x), index.scale))
             .withColumn("_py", cell_of(F.col(y), index.scale)))
    joined = keyed.join(idx, (F.col("_px") == F.col("_ix")) & (F.col("_py") == F.col("_iy")), "left")
    return joined.drop("_px", "_py", "_ix", "_iy").withColumnRenamed("_ie", out)


def holds(e: Column, px: Column, py: Column) -> Column:
    """The entry's zone holds the point strictly inside."""
    return (~e["mixed"]) | G.inside_rings(e["rings"], px, py)


def first_holding_label(entries: Column, px: Column, py: Column, none_label: str = "NA") -> Column:
    """Label of the first zone in claim order holding the point; ``none_label`` if none; NULL for a NULL point."""
    first = F.get(F.filter(entries, lambda e: holds(e, px, py)), 0)
    return F.when(px.isNull() | py.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.coalesce(first["label"], F.lit(none_label)))
