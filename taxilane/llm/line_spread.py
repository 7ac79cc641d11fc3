"""Remove lines that many sites share, such as licence notices, banners and cookie hints.

What counts is on how many distinct sites a line stands, not how often: a site may repeat its own
lines. A HyperLogLog sketch per line hash estimates that, and sketches from all tasks merge in the
aggregation, so a line that is everywhere costs no more to shuffle than a rare one. Where an estimate
is too near the threshold to decide, the distinct sites of that line are counted exactly.

Copies of a whole document share their lines, too, but there a line stands between the same lines nearly
everywhere. Furniture borders on the text of each page, which always differs. So a passage goes if its first
line follows, or its last line precedes, ever different lines, however much of a page it makes up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilane.llm.store import pack_others, stored, unpack_others
from taxilane.operators.layout import fence

LEAST_SITES = 5
#: At least three words; shorter lines coincide by chance.
LONG_LINE = r"[^\x20\x09-\x0D][\x20\x09-\x0D]+[^\x20\x09-\x0D]++[\x20\x09-\x0D]+[^\x20\x09-\x0D]"
#: A side of a line is varied if so many documents have another line there than the most usual one,
LEAST_VARIED = 0.3
#: and if the most usual one has at most this share of all lines there. Ends of texts are no lines.
MOST_USUAL = 0.5
SKETCH_BITS = 12  # 1.6 % standard error
DOUBT = 0.1  # estimates within this share of the threshold, and within one site, are counted exactly
WORD = r"[^\x20\x09-\x0D]+"


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines_in_order(text: str) -> Column:
    """Hashes of a text's lines that are long enough to judge."""
    return F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(LONG_LINE)), _line_hash)


def _long_lines(text: str) -> Column:
    return F.array_distinct(_lines_in_order(text))


def spread_lines(documents: DataFrame, site: str) -> DataFrame:
    """``(line)``: hashes of the lines of ``text`` that stand on at least :data:`LEAST_SITES` distinct sites.

    Rows without a text or a site are not counted.
    """
    lines = documents.where(F.col(site).isNotNull()).select(F.col(site).cast("string").alias("site"), F.explode(_long_lines("text")).alias("line"))
    # A line of so many sites occurs at least as often. Counting rows first spares unique lines a sketch.
    # They are written first: Spark can split a very common line's rows in the join only if nothing is aggregated there.
    frequent = stored(lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_SITES).select("line"), "frequent-lines")
    repeated = stored(lines.join(frequent, "line", "left_semi"), "repeated-lines")
    sketched = stored(repeated.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")), "line-sites")
    doubtful = F.abs(F.col("sites") - LEAST_SITES) <= F.greatest(F.lit(1), F.lit(DOUBT * LEAST_SITES))
    exact = (repeated.join(sketched.where(doubtful), "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("sites")))
    return sketched.where(~doubtful).union(exact).where(F.col("sites") >= LEAST_SITES).select("line")


def _varied(places: DataFrame, side: str) -> DataFrame:
    """``(line, varied_<side>)``: whether ever different lines stand on this side of a line."""
    usual = places.groupBy("line", side).agg(F.sum("copies").alias("n")).withColumn("beside", F.when(F.col(side).isNotNull(), F.col("n")).otherwise(0))
    most, beside = F.max("beside"), F.sum("beside")
    return usual.groupBy("line").agg(((beside - most >= LEAST_VARIED * F.sum("n")) & (most <= MOST_USUAL * beside)).alias(f"varied_{side}"))


def furniture(documents: DataFrame, spread: DataFrame) -> DataFrame:
    """``(of, found)``: for the hash of each text, those of its lines in ``spread (line)`` that are not there because the text is a copy."""
    # One row for each distinct text, however many documents share it.
    texts = (documents.where("text is not null").select(F.xxhash64("text").alias("of"), _lines_in_order("text").alias("lines"))
             .where(F.size("lines") > 0).groupBy("of").agg(F.first("lines").alias("lines"), F.count("*").alias("copies")))
    lines = F.transform("lines", lambda line, at: F.struct(
        at.alias("at"), line.alias("line"), F.when(at > 0, F.get("lines", at - 1)).alias("before"), F.get("lines", at + 1).alias("after")))
    places = stored(texts.select("of", "copies", F.inline(lines)).join(spread, "line", "left_semi"), "spread-places")
    # b: varied on both sides, p: before, n: after, s: on neither.
    before, after = F.col("varied_before"), F.col("varied_after")
    kinds = stored(_varied(places, "before").join(_varied(places, "after"), "line").select(
        "line", F.when(before & after, "b").when(before, "p").when(after, "n").otherwise("s").alias("kind")), "line-kinds")
    marked = fence(places.join(kinds, "line").groupBy("of").agg(F.sort_array(F.collect_list(F.struct("at", "line", "kind"))).alias("marks")))
    # A passage runs on from a line of kind p, and up to one of kind n; an o stands where other lines lie between.
    order = F.array_join(F.transform("marks", lambda m, i: F.concat(
        F.when((i > 0) & (F.get("marks", i - 1)["at"] != m["at"] - 1), "o").otherwise(""), m["kind"])), "")
    order = F.regexp_replace(order, r"(?<=p)s|(?!^)\Gs", "p")
    order = F.reverse(F.regexp_replace(F.reverse(order), r"(?<=n)s|(?!^)\Gs", "n"))
    judged = fence(marked.withColumn("kinds", F.split(F.replace(order, F.lit("o"), F.lit("")), "")))
    gone = F.filter("marks", lambda m, i: F.get("kinds", i) != "s")
    return judged.select("of", F.array_distinct(F.transform(gone, lambda m: m["line"])).alias("found")).where(F.size("found") > 0)


def remove_spread_lines(documents: DataFrame, site: str = "source") -> DataFrame:
    """Return ``documents (text, ...)`` without the lines that many sites share.

    All rows and columns stay; ``removed_lines`` and ``removed_words`` are added, replacing columns of these
    names. Lines stay where they are shared because whole documents are copied, and a text without any other word stays as
    it is; else they go, whatever their share of the text. Lines are compared without surrounding blanks; lines of one or two words always stay. Null texts stay null, and an empty table stays empty.
    """
    columns = [c for c in documents.columns if c not in ("removed_lines", "removed_words")]
    documents = pack_others(documents.select(*[F.col(f"`{c}`") for c in columns]), *dict.fromkeys(("text", site)))
    spread = stored(spread_lines(documents, site), "spread-lines")
    found = furniture(documents, spread)
    joined = documents.join(found, F.xxhash64("text") == F.col("of"), "left")
    bad = F.filter(F.split("text", "\n"), lambda line: F.array_contains("found", _line_hash(line)))
    counted = fence(joined.withColumn("gone", F.when(F.col("found").isNotNull(), bad)))
    gone = F.regexp_count(F.array_join("gone", "\n"), F.lit(WORD))
    removes = F.col("gone").isNotNull() & (gone < F.regexp_count("text", F.lit(WORD)))
    decided = fence(counted.withColumn("removed_words", F.when(removes, gone).otherwise(0)))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("found", _line_hash(line))), "\n")
    cleaned = decided.select(F.when(F.col("removed_words") > 0, left).otherwise(F.col("text")).alias("text"),
                             *[c for c in documents.columns if c != "text"], "removed_words",
                             F.when(F.col("removed_words") > 0, F.size("gone")).otherwise(0).alias("removed_lines"))
    return unpack_others(cleaned, columns, "removed_lines", "removed_words")
