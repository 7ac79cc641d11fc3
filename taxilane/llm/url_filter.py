"""Allow or block pages by their URL: written rules first, a learned model for all others.

The model is a logistic regression on hashed character n-grams of host and path, trained on
a small table of labelled URLs. Pages are judged row by row inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
BUCKETS = 1 << 14
PENALTY = 0.001

#: Written rules: verdict, host, path. A rule also holds for subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Invented URLs that show what to block: spam, gambling, pills, adult sites, counterfeits, malware.
BLOCKED_URLS = (
    "http://casino-bonus.test/slots", "https://www.online-casino.test/en/12", "https://free-casino.test/win", "http://best-bets.test/odds",
    "https://free-bets.test/today", "https://www.sports-bets.test/en/98", "http://poker-room.test/join", "https://bet-and-win.test/fr/7",
    "http://cheap-pills.test/order", "https://www.diet-pills.test/en/34", "https://buy-pills.test/viagra", "http://cheap-meds.test/cialis",
    "https://pharma-cheap.test/no-prescription", "http://spam-farm.test/a/1", "https://www.link-farm.test/en/5", "https://seo-spam.test/backlinks",
    "http://click-farm.test/en/71", "https://content-farm.test/de/2", "https://free-money.test/claim", "http://fast-loans.test/payday",
    "https://cheap-loans.test/apply", "http://replica-watches.test/rolex", "https://www.cheap-replica.test/bags", "http://xxx-videos.test/free",
    "https://adult-cams.test/live", "https://www.free-porn.test/en/3", "http://hot-singles.test/chat", "https://crack-keygen.test/download",
    "https://adult-zone.test/en/41.html", "http://www.adult-shop.test/en/7120/", "https://adult-films.test/fr/35", "http://m.adult-dating.test/en/9",
    "https://ads-server.test/en/6", "http://track-ads.test/pixel", "https://ads-click.test/en/812.html", "http://www.ads-tracker.test/de/18",
    "http://free-cracks.test/serial", "https://warez-torrent.test/movies", "http://win-prize.test/iphone", "https://free-prizes.test/spin",
)

#: Invented URLs of ordinary sites: news, schools, shops, blogs, documentation.
ALLOWED_URLS = (
    "https://news.daily.test/en/2041", "http://www.city-news.test/politics", "https://blog.garden.test/en/17.html", "https://blog.kitchen.test/fr/88",
    "https://docs.library.test/en/guide", "http://wiki.maths.test/algebra", "https://www.university.test/courses", "https://m.weather.test/de/5",
    "https://www.museum.test/es/collection", "http://school.test/timetable", "https://recipes.test/soup", "https://blog.travel.test/en/4051/",
    "http://forum.cycling.test/thread/12", "https://www.hospital.test/contact", "https://archive.history.test/1914", "https://journal.physics.test/article/7",
    "http://m.sport.test/results", "https://www.theatre.test/programme", "https://support.printer.test/en/manual", "https://data.census.test/tables",
    "http://www.thestation.test/en/625", "https://thenorth.test/en/31.html", "https://others.test/fr/902", "https://m.thinner.test/en/77",
    "https://www.earth.test/en/8#top", "http://blog.nation.test/en/15?page=2", "https://weather.test/de/330/", "http://anthem.test/es/41",
    "https://threadneedle.test/en/5087.html", "https://ethan.test/en/2275.html", "http://that.test/en/6160", "https://m.lathe.test/en/443.html",
    "https://www.station.test/en/1208/", "http://blog.thistle.test/en/99.html", "https://terrier.test/es/71.html", "http://notable.test/en/3391",
    "https://math.test/en/744.html", "https://hearth.test/en/9012/", "http://www.thanet.test/de/640.html", "https://another.test/en/58",
    "https://www.books.test/novels", "https://orchestra.test/concerts", "http://parliament.test/debates", "https://www.bakery.test/bread",
)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``(url, label)``: the examples above, label 1 for those to block."""
    return spark.createDataFrame([(u, 1.0) for u in BLOCKED_URLS] + [(u, 0.0) for u in ALLOWED_URLS], "url string, label double")


def add_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both are empty where it is null or has no ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.substr("url", F.instr("url", "://") + 3))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")),
                              "path": F.coalesce(path, F.lit(""))})


def _rule(rules: Sequence[tuple[str, str, str]], value: int | None) -> Column:
    """The longest rule that fits host and path: as text, or its part ``value``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):  # the last one tested first is the longest
        fits = (F.concat(F.lit("."), "host").endswith("." + rule[1])) & F.col("path").startswith(rule[2])
        found = F.when(fits, rule[1] + rule[2] if value is None else rule[value]).otherwise(found)
    return found


def _features() -> list:
    grams = [NGram(n=n, inputCol="characters", outputCol=f"grams_{n}") for n in GRAMS]
    hashed = [HashingTF(numFeatures=BUCKETS, binary=True, inputCol=f"grams_{n}", outputCol=f"hashed_{n}") for n in GRAMS]
    return [*grams, *hashed, VectorAssembler(inputCols=[f"hashed_{n}" for n in GRAMS], outputCol="features")]


def _characters(pages: DataFrame) -> DataFrame:
    # Marks around host and path let n-grams tell their beginnings and ends.
    return pages.withColumn("characters", F.split(F.concat(F.lit("^"), "host", F.lit("$"), "path"), ""))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Train on ``labelled (url, label)``, label 1 for URLs to block."""
    model = LogisticRegression(regParam=PENALTY, maxIter=50, labelCol="label")
    return Pipeline(stages=[*_features(), model]).fit(_characters(add_url_parts(labelled)).coalesce(1))


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge ``pages (page_id, url, ...)``: ``(page_id, host, path, rule, verdict, block_score)`` per row.

    ``rule`` is the longest of ``rules`` that fits, and decides; where none does, it is null and the model decides.
    URLs that are null, empty or without ``://`` have an empty host and path, fit no rule, and are allowed: nothing speaks against
    them. Repeated rows are judged alike; other columns are ignored.
    """
    parts = add_url_parts(pages.select("page_id", F.col("url").cast("string")))
    scored = model.transform(_characters(parts)).withColumn("block_score", F.when(F.col("host") != "", vector_to_array("probability")[1]).otherwise(0.0))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", _rule(rules, None).alias("rule"),
                         F.coalesce(_rule(rules, 0), learned).alias("verdict"), "block_score")
