"""Clean documents line by line, then reject those that lose too much of their text.

Rules look at one line at a time, so a menu or a banner costs its own lines and not the article
around it. Everything is a DataFrame expression over the row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilane.operators.layout import fence

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_LOSS_PERCENT = 50

#: Runs of marks that prose does not use, such as "***" or "!!".
MARKS = r"[#*$%&!?_=~^]{2,}"
#: Signs that separate the entries of menus and link lists.
SEPARATORS = r"[|»›•·]"
#: Phrases of page furniture.
FURNITURE = (r"(?i)\b(enable javascript|accept (all )?cookies|cookie (policy|settings)|privacy policy|terms of (use|service)"
             r"|all rights reserved|log ?in to|sign up (now|for)|subscribe to our|click here|share (this|on)|lorem ipsum)\b")
#: A menu entry: at most three words, and no sign that ends a sentence.
MENU_ENTRY = r"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){0,2}+[^\x20\x09-\x0D]*[^\x20\x09-\x0D.!?:;…。！？：；｡．」』）।॥؟۔\"')\]][\x20\x09-\x0D]*+$"
MENU_CHARS = 60  # scripts without blanks between words fill whole paragraphs with one "word"; longer lines are text
FURNITURE_CHARS = 150  # page furniture is short; longer lines that hold such a phrase are prose about it


def line_fault(line: Column) -> Column:
    """Name the rule that a line fails: punctuation, navigation or boilerplate; null for a line to keep.

    Marks must reach a fifth, separators a quarter of the line's words.
    """
    words = F.regexp_count(line, F.lit(WORD))
    return (F.when(line.rlike(MARKS) & (F.regexp_count(line, F.lit(MARKS)) * 5 >= words), "punctuation")
            .when(line.rlike(SEPARATORS) & (F.regexp_count(line, F.lit(SEPARATORS)) * 4 >= words), "navigation")
            .when((F.length(line) <= MENU_CHARS) & line.rlike(MENU_ENTRY), "navigation")
            .when((F.length(line) <= FURNITURE_CHARS) & line.rlike(FURNITURE), "boilerplate"))


def _covered(starts: str) -> Column:
    """Words covered by windows that begin at these ascending positions."""
    new = F.transform(starts, lambda at, k: F.least(F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)


def add_text_measures(documents: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text`` (all long).

    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words`` counts the
    words inside 5-word windows that occur at least twice in the text, compared by 64-bit hashes.
    Null and blank texts measure zero throughout. Columns of these names in the input are replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in MEASURES])
    text = F.coalesce(F.col("text"), F.lit(""))
    split = fence(documents.select(
        row.alias("row"), F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols")))
    counted = fence(split.select(
        "row", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")))
    windows = F.when(F.size("hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - WINDOW),
        lambda at: F.xxhash64(*[F.get("hashes", at + k) for k in range(WINDOW)])))
    counted = fence(counted.withColumn("windows", windows).drop("hashes"))
    # Only texts with a repeated window need their windows in order; for all others this is null.
    ordered = fence(counted.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda hashed, at: F.struct(hashed.alias("hash"), at.alias("at")))))))

    def repeated(window: Column, k: Column) -> Column:
        return F.coalesce((window.hash == F.get("windows", k - 1).hash) | (window.hash == F.get("windows", k + 1).hash), F.lit(False))

    starts = fence(ordered.withColumn("windows", F.sort_array(F.transform(
        F.filter("windows", repeated), lambda window: window.at))))
    return starts.select("row.*", *MEASURES[:-1], F.coalesce(_covered("windows"), F.lit(0)).cast("long").alias(MEASURES[-1]))


def clean_lines(documents: DataFrame) -> DataFrame:
    """Remove faulty lines from ``documents (text, ...)`` and judge what is left.

    Adds the measures of :func:`add_text_measures` of the whole text, then ``base_failed`` (fewer than
    10 words, or more than 20 % of them in repeated windows), ``clean_text`` (the lines without a
    fault, in order), ``lost_percent`` (the share of non-blank characters that went) and ``kept``:
    false if ``base_failed`` or if more than half of the text went.

    A null text stays null in ``clean_text`` and is not kept; neither are empty and blank texts. Repeated
    rows are judged alike, and other columns pass through.
    """
    added = ("clean_text", "lost_percent", "base_failed", "kept")
    measured = add_text_measures(documents.drop(*added))
    kept_lines = F.filter(F.split("text", "\n"), lambda line: line_fault(line).isNull())
    cleaned = fence(measured.withColumn("clean_text", F.array_join(kept_lines, "\n")))
    left = F.when(F.octet_length("clean_text") == F.octet_length("text"), F.col("word_chars")).otherwise(
        F.length(F.regexp_replace("clean_text", SPACE, "")))
    lost = 100 - F.coalesce(100 * left / F.nullif("word_chars", F.lit(0)), F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (cleaned.withColumn("lost_percent", lost).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_percent") <= MAX_LOSS_PERCENT)))
