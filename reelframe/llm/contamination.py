"""Find benchmark passages in a corpus with a prefix-filtered containment join.

Every item is cut into windows of consecutive words.  A text contains a window
only if it contains the window's rarest word, so that one word is the prefix
that has to be joined: words are ordered by how often the corpus uses them,
and each occurrence of a window's rarest word in a text is a candidate at one
exact position.  A candidate that would stick out of the text is dropped, the
others are confirmed word by word.  DataFrame expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import text as T

# What separates words: ASCII characters other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Windows up to this many are broadcast (a few hundred bytes each); more are joined by a shuffle.
BROADCAST_WINDOWS = 100_000


def word_list(text: str) -> Column:
    """The words of a text, A-Z lower-cased; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """(window, items): each distinct run of ``width`` words and the ids of the items that hold it.

    An item of fewer words, but not none, is one window.
    """
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), word_list("text").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return (words.filter(F.size("words") > 0).select("item", "words", F.explode(starts).alias("at"))
            .select("item", F.slice("words", F.col("at"), F.lit(width)).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def benchmark_hits(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) plus ``n_words``, ``n_hit`` and ``benchmark_items``.

    ``n_hit`` counts the words inside any occurrence of a window of ``items``
    (``item_id``, ``text``); ``benchmark_items`` lists the ids of the items
    with such windows, sorted as text.  Null texts have no words; a null
    ``item_id`` reads as an empty one; columns of ``docs`` named like a result,
    or ``key_a`` and ``key_b``, are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "benchmark_items", *T.KEYS)
    windows = item_windows(items, width)
    n_windows = windows.count()
    small = F.broadcast if n_windows <= BROADCAST_WINDOWS else (lambda side: side)

    texts = T.keyed(docs).select(*T.KEYS, word_list("text").alias("words"))
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    used = (texts.select(F.explode_outer("words").alias("word")).join(small(vocabulary), "word")
            .groupBy("word").agg(F.count("*").alias("uses")))
    # The rarest word of each window, and its place there.
    ranked = (windows.select("window", "items", F.posexplode("window").alias("place", "word"))
              .join(used, "word", "left")
              .groupBy("window").agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "place")).alias("rarest"),
                                     F.first("items").alias("items")))
    prefixes = (ranked.filter("rarest.uses > 0")
                .select(F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place"), "window", "items"))

    at = F.col("position") - F.col("place")
    around = F.slice("words", F.greatest(F.col("position") - width + 2, F.lit(1)), F.lit(2 * width - 1))
    places = texts.select(*T.KEYS, "words", F.posexplode_outer("words").alias("position", "word"))
    if n_windows > BROADCAST_WINDOWS:  # only the neighbourhood of a word travels, not its text
        places = places.select(*T.KEYS, "position", "word", F.size("words").alias("n"), around.alias("near"))
        found = F.slice("near", at - F.greatest(F.col("position") - width + 1, F.lit(0)) + 1, F.size("window"))
        inside = at + F.size("window") <= F.col("n")
    else:
        found = F.slice("words", at + 1, F.size("window"))
        inside = at + F.size("window") <= F.size("words")
    hits = (places.join(small(prefixes), "word")
            .filter(F.when((at >= 0) & inside, found == F.col("window")).otherwise(False))
            .select(*T.KEYS, at.alias("start"), F.size("window").alias("length"), "items"))
    covered = F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("start", "length")), lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))
    per_text = hits.groupBy(*T.KEYS).agg(
        F.size(covered).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("benchmark_items"))
    return (T.keyed(docs).withColumn("n_words", F.size(word_list("text")).cast("long"))
            .join(per_text, T.KEYS, "left")
            .select(*(F.col(f"`{c}`") for c in docs.columns), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("benchmark_items", F.array().cast("array<string>")).alias("benchmark_items")))


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark stored beside the corpus: one item a row."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, by windows of ten words, and from which items."""
    hits = benchmark_hits(T.documents(spark, tables_dir).select("doc_id", "text"), benchmark_items(spark, tables_dir))
    return hits.select("doc_id", "n_words", "n_hit", F.size("benchmark_items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "benchmark_items"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))
