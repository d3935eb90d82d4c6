"""Find personal data by patterns, then by the contexts those finds have in common.

E-mail addresses, IPv4 addresses, card numbers and phone numbers of regular
form are found directly and serve as seeds.  Everything that looks like an
identifier, seed or not, is an instance; the two words before it are its
context.  An earlier identifier counts there as a word that tells only its
shape, and at the start of a text one word is enough.  Contexts and instances
form a graph that is scored in rounds: a context is as trustworthy as the
instances it introduces, an instance as the contexts that introduce it.  What
a trusted context introduces is personal data too, even where its form is
irregular.  DataFrame expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import text as T
from reelframe.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = "[A-Za-z0-9._%+-]"

# Leftmost non-overlapping matches.  The look-behinds and possessive
# quantifiers only keep long runs of one character class from being tried at
# every position; card numbers are whole runs of 13 to 19 digits.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Something like an identifier: 7 to 31 digits with few separators, or a name at a host.
INSTANCE = (r"(?<![0-9A-Za-z])\+?\(?[0-9](?:[() .-]{0,2}[0-9]){6,30}+(?![0-9A-Za-z])"
            rf"|(?<!{_LOCAL}){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+")
# How much of its contexts' trust an instance gets: below 1, or in the end a single seed would vouch for all.
SPREAD = 0.85
_SPAN = "struct<start: int, end: int, found: string, before: string>"


def _matches(text: Column, pattern: str) -> Column:
    """Every match with its code point range and the text just before it, in which earlier matches are replaced by their shape."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.char_length(part["gap"])
        end = begin + F.coalesce(F.char_length(part["found"]), F.lit(0))
        before = F.right(F.concat(done["before"], F.right(part["gap"], F.lit(80))), F.lit(80))
        span = F.struct(begin.alias("start"), end.alias("end"), part["found"].alias("found"), before.alias("before"))
        shape = F.when(F.contains(part["found"], F.lit("@")), "[name]").otherwise("[number]")
        return F.struct(end.alias("at"), F.concat(before, shape).alias("before"),
                        F.when(part["found"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(parts, start, step, lambda done: done["spans"])).otherwise(
        F.array().cast(f"array<{_SPAN}>"))


def _luhn(found: Column) -> Column:
    digits = F.reverse(F.regexp_replace(found, "[^0-9]", ""))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.regexp_like(found, F.lit(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$"))
    if kind == "card":
        return _luhn(found)
    if kind == "phone":
        return F.length(F.regexp_replace(found, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _regular(text: Column) -> Column:
    """Spans of regular form, ordered by kind and start."""

    def spans(rank: int, kind: str) -> Column:
        valid = F.filter(_matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["found"]))
        return F.transform(valid, lambda s: F.struct(F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end")))

    return F.concat(*(spans(rank, kind) for rank, kind in enumerate(KINDS)))


def trusted_contexts(instances: DataFrame, least_seeds: int = 3, least_trust: float = 0.9) -> DataFrame:
    """(context, rank): contexts that introduce personal data, with the kind (its rank) they mostly introduce.

    ``instances`` has ``context``, ``instance`` and ``rank`` (null where the
    instance is no seed).  A seed counts fully; another instance a little less
    than its contexts are trusted on average.  A context needs ``least_seeds``
    different seeds and a trust of ``least_trust``; what it introduces then is a
    seed for further contexts.  Rounds go on until no belief moves by a hundredth
    and no seed is added.
    """
    edges = cut_lineage(instances.groupBy("context", "instance").agg(F.count("*").alias("n"), F.max("rank").alias("rank"))
                        .withColumn("belief", F.when(F.col("rank").isNotNull(), 1.0).otherwise(0.0)))
    trusted = (F.col("seeds") >= least_seeds) & (F.col("trust") >= least_trust)
    while True:
        contexts = edges.groupBy("context").agg(
            F.count("rank").alias("seeds"), (F.sum(F.col("belief") * F.col("n")) / F.sum("n")).alias("trust"), F.mode("rank", True).alias("kind"))
        found = (edges.filter("rank IS NULL").join(contexts, "context").groupBy("instance")
                 .agg((F.sum(F.col("trust") * F.col("n")) / F.sum("n")).alias("mean"), F.min(F.when(trusted, F.col("kind"))).alias("found")))
        belief = F.when(F.coalesce("rank", "found").isNotNull(), 1.0).otherwise(F.coalesce(F.col("mean") * SPREAD, F.lit(0.0)))
        new = cut_lineage(edges.join(found, "instance", "left").select(
            "context", "instance", "n", F.coalesce("rank", "found").alias("rank"), belief.alias("belief"),
            (F.abs(belief - F.col("belief")) >= 0.01).alias("moved")))
        moved, edges = new.filter("moved").take(1), new.drop("moved")
        if not moved:
            return contexts.filter(trusted).select("context", F.col("kind").alias("rank"))


def personal_data(docs: DataFrame) -> DataFrame:
    """(key_a, key_b, doc_id, regular, spans) for every row of ``docs`` (``doc_id``, ``text``).

    Both are arrays of (rank, start, end), rank being a place in ``KINDS`` and
    the range counted in code points, end exclusive; ``spans`` holds the
    regular ones and those found by context, which never overlap them.  The
    keys join the result back to ``text.keyed(docs)``.  A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    overlaps = lambda s: F.exists("regular", lambda r: (r["start"] < s["end"]) & (s["start"] < r["end"]))
    rank_of = lambda s: F.get(F.filter("regular", lambda r: (r["start"] < s["end"]) & (s["start"] < r["end"])), F.lit(0))["rank"]
    context = lambda s: F.regexp_extract(F.lower(s["before"]), r"(\S+(?:\s+\S+)?)\s*$", 1)
    rows = cut_lineage(
        T.keyed(docs).select(*T.KEYS, "doc_id", _regular(text).alias("regular"), _matches(text, INSTANCE).alias("like"))
        .withColumn("like", F.transform("like", lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(F.lower(s["found"])).alias("instance"),
            context(s).alias("context"), rank_of(s).alias("rank")))))
    instances = rows.select(F.explode("like").alias("s")).select("s.context", "s.instance", "s.rank").filter("context != ''")
    contexts = trusted_contexts(instances)
    more = (rows.select(*T.KEYS, F.explode(F.filter("like", lambda s: s["rank"].isNull())).alias("s"))
            .select(*T.KEYS, "s.start", "s.end", "s.context").join(contexts, "context")
            .groupBy(*T.KEYS).agg(F.collect_set(F.struct("rank", "start", "end")).alias("more")))
    return rows.join(more, T.KEYS, "left").select(
        *T.KEYS, "doc_id", "regular",
        F.when(F.col("more").isNull(), F.col("regular")).otherwise(F.array_sort(F.concat("regular", "more"))).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets; a null text stays null.

    All other columns pass through.
    """
    docs, restored = T.shielded(docs, ["doc_id", "text"])
    found = personal_data(docs.select("doc_id", "text")).filter(F.size("spans") > 0).select(*T.KEYS, "spans").distinct()
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["rank"].alias("rank"))))

    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], F.substring("text", done["at"] + 1, s["start"] - done["at"]), F.get(names, s["rank"])))
                        .otherwise(done["out"]).alias("out"))

    clean = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.char_length("text"))))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(clean).alias("text")
    return restored(T.keyed(docs).join(found, T.KEYS, "left").select(*(text if c == "text" else F.col(c) for c in docs.columns)))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data: counts and a hash of the regular finds, and all spans."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda rank: F.size(F.filter("regular", lambda s: s["rank"] == rank)).cast("long")
    return personal_data(T.documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)),
        F.sha2(written("regular"), 256).alias("base_sha256"), written("spans").alias("spans"))
