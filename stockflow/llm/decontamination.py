"""Benchmark decontamination as a prefix-filtered set join, in DataFrame functions throughout.

Every benchmark item is cut into windows of ten words (a shorter item is one window), and a window
is the set of its five-word shingles. A document can hold a window only if it holds all its
shingles, so looking for the rarest one is enough. Its place fixes where the window would start;
those places are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import ascii_lower, broadcast_if_small, stored

WINDOW = 10
SHINGLE = 5
#: Runs of letters, digits and everything beyond ASCII, in lower-cased and in any text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def _any_case(text: Column) -> Column:
    """Lower-cased alike for a word alone and inside a text: a Greek capital sigma has two lower-case letters,
    chosen by what stands around it."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, compared without regard to case."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows: words, size of their shingles, and the item_ids that hold them."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(1)))
    return (items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW))).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("shingle", F.least(F.size("window"), F.lit(SHINGLE))))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a window of a benchmark item: doc_id, n_hit (words inside any occurrence), item_ids.

    Needs doc_id and text, and item_id and text. Documents without a doc_id, and null or wordless
    texts on either side, match nothing. Items without an item_id mark words but are not listed.
    Rows that repeat a doc_id are judged as one document.
    """
    named = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    windows = stored(benchmark_windows(benchmark).withColumn("window_id", F.monotonically_increasing_id()))
    sizes = sorted(r["shingle"] for r in windows.select("shingle").distinct().collect())  # 1 to 5

    lowered = F.transform("window", _any_case)
    parts, places = None, None
    loose = named.select("doc_id", F.regexp_extract_all(_any_case(F.col("text")), F.lit(WORD), F.lit(0)).alias("words"))
    for size in sizes or [SHINGLE]:
        own = windows.where(F.col("shingle") == size).select(
            "window_id", "shingle", F.posexplode(_shingles(lowered, size)).alias("offset", "hash"))
        found = loose.select("doc_id", F.posexplode(_shingles(F.col("words"), size)).alias("place", "hash")).withColumn(
            "shingle", F.lit(size))
        parts = own if parts is None else parts.unionByName(own)
        places = found if places is None else places.unionByName(found)
    wanted = stored(parts.select("shingle", "hash").distinct())
    places = stored(places.join(broadcast_if_small(wanted, 40), ["shingle", "hash"]))

    # A window with a shingle that no document holds cannot occur; the others keep their rarest one.
    counts = places.groupBy("shingle", "hash").agg(F.count(F.lit(1)).alias("n"))
    rarest = (parts.join(counts, ["shingle", "hash"], "left").groupBy("window_id", "shingle")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "hash")).alias("rare"))
              .where("rare.n > 0").select("window_id", "shingle", "rare.offset", "rare.hash"))
    keys = stored(rarest.join(windows.select("window_id", "window"), "window_id"))
    starts = (places.join(broadcast_if_small(keys, 300), ["shingle", "hash"])
              .select("doc_id", (F.col("place") - F.col("offset") + 1).alias("start"), "window_id", "window")
              .where("start >= 1"))
    candidates = stored(starts.groupBy("doc_id").agg(F.collect_set(F.struct("start", "window_id", "window")).alias("found")))

    few = broadcast_if_small(candidates.select("doc_id"), 32)
    exact = named.join(few, "doc_id", "left_semi").select("doc_id", words_of(F.col("text")).alias("words"))
    hits = exact.join(candidates, "doc_id").select("doc_id", F.filter("found", lambda f: (
        F.slice("words", f["start"], F.size(f["window"])) == f["window"])).alias("found")).where(F.size("found") > 0)
    hits = stored(hits.select(
        "doc_id", F.transform("found", lambda f: f["window_id"]).alias("window_ids"),
        F.flatten(F.transform("found", lambda f: F.sequence(f["start"], f["start"] + F.size(f["window"]) - 1))).alias("places")))
    items = (hits.select("doc_id", F.explode("window_ids").alias("window_id"))
             .join(windows.select("window_id", "item_ids"), "window_id")
             .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")))
    marked = hits.groupBy("doc_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"))
    return marked.join(items, "doc_id").select("doc_id", "n_hit", "item_ids")


def word_count(text: Column) -> Column:
    """Words of a text by the same rule; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; all columns stay."""
    found = stored(find_contamination(docs, benchmark).select("doc_id"))
    return docs.join(broadcast_if_small(found, 32), "doc_id", "left_anti").select(docs.columns)
