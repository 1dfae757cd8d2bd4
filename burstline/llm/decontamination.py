"""Benchmark passages in training texts, by a distributed positional inverted index.

The index holds the postings (document, position) of training tokens, as far as the test items need them. Every
window of an item is looked up by its two rarest words, and the item by so many of its rarest words that a proximity
match has two of them in place. A posting less the word's place in the item gives the offset at which the item
would lie in the document. The lists of an item's words, adjusted this way, are intersected: only an offset that two
of them share is left. There the document is compared with the item word by word, which gives exact phrase matches (a
whole window) and proximity matches (most of an item's words at their places). Only DataFrame functions are used.

Texts are lower-cased (A-Z). Words are runs of digits, letters and characters outside ASCII. A window is
``window`` consecutive words; an item with fewer words is one window; an item or document without words, or
null, matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstline.llm.session import prepare
from burstline.llm.text_arrays import with_row_keys

WINDOW_WORDS = 13
#: Share of an item's words that a proximity match has at their places.
NEAR_SHARE = 0.8
#: Tables of test words up to this size, written as JSON, are broadcast; larger ones are joined by a shuffle.
BROADCAST_BYTES = 64 << 20
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: str) -> Column:
    """The words of a text column; only A-Z change case."""
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _GAPS), "")


def _small(table: DataFrame) -> DataFrame:
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def _postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of the training tokens that ``terms`` holds, with the columns of ``terms``."""
    tokens = documents.select("key_a", "key_b", F.posexplode("words").alias("place", "term"))
    return tokens.join(_small(terms), "term")


def _rarest_terms(items: DataFrame, documents: DataFrame, window: int) -> DataFrame:
    """(term, item, term_place, alone): places of each item, of which every match with a document holds two.

    A whole window holds its two rarest words. A proximity match misses too few places to miss all but one of the
    item's rarest ones, if two more are looked up than it may miss. An item of one word is ``alone``: there is no
    second one. Words that no document has need no lookup.
    """
    vocabulary = items.select(F.explode("item_words").alias("term")).distinct()
    frequency = vocabulary.join(_postings(documents, vocabulary).groupBy("term").count(), "term", "left").select(
        "term", F.coalesce("count", F.lit(0)).alias("n")).checkpoint()
    placed = items.select("item", F.posexplode("item_words").alias("term_place", "term")).join(_small(frequency), "term")
    ranked = placed.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("term_place", "n", "term"))).alias("terms"))
    size = F.size("terms")
    starts = F.sequence(F.lit(1), F.greatest(size - window + 1, F.lit(1)))
    by_rarity = lambda terms: F.transform(terms, lambda t: F.struct(t["n"], t["term_place"], t["term"]))
    whole = F.flatten(F.transform(starts, lambda i: F.slice(F.array_sort(by_rarity(F.slice("terms", i, window))), 1, 2)))
    may_miss = size - F.ceil(NEAR_SHARE * size).cast("int")
    near = F.slice(F.array_sort(by_rarity(F.col("terms"))), F.lit(1), may_miss + 2)
    return ranked.select("item", (size == 1).alias("alone"), F.explode(F.array_union(near, whole)).alias("t")).where("t.n > 0").select(
        F.col("t.term").alias("term"), "item", F.col("t.term_place").alias("term_place"), "alone")


def _matches(window: int) -> Column:
    """Per aligned item: its matched document places and whether it is a proximity match."""
    def compare(item: Column) -> Column:
        size = F.size(item["item_words"])
        span = F.least(size, F.lit(window))
        equal = F.array_join(F.transform(item["item_words"], lambda word, i: F.when(
            F.get(F.col("words"), item["offset"] + i) == word, "1").otherwise("0")), "")
        starts = F.filter(F.sequence(F.lit(0), size - span), lambda i: ~F.contains(F.substring(equal, i + 1, span), F.lit("0")))
        places = F.flatten(F.transform(starts, lambda i: F.sequence(item["offset"] + i, item["offset"] + i + span - 1)))
        near = F.length(F.replace(equal, F.lit("0"), F.lit(""))) >= NEAR_SHARE * size
        return F.struct(item["item_id"].alias("item_id"), F.array_distinct(places).alias("places"), near.alias("near"))

    return F.transform("aligned", compare)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(key_a, key_b, doc_id, n_words, n_hit, items, near_items) for every document.

    ``n_hit`` counts the words that lie in any occurrence of a window, ``items`` are the sorted ids (as text)
    of items with one, and ``near_items`` those with a proximity match. ``benchmark`` holds item_id and text.
    """
    prepare(documents.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).select(
        "item_id", words("text").alias("item_words")).where("size(item_words) > 0").distinct()
    items = items.withColumn("item", F.monotonically_increasing_id()).checkpoint()
    split = with_row_keys(documents).select("key_a", "key_b", "doc_id", words("text").alias("words"))
    terms = _rarest_terms(items, split, window).checkpoint()
    # Equal documents share their keys, so two postings at an offset count only if they are of two places.
    offsets = _postings(split, terms).groupBy("key_a", "key_b", "item", (F.col("place") - F.col("term_place")).alias("offset")).agg(
        F.min("term_place").alias("first"), F.max("term_place").alias("last"), F.first("alone").alias("alone")).where("alone or first < last")
    aligned = offsets.join(_small(items), "item").groupBy("key_a", "key_b").agg(
        F.collect_list(F.struct("item_id", "item_words", "offset")).alias("aligned")).checkpoint()
    found = split.join(_small(aligned), ["key_a", "key_b"], "left").select(
        "key_a", "key_b", "doc_id", F.size("words").cast("long").alias("n_words"),
        F.when(F.col("aligned").isNotNull(), _matches(window)).alias("matches"))
    ids = lambda keep: F.coalesce(F.array_sort(F.array_distinct(F.transform(
        F.filter("matches", keep), lambda m: F.coalesce(m["item_id"], F.lit(""))))), F.array().cast("array<string>"))
    n_hit = F.when(F.col("matches").isNull(), 0).otherwise(F.size(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["places"])))))
    return found.select("key_a", "key_b", "doc_id", "n_words", n_hit.cast("long").alias("n_hit"),
                        ids(lambda m: F.size(m["places"]) > 0).alias("items"), ids(lambda m: m["near"]).alias("near_items"))


#: A document is contaminated if at least this share of its words is hit.
CONTAMINATED_SHARE = 20
CONTAMINATED = f"n_hit > 0 and {CONTAMINATED_SHARE} * n_hit >= n_words"


def contamination_digests(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated, near_items) for every document."""
    return find_benchmark_passages(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), F.expr(CONTAMINATED).alias("contaminated"), "near_items")
