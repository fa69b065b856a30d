"""Document fingerprints from spot signatures.

Wherever common words stand in a text, the last of them and the next content
words form a signature. Common words are spread over running text and rare in
headings and lists, so the set of signatures tells what the prose says. All
steps are built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.llm.ordering import range_count

#: Common words of English, German, French and Spanish after which a signature starts.
COMMON_WORDS = (
    "a an and are as at be by for from had has have he in is it of on or that the this to was were with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au ce dans des du en est et la le les pas pour que qui sur un une "
    "con de del el los las no para por se su una y"
).split()
CHAIN = 2
MARK = "\u0001"


def with_spot_signatures(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``df`` with a column of signatures for each text column, by the names in
    ``texts``; the text columns go. Signatures are distinct, ascending numbers
    below 2**32.

    A text with words but without any common word followed by a content word is
    one signature as a whole; a null text or one without words has none.
    """
    common = "|".join(sorted(set(COMMON_WORDS)))
    number = lambda x: x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))

    def items(text: str) -> Column:
        """Content words, each with the common words that follow it behind marks."""
        words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
        words = F.concat(F.lit(" "), words, F.lit(" "))
        return F.split(F.regexp_replace(words, rf" ({common})(?= )", f"{MARK}$1"), " ")

    def spots(items: str) -> Column:
        content = lambda i: F.substring_index(F.coalesce(F.get(items, i), F.lit("")), MARK, 1)
        chain = lambda item, i: F.hash(F.substring_index(item, MARK, -1), *(content(i + n + 1) for n in range(CHAIN)))
        signature = lambda item, i: F.when(F.contains(item, F.lit(MARK)) & (content(i + 1) != ""), number(chain(item, i)))
        return F.array_sort(F.array_distinct(F.array_compact(F.transform(items, signature))))

    def or_whole(spots: str, items: str) -> Column:
        whole = F.array_join(items, " ")
        return (
            F.when(F.size(spots) > 0, F.col(spots))
            .when(F.trim(whole) != "", F.array(number(F.hash(whole))))
            .otherwise(F.array().cast("array<long>"))
        )

    # step by step, as a column that the next step reads again and again must stand by itself
    rest = [c for c in df.columns if c not in texts.values()]
    cut = df.select(*rest, *(items(text).alias(f"items_of_{name}") for name, text in texts.items()))
    found = cut.withColumns({f"spots_of_{name}": spots(f"items_of_{name}") for name in texts})
    return found.select(*rest, *(or_whole(f"spots_of_{name}", f"items_of_{name}").alias(name) for name in texts))


def likeness(left: Column, right: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 1 for two empty ones. Sets
    whose lengths alone keep them below ``least`` get 0 without comparison."""
    smaller, larger = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    shared = F.size(F.array_intersect(left, right))
    compared = F.when(smaller >= least * larger, shared / (smaller + larger - shared)).otherwise(0.0)
    return F.when(larger == 0, 1.0).when(smaller == 0, 0.0).otherwise(compared)


def length_partition(signatures: Column, least: float) -> Column:
    """Partition of a set by its length. Each partition spans a factor of
    ``1 / least``, so sets of similarity ``least`` or more lie in the same one
    or in neighbours."""
    return F.floor(F.log(F.size(signatures).cast("double")) / -math.log(least) + 1e-9).cast("int")


def next_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``, the next smaller id, or the largest one after
    the smallest. Ids are ordered within range partitions; across them only the
    first id of each partition is looked at. Null ids are left out."""
    ids = (
        docs.select("doc_id").where("doc_id is not null").distinct()
        .repartitionByRange(range_count(docs), F.desc("doc_id"))
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    firsts = ids.groupBy("part").agg(F.max("doc_id").alias("first"))
    parts = Window.orderBy("part")
    firsts = firsts.select(
        "part",
        F.coalesce(
            F.lead("first").over(parts), F.first("first").over(parts.rowsBetween(Window.unboundedPreceding, 0))
        ).alias("following"),
    )
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return (
        ids.withColumn("inside", inside)
        .join(F.broadcast(firsts), "part")
        .select("doc_id", F.coalesce("inside", "following").alias("next_id"))
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts beside those of edited texts and neighbours.

    The edited text has its second half replaced by as many first characters of
    the next document, by descending ``doc_id``, or by all of a shorter one. One row per row of ``docs``:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next``. A null text is
    empty. Of rows that share an id the least text stands for the next
    document; a null id has no next document, which counts as an empty one.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    # dealt by id once, both to look texts up and to take them in
    own = docs.where("doc_id is not null").select("doc_id", text).repartition("doc_id")
    following = own.groupBy("doc_id").agg(F.min("text").alias("next_text"))
    following = following.join(next_ids(docs).select(F.col("doc_id").alias("own_id"), F.col("next_id").alias("doc_id")), "doc_id")
    following = following.select(F.col("own_id").alias("doc_id"), "next_text")
    without_id = docs.where("doc_id is null").select("doc_id", text, F.lit("").alias("next_text"))
    rows = own.join(following, "doc_id").unionByName(without_id)
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("edited", edited)
    sizes = rows.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "text", "edited", "next_text"
    )
    sets = with_spot_signatures(sizes, {"own": "text", "changed": "edited", "neighbour": "next_text"})
    written = lambda c: F.array_join(F.transform(F.col(c), lambda x: F.hex(x)), " ")
    return sets.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written("own").alias("fingerprint"),
        written("changed").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("neighbour")).alias("near_next"),
    )
