"""Exact duplicates through an extendible-hash index of whole texts.

The index maps a 64-bit key of each text to a bucket. Its directory starts with
one bucket and doubles: a bucket whose texts outgrow the capacity is split by one
more leading bit of the key, until all buckets fit or the directory's depth is
reached. Copies of a text are one entry, so they never make a bucket overfull.

Only texts whose key occurs more than once are fetched again. Tasks own whole
buckets, that is ranges of keys; there, texts under one key are compared byte by
byte, and different ones are chained as entries of their own. Everything is built-in
Spark functions, and the index lies in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adlytics.llm.shared import stored

#: Bytes of different texts in a bucket before it is split.
BUCKET_BYTES = 64 << 20
#: Bits by which the directory may be deeper than evenly filled buckets need.
SPARE_BITS = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. `lower` does just that, and faster, where every character is ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _leading(slot: Column, bits: Column | int, depth: int) -> Column:
    """The first `bits` of a slot number of `depth` bits, with a 1 before them to tell depths apart."""
    return F.expr("shiftleft(1L, depth)") + F.call_function("shiftright", slot, (F.lit(depth) - bits).cast("int"))


def split_directory(keys: DataFrame, capacity: int = BUCKET_BYTES) -> tuple[DataFrame, int]:
    """Return the directory (slot, bucket) of keys (key, n_bytes), and its depth.

    A slot is the first `depth` bits of a key. A bucket is split exactly if it
    and all buckets it came from were overfull, so a slot's bucket lies as many
    levels down as there are overfull buckets above it.
    """
    total = keys.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    depth = max(1, (total // capacity).bit_length() + SPARE_BITS)
    slots = keys.groupBy(slot_of(F.col("key"), depth).alias("slot")).agg(F.sum("n_bytes").alias("n_bytes"))
    levels = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))))
    levels = levels.withColumn("bucket", _leading(F.col("slot"), F.col("depth"), depth))
    overfull = levels.groupBy("bucket").agg((F.sum("n_bytes") > capacity).cast("int").alias("overfull"))
    directory = levels.join(overfull, "bucket").groupBy("slot").agg(F.sum("overfull").cast("int").alias("depth"))
    return directory.select("slot", _leading(F.col("slot"), F.col("depth"), depth).alias("bucket")), depth


def slot_of(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth)


def exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 capacity: int = BUCKET_BYTES, key_of=F.xxhash64) -> DataFrame:
    """Find the copies of each text: one row per row of `docs`, with the columns

    doc_id, keep_id (the largest doc_id with this text), group_size (rows with
    this text), kept (whether doc_id is keep_id) and text_sha256 (of the
    normalised text). Texts are equal if they are identical once A-Z is
    lower-cased; NULL counts as the empty text. Rows that share text and doc_id
    are kept or dropped together. A NULL doc_id is smaller than any other, so it
    is kept only if no row with the same text has an id. `key_of` gives the
    64-bit key of a text; keys may collide.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), lower_ascii(F.coalesce(F.col(text), F.lit(""))).alias("content"))
    rows = rows.withColumn("key", key_of("content"))
    keys = stored(rows.groupBy("key").agg(F.count("*").alias("n"), F.max(F.octet_length("content")).cast("long").alias("n_bytes")),
                  "text-keys").where("n > 1")
    directory, depth = split_directory(keys, capacity)
    index = keys.withColumn("slot", slot_of(F.col("key"), depth)).join(directory, "slot")
    index = stored(index.select("bucket", "key"), "text-index")
    entries = rows.join(index, "key").groupBy("bucket", "key", "content").agg(
        F.count("*").alias("n"), F.max("doc_id").alias("keep_id"))
    entries = stored(entries.select("key", F.sha2("content", 256).alias("text_sha256"), "n", "keep_id"), "text-entries")
    found = rows.select("doc_id", "key", F.sha2("content", 256).alias("text_sha256")).join(
        entries, ["key", "text_sha256"], "left")
    keep_id = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
