"""Texts whose sets of word shingles are alike, by a size-aware join.

Two sets can reach the wanted Jaccard similarity only if they share some of
their rarest shingles. Which ones they could share is found in two ways:

* Small sets enumerate pairs among their rarest shingles. Sharing a pair is
  much rarer than sharing one shingle, so few unlike sets meet.
* Large sets would have too many pairs. They are found through inverted lists:
  sets that hold the same rare shingle.

The size that separates the two is the one with the least expected work, given
the sizes of the sets and the lengths of the lists.

Identical sets are one node throughout. Within a list, each set is first
compared with a few hubs; only sets that then are in another component than most
hubs are compared with the rest. So a group of near copies of any size costs a
few comparisons for each member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from adlytics.llm.components import connected_components
from adlytics.llm.seen_twice import SeenTwice, keys_seen_twice
from adlytics.llm.shared import discard, stored, text_bytes
from adlytics.llm.words import mix, runs_of_words, words_of

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Bytes of text for each bit of the shingles' filters: some three bits a shingle in ordinary prose.
BYTES_PER_BIT = 2
#: Bits for each key under which sets may meet.
BITS_PER_KEY = 8
#: Shingles known to be common, kept in the order of sets. A bound on memory: it affects speed, not results.
COMMON_KEPT = 100_000
#: Sets of a list that all others in it are compared with first.
HUBS = 8
#: Pairs of shingles are tried out on one in so many (a power of two) to estimate their cost.
TRIED = 64
#: Sets with more rare shingles than this never enumerate pairs: the pairs alone would outweigh any list.
MOST_PAIRED = 48
#: Shingles or keys that a worker gathers before it hands them on, so that its memory does not follow the batch.
AT_ONCE = 1 << 18


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted keys.

    A text with fewer words has all of them as its one shingle; a text without
    words has none.
    """
    for words in words_of(texts):
        runs = runs_of_words(words.keys, size)
        for begin, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - begin >= size:
                yield np.unique(runs[begin:end - size + 1])
            else:
                yield runs_of_words(words.keys[begin:end], end - begin) if end > begin else np.zeros(0, np.uint64)


def _needed(size: Column, other: Column, percent: int) -> Column:
    """Shingles that sets of these sizes must share to be similar."""
    return F.ceil(F.lit(percent) * (size + other) / F.lit(100 + percent))


def _spare(size: int, percent: int) -> int:
    """How many of its shingles a set may not share with a similar set."""
    return size - -(-percent * size // 100)


def _described(docs: DataFrame, twice: SeenTwice, percent: int) -> DataFrame:
    """For each text its size and node; its shingles if any set may be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, held, nodes, sizes, alone, sets = 0, 0, [], [], [], []
            for keys in shingle_sets(batch.column(1)):
                single = int((~twice.seen_twice(keys)).sum())
                folded = np.array([keys.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(keys ^ np.uint64(len(keys))))])
                nodes.append(folded.tobytes() if len(keys) else None)
                sizes.append(len(keys))
                held += len(keys)
                alone.append(single)
                sets.append(keys.view(np.int64) if len(keys) and single <= _spare(len(keys), percent) else None)
                if held >= AT_ONCE or done + len(sizes) == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(done, len(sizes)), pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()),
                         pa.array(alone, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                        ["doc_id", "node", "size", "alone", "shingles"])
                    done, held, nodes, sizes, alone, sets = done + len(sizes), 0, [], [], [], []

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, node binary, size long, alone long, shingles array<long>")


def _common_shingles(sets: DataFrame) -> np.ndarray:
    """Frequent shingles, the most frequent last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(batch.column(0).flatten().to_numpy(zero_copy_only=False), return_counts=True)
            top = np.argsort(counts, kind="stable")[::-1][:COMMON_KEPT]
            top = top[counts[top] > 2]
            yield pa.RecordBatch.from_arrays([pa.array(keys[top]), pa.array(counts[top])], ["key", "n"])

    top = (sets.select("shingles").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "key").limit(COMMON_KEPT).toPandas())
    return top["key"].to_numpy(np.int64)[::-1]


def _rarest(sets: DataFrame, twice: SeenTwice, common, percent: int, boundary: int, one_in: int = 1) -> DataFrame:
    """Keys under which similar sets meet: (key, node, size, alone, rest).

    `rest` is how many shingles of the set follow the key in the common order,
    rarest first; it bounds what two sets can share from there on. Sets up to
    `boundary` have keys for pairs of shingles, larger ones (and those just
    below, which larger ones may resemble) for single shingles. Of the keys of
    pairs, `one_in` keeps only a share, for estimates.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(common.value, kind="stable")
        ordered = common.value[order]
        for batch in batches:
            row, key, rest, held = [], [], [], 0
            for i, shingles in enumerate(batch.column("shingles")):
                keys = shingles.values.to_numpy()
                unique = ~twice.seen_twice(keys.view(np.uint64))
                rank = np.zeros(len(keys), np.int64)
                if len(ordered):
                    place = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
                    rank = np.where(ordered[place] == keys, order[place] + 1, 0)
                rank[unique] = -1
                size, shared = len(keys), int(unique.sum())
                keys = keys[np.lexsort((keys, rank))]
                spare = _spare(size, percent)
                if 100 * (size + 1) > percent * boundary or size > boundary:
                    places = np.arange(shared, spare + 1)
                    row.append(np.full(len(places), i))
                    key.append(keys[places])
                    rest.append(size - places)
                if size <= boundary:
                    left, right = np.triu_indices(max(0, min(spare + 2, size) - shared), 1)
                    left, right = left + shared, right + shared
                    both = np.stack([keys[left], keys[right]], 1).view(np.uint64).ravel()
                    paired = runs_of_words(both, 2)[0::2].view(np.int64) if len(left) else keys[:0]
                    tried = paired & (one_in - 1) == 0
                    row.append(np.full(tried.sum(), i))
                    key.append(paired[tried])
                    rest.append((size - right + 1)[tried])
                held += size + (len(left) if size <= boundary else 0)
                if held >= AT_ONCE or i == len(batch) - 1:
                    rows = pa.array(np.concatenate(row))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(key)), *(batch.column(name).take(rows) for name in ("node", "size", "alone")),
                         pa.array(np.concatenate(rest))], ["key", "node", "size", "alone", "rest"])
                    row, key, rest, held = [], [], [], 0

    return sets.select("node", "size", "alone", "shingles").mapInArrow(
        run, "key long, node binary, size long, alone long, rest long")


def _shared_keys(keys: DataFrame) -> DataFrame:
    """The rows of `keys`, without most of those whose key no other row has."""
    column = lambda batch: batch.column("key").to_numpy().view(np.uint64)
    twice = keys_seen_twice(keys.select("key"), lambda batch: iter([mix(column(batch))]), BITS_PER_KEY * keys.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(twice.seen_twice(mix(column(batch)))))

    shared = stored(keys.mapInArrow(run, keys.schema), "shared-keys")
    twice.remove()
    return shared


def _work(keys: DataFrame) -> dict[int, int]:
    """Rows and comparisons that keys lead to, by size in steps of a quarter."""
    step = F.floor(F.log(1.25, F.col("size"))).cast("int")
    lists = keys.groupBy("key", step.alias("step")).agg(F.count("*").alias("n"))
    return {row["step"]: row["work"] for row in
            lists.groupBy("step").agg(F.sum(F.expr("n * (n + 1) div 2")).alias("work")).collect()}


def _cheapest_boundary(sets: DataFrame, twice: SeenTwice, common, percent: int) -> int:
    """The size up to which pairs of shingles make less work than single ones."""
    singles = _work(_rarest(sets, twice, common, percent, 0))
    most = MOST_PAIRED * 100 // (100 - percent)
    pairs = _work(_rarest(sets.where(F.col("size") <= most), twice, common, percent, most, TRIED).where(
        F.col("key").bitwiseAND(TRIED - 1) == 0))
    best, boundary = sum(singles.values()), 0
    for step in sorted(singles):
        top = int(1.25 ** (step + 1))
        cost = (sum(TRIED * pairs.get(x, 0) for x in singles if x <= step)
                + sum(work for x, work in singles.items() if 1.25 ** (x + 1) * 100 > percent * top))
        if top <= most and cost < best:
            best, boundary = cost, top
    return boundary


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar, by comparing them whole."""
    own = sets.select(F.col("node").alias("left"), F.col("shingles").alias("left_set"))
    other = sets.select(F.col("node").alias("right"), F.col("shingles").alias("right_set"))
    both = pairs.join(own, "left").join(other, "right")
    shared = F.size(F.array_intersect("left_set", "right_set"))
    union = F.size("left_set") + F.size("right_set") - shared
    return both.where(100 * shared >= percent * union).select("left", "right")


def _may_match(left: str, right: str, percent: int) -> Column:
    sizes = [F.col(f"{side}.size") for side in (left, right)]
    return F.least(F.col(f"{left}.rest"), F.col(f"{right}.rest")) >= _needed(*sizes, percent)


def similar_links(sets: DataFrame, twice: SeenTwice, percent: int) -> DataFrame:
    """Links (left, right) that connect all similar sets of (node, size, alone, shingles).

    Every two similar sets end up in one component; not every such pair is a
    link of its own.
    """
    common = sets.sparkSession.sparkContext.broadcast(_common_shingles(sets))
    boundary = _cheapest_boundary(sets, twice, common, percent)
    all_keys = stored(_rarest(sets, twice, common, percent, boundary), "similarity-keys")
    keys = _shared_keys(all_keys)
    discard(all_keys)
    # The same few sets come first in all lists of a group, so its members meet the same hubs again and again.
    first = [F.min(F.struct(order, "node", "size", "rest").alias("hub")) for order in
             [F.col("alone").alias("order"), *(F.xxhash64("node", F.lit(turn)).alias("order") for turn in range(1, HUBS))]]
    hubs = (keys.groupBy("key").agg(F.count("*").alias("n"), F.array(*first).alias("hubs")).where("n > 1")
            .select("key", F.explode(F.array_distinct(F.transform("hubs", lambda hub: hub.dropFields("order")))).alias("hub"))
            .select("key", "hub.*"))
    with_hub = keys.alias("a").join(hubs.alias("b"), "key").where(F.col("a.node") != F.col("b.node"))
    to_hub = with_hub.where(_may_match("a", "b", percent)).select(
        F.least("a.node", "b.node").alias("left"), F.greatest("a.node", "b.node").alias("right")).distinct()
    links = stored(_similar(to_hub, sets, percent), "similarity-links")
    found = connected_components(links)
    placed = keys.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    hub_of = hubs.select("key", "node").join(found, "node", "left").groupBy("key").agg(
        F.mode(F.coalesce("component", "node"), deterministic=True).alias("hub"))
    placed = stored(placed.join(hub_of, "key"), "similarity-rest")
    apart = placed.where("component != hub").alias("a").join(placed.alias("b"), "key")
    apart = apart.where((F.col("a.component") != F.col("b.component")) & _may_match("a", "b", percent)
                        & ((F.col("b.component") == F.col("b.hub")) | (F.col("a.node") < F.col("b.node"))))
    more = _similar(apart.select(F.col("a.node").alias("left"), F.col("b.node").alias("right")).distinct(), sets, percent)
    return links.union(more)


def similar_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   percent: int = SIMILAR_PERCENT, filter_bits: int | None = None) -> DataFrame:
    """Group texts by similarity: one row (doc_id, n_shingles, component_id) per row.

    Texts are linked when their sets of five-word shingles (A-Z lower-cased)
    have a Jaccard similarity of at least `percent`. component_id is the
    smallest doc_id that links reach; NULL ids never are the smallest. Texts
    without words, NULL ones included, are linked with nothing. The result is
    exact at every size: filters and orders affect speed alone. The filters grow
    with the texts unless `filter_bits` sets their size.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    twice = keys_seen_twice(rows, lambda batch: shingle_sets(batch.column(1)), filter_bits or text_bytes(rows) // BYTES_PER_BIT)
    described = stored(_described(rows, twice, percent), "shingle-sets")
    sets = stored(described.where("shingles IS NOT NULL").groupBy("node").agg(
        *(F.first(name).alias(name) for name in ("size", "alone", "shingles"))), "distinct-sets")
    members = stored(described.select("doc_id", "node", "size"), "set-members")
    discard(described)
    components = connected_components(similar_links(sets, twice, percent))
    discard(sets)
    twice.remove()
    placed = members.join(components, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))
