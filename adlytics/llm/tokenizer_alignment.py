"""How the tokens of two tokenizers line up in the same texts.

Both tokenizers cut the bytes of a text, so each gives a rising list of token
ends. Where both lists have an end, the text falls into groups that hold the same
bytes in either vocabulary. Common ends are found by galloping: each end of the
shorter list is sought in the longer one from the place of the end before it, in
steps that double, and then by halving the last step. The places so found also
tell which tokens overlap: the ranks of a token's two ends are the range of its
partners.

How many documents link a pair of ids is counted over the whole corpus. That table
is bounded by the two vocabularies, not by the corpus, and workers memory-map it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from adlytics.llm.shared import new_shared_folder, stored
from adlytics.llm.shared_arrays import mapped, places_in, write_array

#: Bytes of text that are aligned at once, whole texts at a time.
BLOCK_BYTES = 1 << 20
#: Ends sought one after the other; as many such rows as a block has are sought side by side.
ROW = 64
#: Pairs of ids a worker gathers before it counts them.
PAIRS_HELD = 1 << 20
#: Files of the table of pairs. Its size is bounded by the vocabularies.
SHARDS = 64
#: How the byte-level vocabulary splits texts before merging: words, numbers, symbols, white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class Vocabulary(NamedTuple):
    """A tokenizer: ids of a text, and the bytes behind each id."""

    encode: Callable[[str], list[int]]
    pieces: list[bytes]


def byte_level_vocabulary(content: bytes) -> Vocabulary:
    """A byte-level BPE from its JSON file; special tokens are plain text. It gets texts with a space before them."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    parsed = json.loads(content)
    special = {token["content"] for token in parsed["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in entry): rank for entry, rank in parsed["model"]["vocab"].items()
             if entry not in special}
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    merged = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda text: merged.encode_ordinary(" " + text), pieces)


def piece_vocabulary(content: bytes) -> Vocabulary:
    """A SentencePiece model with byte fallback, which puts a space before each text itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
              for i, piece in enumerate(model.id_to_piece(list(range(model.get_piece_size()))))]
    return Vocabulary(lambda text: model.encode(text, num_threads=1), pieces)


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each wanted end, the place of the first of `ends` that reaches it, from `start` on. The last one does."""
    low, high, step = start - 1, start.copy(), 1
    ahead = np.flatnonzero(ends[high] < wanted)
    while len(ahead):
        low[ahead] = high[ahead]
        high[ahead] = np.minimum(high[ahead] + step, len(ends) - 1)
        ahead, step = ahead[ends[high[ahead]] < wanted[ahead]], 2 * step
    wide = np.flatnonzero(high - low > 1)
    while len(wide):
        middle = (low[wide] + high[wide]) // 2
        before = ends[middle] < wanted[wide]
        low[wide[before]], high[wide[~before]] = middle[before], middle[~before]
        wide = wide[high[wide] - low[wide] > 1]
    return high


def seek_ends(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """The place in `longer` of the first end at or after each end of `shorter`; both end alike."""
    if not len(shorter):
        return np.zeros(0, np.int64)
    rows = -(-len(shorter) // ROW)
    grid = np.pad(shorter, (0, rows * ROW - len(shorter)), "edge").reshape(rows, ROW)
    found, place = np.empty((rows, ROW), np.int64), np.zeros(rows, np.int64)
    for column in range(ROW):
        place = found[:, column] = gallop(grid[:, column], longer, place)
    return found.ravel()[:len(shorter)]


class Alignment(NamedTuple):
    """Common ends of two token lists, as places in each, and overlapping tokens, as places in each."""

    common: tuple[np.ndarray, np.ndarray]
    links: tuple[np.ndarray, np.ndarray]


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Align two rising lists of token ends over the same bytes."""
    swap = len(ends_a) > len(ends_b)
    shorter, longer = (ends_b, ends_a) if swap else (ends_a, ends_b)
    last = seek_ends(shorter, longer)
    shared = longer[last] == shorter
    first = np.zeros(len(last), np.int64)
    first[1:] = last[:-1] + shared[:-1]
    partners = last - first + 1
    own = np.repeat(np.arange(len(last)), partners)
    other = np.arange(len(own)) - np.repeat(np.cumsum(partners) - partners - first, partners)
    common = np.flatnonzero(shared), last[shared]
    return Alignment(common[::-1], (other, own)) if swap else Alignment(common, (own, other))


class Block(NamedTuple):
    """Tokens of some whole texts in a row: ids, where each text's begin, and their ends in the texts' joined bytes."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class _Sizes:
    """Bytes behind each id, which is all that aligning needs to know of a vocabulary."""

    a: np.ndarray
    b: np.ndarray

    def kinds(self) -> list[type]:
        """The number types that hold the ids."""
        return [np.uint16 if len(own) <= 1 << 16 else np.uint32 for own in (self.a, self.b)]

    def blocks(self, batch: pa.RecordBatch, a: int, b: int) -> Iterator[tuple[int, Block, Block]]:
        """Blocks of a batch whose columns a and b hold token ids as bytes, each with its first row."""
        lists = [[np.frombuffer(value.as_buffer(), kind) for value in batch.column(i)] for i, kind in zip((a, b), self.kinds())]
        total = np.cumsum([0, *map(len, lists[0])])
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(total, total[first] + BLOCK_BYTES // 4, "right")) - 1)
            made = []
            for tokens, sizes in zip(lists, (self.a, self.b)):
                ids = np.concatenate(tokens[first:last]).astype(np.int64)
                made.append(Block(ids, np.cumsum([0, *map(len, tokens[first:last])]), np.cumsum(sizes[ids])))
            yield first, *made
            first = last


def _pairs(a: Block, b: Block, links: tuple[np.ndarray, np.ndarray], n_b: int) -> np.ndarray:
    return a.ids[links[0]] * n_b + b.ids[links[1]]


def _per_text(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the values of each text, given where they begin."""
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return total[bounds[1:]] - total[bounds[:-1]]


@lru_cache(maxsize=2)
def _written(n_ids: int, end: str) -> np.ndarray:
    """Each id in decimal with a comma after it; then each with `end` after it."""
    return np.array([b"%d," % i for i in range(n_ids)] + [b"%d%s" % (i, end.encode()) for i in range(n_ids)], object)


def _groups_as_text(a: Block, b: Block, common: tuple[np.ndarray, np.ndarray], n_a: int, n_b: int) -> list[bytes]:
    """The groups of each text, written like `1,2|7;3|8,9`."""
    until_a, until_b = common[0] + 1, common[1] + 1
    sizes_a, sizes_b = np.diff(until_a, prepend=0), np.diff(until_b, prepend=0)
    parts = np.empty(len(a.ids) + len(b.ids), object)
    last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    last_a[common[0]], last_b[common[1]] = n_a, n_b
    parts[np.arange(len(a.ids)) + np.repeat(until_b - sizes_b, sizes_a)] = _written(n_a, "|")[a.ids + last_a]
    parts[np.arange(len(b.ids)) + np.repeat(until_a, sizes_b)] = _written(n_b, ";")[b.ids + last_b]
    listed, cuts = parts.tolist(), (a.bounds + b.bounds).tolist()
    return [b"".join(listed[begin:end])[:-1] for begin, end in zip(cuts, cuts[1:])]


def _tokenized(rows: DataFrame, files: tuple[bytes, bytes], kinds: list[type]) -> DataFrame:
    """Token ids of each text as numbers of `kinds`; none where the tokens' bytes are not the text's."""
    shared = rows.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = byte_level_vocabulary(shared.value[0]), piece_vocabulary(shared.value[1])
        for batch in batches:
            begin, held, tokens = 0, 0, ([], [])
            for place, value in enumerate(batch.column(1), 1):
                text = value.as_py() or ""
                content = b" " + text.encode()
                ids = [vocabulary.encode(text) if text else [] for vocabulary in both]
                if any(b"".join(map(vocabulary.pieces.__getitem__, own)) != content for vocabulary, own in zip(both, ids)):
                    ids = [], []
                for column, own, kind in zip(tokens, ids, kinds):
                    column.append(np.array(own, kind).tobytes())
                held += len(content)
                if held >= 2 * BLOCK_BYTES or place == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(begin, place - begin), *(pa.array(column, pa.binary()) for column in tokens)],
                        ["kept", "a", "b"])
                    begin, held, tokens = place, 0, ([], [])

    return rows.mapInArrow(run, f"kept {rows.schema['kept'].dataType.simpleString()}, a binary, b binary")


def _store_pair_counts(tokens: DataFrame, sizes: _Sizes) -> str:
    """Count the documents that link each pair of ids; return the folder of the sorted table.

    Pairs of one A id are in one file, which also marks those with the id's highest count.
    """
    n_a, n_b = len(sizes.a), len(sizes.b)
    folder = new_shared_folder(tokens.sparkSession, "token-pairs")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

        for batch in batches:
            for _, a, b in sizes.blocks(batch, 0, 1):
                links = align(a.ends, b.ends).links
                text = np.repeat(np.arange(len(a.bounds) - 1), np.diff(a.bounds))[links[0]]
                held.append(np.unique(text * (n_a * n_b) + _pairs(a, b, links, n_b)) % (n_a * n_b))
                size += len(held[-1])
                if size >= PAIRS_HELD:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("shard", pa.int32()), ("pair", pa.int64()), ("n", pa.int64())]))
        if len(rows):
            rows = rows.sort_by("pair")
            pairs, n = rows["pair"].to_numpy(), rows["n"].to_numpy()
            heads = np.flatnonzero(np.diff(pairs // n_b, prepend=-1))
            best = np.repeat(np.maximum.reduceat(n, heads), np.diff(heads, append=len(n)))
            shard = rows["shard"][0].as_py()
            for name, array in ("pair", pairs), ("n", n), ("best", n == best):
                write_array(folder, f"{name}-{shard}", array)
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32())})

    counts = tokens.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    shard = F.expr(f"cast(pair div {n_b} * {SHARDS} div {n_a} as int)")
    written = counts.select(shard.alias("shard"), "pair", "n").repartitionById(SHARDS, F.col("shard"))
    written.mapInArrow(store, "shard int").collect()
    return folder


def _look_up(folder: str, pairs: np.ndarray, n_a: int, n_b: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of pairs, and whether each is its A id's highest."""
    distinct, back = np.unique(pairs, return_inverse=True)
    counts, best = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), bool)
    edges = np.searchsorted(distinct // n_b * SHARDS // n_a, np.arange(SHARDS + 1))
    for shard in np.flatnonzero(np.diff(edges)):
        own = slice(edges[shard], edges[shard + 1])
        places, _ = places_in(mapped(f"{folder}/pair-{shard}", "i8"), distinct[own])
        counts[own] = mapped(f"{folder}/n-{shard}", "i8")[places]
        best[own] = mapped(f"{folder}/best-{shard}", "?")[places]
    return counts[back], best[back]


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, text: str = "text",
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Align the tokens of two tokenizers in every text.

    `byte_level` is the JSON file of a byte-level BPE (A), `pieces` a
    SentencePiece model (B); both are read here and sent to the workers. Returns
    the columns `keep` and, for each row:

    n_a, n_b (tokens), n_groups (smallest spans that both cut alike), n_links
    (pairs of an A and a B token that overlap), n_best (links whose pair of ids
    is linked in as many documents as any pair of this A id), count_sum (over
    links, the documents that link their pair of ids) and groups (A and B ids of
    each group, like `1,2|7;3|8,9`).

    Every row counts as a document. NULL and empty texts have no tokens, nor have
    texts that a tokenizer would alter, so that its tokens don't give them back.
    """
    files = tuple(open(path, "rb").read() for path in (byte_level, pieces))
    lengths = [np.array([len(piece) for piece in make(content).pieces])
               for make, content in zip((byte_level_vocabulary, piece_vocabulary), files)]
    sizes = _Sizes(*lengths)
    n_a, n_b = len(sizes.a), len(sizes.b)
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))
    tokens = stored(_tokenized(rows, files, sizes.kinds()), "token-ids")
    folder = _store_pair_counts(tokens, sizes)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, a, b in sizes.blocks(batch, 1, 2):
                common, links = align(a.ends, b.ends)
                counts, best = _look_up(folder, _pairs(a, b, links, n_b), n_a, n_b)
                of_text = np.searchsorted(links[0], a.bounds)
                columns = [np.diff(a.bounds), np.diff(b.bounds), np.diff(np.searchsorted(common[0], a.bounds)),
                           np.diff(of_text), _per_text(of_text, best), _per_text(of_text, counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(a.bounds) - 1), *map(pa.array, columns),
                     pa.array(_groups_as_text(a, b, common, n_a, n_b), pa.binary()).cast(pa.string())],
                    ["kept", *names, "groups"])

    kept = rows.schema["kept"].dataType.simpleString()
    described = tokens.mapInArrow(describe, f"kept {kept}, {', '.join(f'{name} long' for name in names)}, groups string")
    return described.select("kept.*", *names, "groups")
