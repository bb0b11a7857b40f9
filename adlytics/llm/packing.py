"""Pack texts into training sequences of several permitted lengths.

Every text is placed, longest pieces first, into the open sequence that it fills
best. If none has room, a new one is opened with the length that promises the
lowest cost per token; at the end each sequence shrinks to the shortest
permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adlytics.llm.shared import stored

LENGTHS = (512, 1024, 2048, 4096)
#: What a sequence costs besides its tokens, and the square-law part of attention.
FIXED_COST = 16.0
SQUARE_COST = 1 / 65536
#: Pieces packed together. Packs of this size leave hardly more room than one pack of all would.
PIECES_IN_PACK = 50_000


def cost(length: int) -> float:
    """Relative cost of training on one sequence of this length."""
    return FIXED_COST + length + SQUARE_COST * length * length


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit packing of pieces no longer than the greatest length.

    Returns each piece's sequence and offset in it, and each sequence's length.
    """
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    left = np.r_[np.cumsum(sizes[order][::-1])[::-1], 0]
    place, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    filled: list[int] = []
    capacity: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    rooms = 0  # bit r is set if a sequence has room for exactly r more tokens
    for turn, piece in enumerate(order.tolist()):
        size = int(sizes[piece])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            # Later pieces are no longer than this one; of their average size, so many more would fit.
            mean = max(1.0, left[turn] / (len(order) - turn))
            fill = lambda length: min(size + (length - size) // mean * mean, left[turn])
            room = min((length for length in lengths if length >= size), key=lambda length: cost(length) / max(1, fill(length)))
            bin_ = len(filled)
            filled.append(0)
            capacity.append(room)
        place[piece], offset[piece] = bin_, filled[bin_]
        filled[bin_] += size
        room -= size
        by_room[room].append(bin_)
        rooms |= 1 << room
    return place, offset, np.array(lengths)[np.searchsorted(lengths, filled)] if filled else np.zeros(0, np.int64)


def pack_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", lengths: tuple[int, ...] = LENGTHS,
               pieces_in_pack: int = PIECES_IN_PACK) -> DataFrame:
    """Place every text's tokens into sequences; one row for each piece:

    pack and sequence (together the sequence's name), length (the sequence's),
    offset (where the piece starts in it), doc_id, first_token and n_tokens.

    Tokens are the words of the text and one end, so an empty or NULL text has
    one. Texts longer than the greatest length are cut into pieces of that
    length and a rest. Only sizes are shuffled, and pieces are dealt out
    to packs at random, whatever their document or source.
    """
    top = max(lengths)
    words = F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda word: word != ""))
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), (words + 1).cast("long").alias("size"),
                               F.monotonically_increasing_id().alias("row")), "text-sizes")
    pieces = sized.select("doc_id", "row", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(top))).alias("first_token"))
    total = sized.agg(F.coalesce(F.sum(F.ceil(F.col("size") / top)), F.lit(0))).first()[0]
    packs = max(1, -(-total // pieces_in_pack))
    # Dealt by the stored number of the row, so that equal rows and rows without an id spread as well.
    dealt = pieces.select("doc_id", "first_token", F.least(F.lit(top), F.col("size") - F.col("first_token")).alias("n_tokens"),
                          F.pmod(F.xxhash64("row", "first_token"), F.lit(packs)).alias("pack"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(batches).combine_chunks().sort_by([("doc_id", "ascending"), ("first_token", "ascending")])
        sequence, offset, length = pack(whole["n_tokens"].to_numpy(), lengths)
        for name, values in (("sequence", sequence), ("length", length[sequence]), ("offset", offset)):
            whole = whole.append_column(name, pa.array(values, pa.int64()))
        yield from whole.select(["pack", "sequence", "length", "offset", "doc_id", "first_token", "n_tokens"]).to_batches()

    kind = dealt.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("pack").applyInArrow(
        run, f"pack long, sequence long, length long, offset long, doc_id {kind}, first_token long, n_tokens long")
