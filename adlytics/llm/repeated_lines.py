"""Drop lines that many documents repeat, keeping one occurrence of each.

Two Bloom filters over all lines tell which may occur more than once. Only
those lines are shuffled, as digests, to count their documents exactly and to
choose the document that keeps them; all other lines never leave their task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adlytics.llm.seen_twice import keys_seen_twice
from adlytics.llm.shared import stored, text_bytes

MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: Bytes of text for each bit of the filters; few lines are as short as that.
BYTES_PER_BIT = 8


def _key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space, A-Z lower-cased; None if it is short."""
    line = line.strip()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def _keys(text: bytes | None, min_chars: int) -> list[bytes | None]:
    return [_key(line, min_chars) for line in (text or b"").split(b"\n")]


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                        min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                        filter_bits: int | None = None) -> DataFrame:
    """Return `docs` with shortened texts and the columns n_lines and n_dropped.

    Texts are split at line feeds. Lines are the same if they are equal without
    white space at both ends and with A-Z lower-cased. A line of at least
    `min_chars` characters found in at least `min_documents` documents stays
    only in the one with the largest doc_id, there with all its occurrences.

    A NULL text is one empty line and stays NULL. Rows that share a doc_id are
    one document; rows with a NULL doc_id are one document that keeps nothing
    another document holds. Existing columns n_lines and n_dropped are replaced.
    The filters grow with the texts unless `filter_bits` sets their size, which
    affects how many lines are shuffled, not the result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        found: list[bytes] = []
        for value in batch.column(1):
            found += {key for key in _keys(value.as_py(), min_chars) if key}
            if len(found) > 100_000:
                yield _hashes(found)
                found = []
        yield _hashes(found)

    suspects = keys_seen_twice(rows, hashes_of, filter_bits or text_bytes(rows) // BYTES_PER_BIT)

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, found = [], []
            for i, value in enumerate(batch.column(1)):
                own = list({key for key in _keys(value.as_py(), min_chars) if key})
                row += [i] * len(own)
                found += own
            seen = np.flatnonzero(suspects.seen_twice(_hashes(found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.array(row, np.int64)[seen])),
                 pa.array([found[i] for i in seen], pa.binary())], ["doc_id", "line"])

    lines = stored(rows.mapInArrow(suspected, f"doc_id {kind}, line binary").distinct(), "suspected-lines")
    suspects.remove()
    repeated = lines.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    repeated = repeated.where(F.col("n") >= min_documents).select("line", "keeper")
    dropped = (lines.join(repeated, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("line").alias("lines")))
    columns = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    schema = docs.select(*columns).schema
    whole = docs.select(F.struct(*columns).alias("doc"))
    joined = whole.join(dropped, F.col("doc")[doc_id].eqNullSafe(F.col("id")), "left").select("doc", "lines")
    place = columns.index(text)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays, texts, n_lines, n_dropped = batch.column(0).flatten(), [], [], []
            for value, gone in zip(arrays[place], batch.column(1)):
                old = value.as_py()
                parts = (old or "").split("\n")
                n_lines.append(len(parts))
                if gone.is_valid:
                    drop = set(gone.as_py())
                    parts = [part for part in parts if _key(part.encode(), min_chars) not in drop]
                    texts.append("\n".join(parts))
                else:
                    texts.append(old)
                n_dropped.append(n_lines[-1] - len(parts))
            arrays[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                             [*columns, "n_lines", "n_dropped"])

    return joined.mapInArrow(shorten, schema.add("n_lines", "long").add("n_dropped", "long"))
