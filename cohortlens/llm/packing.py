"""Best-fit packing of tokenized documents into sequences of fixed capacity."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.bpe import encoder
from cohortlens.session import materialize

#: Most items of one length that a task numbers at once.
BLOCK = 100_000


def token_pieces(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = True) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut into pieces of ``capacity``.

    ``docs`` (doc_id, text, ...) gives (doc_id, piece, start, length, ids_crc32) and, if
    asked for, ids. Only the last piece of a document may be shorter. A null or
    empty text is one piece that holds ``end_id`` alone. Repeated rows are packed
    once for each; extra columns are left out. The checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()),
                                 *([part.astype("i4")] if with_ids else [])))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])
            yield out.astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, schema)


def match_gaps(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Runs (length, first rank, first sequence, offset) that place all items.

    Longest items first. Each sweep matches the items of one length with the
    smallest gap that holds them, its successor among the gaps. Where items outnumber these
    gaps, the first by rank get them and the rest go to the next larger
    gap, then to new sequences. Then the gaps are updated. Item ``first rank + i`` goes to sequence ``first sequence + i``.
    """
    runs: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps: list[int] = []
    sequences = 0

    def put(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(open_gaps, length)
            if at < len(open_gaps):
                gap = open_gaps[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], open_gaps[at]
            else:
                gap, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            fit = min(gap // length, left)  # items that one of these sequences takes
            full = min(count, left // fit)
            for i in range(fit):
                runs.append((length, rank + i * full, first, capacity - gap + i * length))
            put(gap - fit * length, first, full)
            put(gap, first + full, count - full)
            rank, left = rank + fit * full, left - fit * full
    return sorted(runs)


def pack(items: DataFrame, capacity: int = 2048) -> DataFrame:
    """``items`` (length, ...) with sequence_id and offset added.

    Best fit, longest first: no item is cut, offsets in a sequence leave no
    gap and no sequence exceeds ``capacity``. Lengths must lie in 1..capacity, else it raises.
    Extra columns named sequence_id or offset are replaced. No items give no rows.

    Items of equal length are interchangeable, so the sweeps match lengths with
    gaps, at most ``capacity`` of each however many items there are. Items are
    numbered within their length block by block and placed by these numbers.
    """
    items = items.select(*[c for c in items.columns if c.lower() not in ("sequence_id", "offset")])
    counts = {r["length"]: r["count"] for r in items.groupBy("length").count().collect()}
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"item lengths must lie in 1..{capacity}")
    runs = np.array(match_gaps(counts, capacity), np.int64).reshape(-1, 4)
    keys, first, offsets = (runs[:, 0] << 44) + runs[:, 1], runs[:, 2] - runs[:, 1], runs[:, 3]

    whole = F.struct(*items.columns)
    blocks = max(counts.values(), default=0) // BLOCK + 1
    held = items.select(whole.alias("item"), F.xxhash64(whole).alias("h")).withColumn("block", F.pmod("h", F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (held.groupBy(F.col("item.length").alias("length"), "block").count()
              .select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("item.length", "block").orderBy("h", "item")
    ranked = held.withColumn("rank", F.row_number().over(within) - 1)
    if blocks > 1:
        ranked = (ranked.withColumn("length", F.col("item.length")).join(starts, ["length", "block"])
                  .withColumn("rank", F.col("rank") + F.col("earlier")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, (length.to_numpy(np.int64) << 44) + rank.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": first[run] + rank.to_numpy(np.int64), "offset": offsets[run]})

    return ranked.select("item", place(F.col("item.length").cast("long"), F.col("rank").cast("long")).alias("place")).select("item.*", "place.*")


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text, ...) and pack the pieces; see above."""
    return pack(materialize(token_pieces(docs, definition, capacity, with_ids=with_ids)), capacity)
