"""Size-checked broadcasts.

A side is broadcast only after a check that it is small, in rows and in bytes
(``limit(n + 1)``, which stops early), on inputs that are stored or cheap to
recompute, such as per-file or per-feature tables. Beyond the bounds the plain
DataFrame is returned and adaptive execution chooses the join from the
measured size of the shuffled side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows and bytes (of the rows written as text) broadcast on the strength of the check.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 128 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast hint for ``df`` when it has at most ``max_rows`` rows of ``max_bytes`` in all."""
    width = F.octet_length(F.struct(*[F.col(f"`{c}`") for c in df.columns]).cast("string"))
    size = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(width.cast("long")).alias("bytes")).first()
    return F.broadcast(df) if size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes else df
