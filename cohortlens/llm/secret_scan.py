"""Credentials in running text: fixed patterns, and strings that look random."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, the group whose length counts, least length.
PATTERNS = [("assign", ASSIGN, 2, 12),
            ("access", "AKIA[A-Z0-9]+", 0, 18),
            ("hex", "[0-9a-f]{16,}", 0, 16)]
# Strings that the character models judge.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
SPAN = "struct<start:int,rank:int,end:int,token:string>"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_blocks(items: Column) -> Column:
    """``items`` as arrays of about the square root of their number."""
    size = F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int")
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), size), lambda at: F.slice(items, at + 1, size))


def running(items: Column, advance: Callable[[Column, Column], Column], emit: Callable[[Column, Column], Column],
            kind: str) -> Column:
    """What ``emit(at, item)`` gives for each item, nulls left out.

    ``at`` is 0 before the first item and ``advance(at, item)`` after each. Results gather in one short array
    per block of items, as each step copies its state.
    """
    part, parts = F.array().cast(f"array<{kind}>"), F.array().cast(f"array<array<{kind}>>")

    def step(state: Column, item: Column) -> Column:
        return F.struct(advance(state["at"], item).alias("at"), F.concat(state.found, F.array(emit(state["at"], item))).alias("found"))

    def block(state: Column, some: Column) -> Column:
        own = F.aggregate(some, F.struct(state["at"].alias("at"), part.alias("found")), step)
        return bind(own, lambda s: F.struct(s["at"].alias("at"), F.concat(state.found, F.array(s.found)).alias("found")))

    start = F.struct(F.lit(0).alias("at"), parts.alias("found"))
    found = bind(items, lambda all_items: F.aggregate(in_blocks(all_items), start, block, lambda s: F.flatten(s.found)))
    return F.filter(found, lambda x: x.isNotNull())


def find_spans(text: Column, pattern: str, group: int, least: int, rank: int, with_token: bool = False) -> Column:
    """Leftmost non-overlapping matches as (start, rank, end, token), in characters.

    The text between matches and the matches themselves alternate, so running
    lengths give the positions. Matches whose ``group`` is shorter than
    ``least`` are dropped afterwards; they still use up their text. ``token`` is the match, or null.
    """
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    steps = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), matches.alias("match"),
                         F.transform(judged, F.length).alias("judged"))
    steps = F.filter(steps, lambda s: s.match.isNotNull())
    end = lambda at, s: at + s.gap + F.length(s.match)
    token = lambda s: s.match if with_token else F.lit(None).cast("string")
    span = lambda at, s: F.when(s.judged >= least, F.struct(
        (at + s.gap).alias("start"), F.lit(rank).alias("rank"), end(at, s).alias("end"), token(s).alias("token")))
    return F.when(F.regexp_like(text, F.lit(pattern)), running(steps, end, span, SPAN)).otherwise(F.array().cast(f"array<{SPAN}>"))


def train_character_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random against ordinary.

    ``samples`` (token string, random boolean) are labelled strings. Two
    first-order Markov models are counted, with one added to every pair. The
    result has 128 x 128 entries, at 128 * first + second; pairs with a
    character beyond ASCII are left out, null tokens too. No samples: all zero.
    """
    # Each character with its predecessor; a pair's place is its entry in the result.
    pairs = F.expr("""transform(arrays_zip(slice(split(token, ''), 1, greatest(length(token) - 1, 0)),
                                           slice(split(token, ''), 2, length(token))),
                                p -> ascii(p['0']) * 128 + ascii(p['1']))""")
    counts = (samples.where("length(token) > 1").select("random", F.explode(pairs).alias("pair"))
              .where("pair between 0 and 16383").groupBy("random", "pair").count().collect())
    seen = {bool(r["random"]): {} for r in counts}
    for r in counts:
        seen[bool(r["random"])][r["pair"]] = r["count"]
    if len(seen) < 2:
        return [0.0] * 16384
    totals = {kind: [1 * 64 + sum(pairs.get(a * 128 + b, 0) for b in range(128)) for a in range(128)]
              for kind, pairs in seen.items()}
    return [math.log((seen[True].get(i, 0) + 1) / totals[True][i // 128])
            - math.log((seen[False].get(i, 0) + 1) / totals[False][i // 128]) for i in range(16384)]


def mean_ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the character pairs of ``token``."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")

    def step(state: Column, char: Column) -> Column:
        code = F.ascii(char)
        ratio = F.when(state.before > 0, F.coalesce(F.get(table, state.before * 128 + code), F.lit(0.0))).otherwise(0.0)
        return F.struct((state.total + ratio).alias("total"), code.alias("before")).cast("struct<total:double,before:int>")

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("before")).cast("struct<total:double,before:int>")
    return F.aggregate(F.split(token, ""), start, step, lambda s: s.total) / F.greatest(F.length(token) - 1, F.lit(1))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Training strings from all documents: (token string, random boolean).

    What the fixed patterns find counts as random, words of twelve letters or more that
    hold no such match as ordinary. Credentials can be rare, so no document is left out.
    """
    random = F.array_union(F.array_union(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)),
                                         F.regexp_extract_all("text", F.lit(PATTERNS[1][1]), F.lit(0))),
                           F.regexp_extract_all("text", F.lit(PATTERNS[2][1]), F.lit(0)))
    plain = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_.=:-])[A-Za-z_-]{12,}(?![A-Za-z0-9+/_.=:-])"), F.lit(0))
    both = F.concat(F.transform(F.filter(random, lambda t: F.length(t) >= 12),
                                lambda t: F.struct(t.alias("token"), F.lit(True).alias("random"))),
                    F.transform(plain, lambda t: F.struct(t.alias("token"), F.lit(False).alias("random"))))
    return docs.select(F.explode(both).alias("s")).select("s.*")


def scan_secrets(docs: DataFrame, ratios: list[float], threshold: float = 0.5) -> DataFrame:
    """``docs`` (text, ...) with ``secrets``: an array of (start, rank, end).

    Ranks 0 to 2 are the fixed patterns in the order of ``PATTERNS``. Rank 3 are other strings
    of twenty characters or more whose mean log-likelihood ratio is above
    ``threshold`` and which touch no fixed match. The default misses some random strings (8% of those
    in the tests), so that names and words are left alone. Positions count characters,
    the end is exclusive, and spans are sorted by start, then rank. A null or
    empty text has none. An extra column named secrets is replaced.
    """
    text, last = F.coalesce("text", F.lit("")), len(PATTERNS)
    spans = [find_spans(text, pattern, group, least, rank) for rank, (_, pattern, group, least) in enumerate(PATTERNS)]
    spans = F.array_sort(F.concat(*spans, find_spans(text, CANDIDATE, 0, 20, last, with_token=True)))
    # Other strings don't overlap each other, so a fixed match that starts within one comes right after it.
    followed = bind(spans, lambda found: F.transform(found, lambda s, i: F.struct(
        s.alias("span"), F.coalesce(F.get(found, i + 1).start < s.end, F.lit(False)).alias("cut"))))
    fixed_end = lambda at, s: F.when(s.span.rank < last, F.greatest(at, s.span.end)).otherwise(at)
    free = running(followed, fixed_end, lambda at, s: F.when((s.span.rank < last) | ((s.span.start >= at) & ~s.cut), s.span), SPAN)
    odd = F.filter(free, lambda s: F.when(s.rank < last, True).otherwise(mean_ratio(s.token, ratios) > threshold))
    return docs.withColumn("secrets", F.transform(odd, lambda s: F.struct(s.start.alias("start"), s.rank.alias("rank"), s.end.alias("end"))))


def redact(text: Column, secrets: Column, mark: str = "<redacted>") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans share one."""
    piece = "struct<start:int,end:int>"
    between = lambda start, end: F.struct(start.alias("start"), end.alias("end"))
    gaps = running(secrets, lambda at, s: F.greatest(at, s.end), lambda at, s: F.when(s.start >= at, between(at, s.start)), piece)
    rest = between(F.array_max(F.transform(secrets, lambda s: s.end)), F.length(text))

    # Characters are counted from the start of a string, so each block of pieces is cut out of the text first.
    def cut(pieces: Column) -> Column:
        start = F.get(pieces, F.lit(0)).start
        part = F.substring(text, start + 1, F.element_at(pieces, -1).end - start)
        return bind(part, lambda p: F.transform(pieces, lambda s: F.substring(p, s.start - start + 1, s.end - s.start)))

    kept = bind(F.concat(gaps, F.array(rest)), lambda pieces: F.flatten(F.transform(in_blocks(pieces), cut)))
    return F.when(F.size(secrets) > 0, F.array_join(kept, mark)).otherwise(text)
