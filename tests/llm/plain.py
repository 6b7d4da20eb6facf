"""Straightforward versions of the operators, over small tables in memory."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np

BLANKS = " \t\n\x0b\f\r"
WORD = re.compile("[^\x20\x09-\x0d]+")


def fold(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def smallest_reachable(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def shared_lines(docs, least=10):
    keys = [[fold(line.strip(BLANKS)) for line in (text or "").split("\n")] for _, text in docs]
    held = Counter(k for ks in keys for k in set(ks) if k)
    out = []
    for (doc_id, text), ks in zip(docs, keys, strict=True):
        stay = [line for line, k in zip((text or "").split("\n"), ks, strict=True) if held[k] < least]
        out.append((doc_id, len(ks), len(ks) - len(stay), "\n".join(stay)))
    return out


def shingles(text):
    words = WORD.findall(fold(text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_duplicates(docs):
    sets = [shingles(text) for _, text in docs]
    holders, links = defaultdict(list), []
    for i, s in enumerate(sets):
        for n, common in Counter(j for g in s for j in holders[g]).items():
            if 100 * common >= 80 * (len(s) + len(sets[n]) - common):
                links.append((docs[n][0], docs[i][0]))
        for g in s:
            holders[g].append(i)
    root = smallest_reachable([d for d, _ in docs], links)
    return [(d, len(s), root[d]) for (d, _), s in zip(docs, sets, strict=True)]


def repeated_passages(docs, width=50):
    words = [WORD.findall(text or "") for _, text in docs]
    first = {}
    for (doc_id, _), w in sorted(zip(docs, words, strict=True), key=lambda x: x[0][0]):
        for i in range(len(w) - width + 1):
            first.setdefault(tuple(w[i:i + width]), doc_id)
    out = []
    for (doc_id, _), w in zip(docs, words, strict=True):
        gone = set()
        for i in range(len(w) - width + 1):
            if first[tuple(w[i:i + width])] < doc_id:
                gone.update(range(i, i + width))
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


KINDS = {"assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
         "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}


def secrets(text):
    found = []
    for rank, (kind, pattern) in enumerate(KINDS.items()):
        for m in pattern.finditer(text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 12, "access": 18, "hex": 16}[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def judge(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = fold(host)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[3] if fits else None, max(fits)[2] if fits else default


def links_by_cosine(rows, least=0.95):
    good = [(i, np.array(v, float)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = [(a, b) for k, (a, v) in enumerate(good) for b, w in good[k + 1:] if v @ w / np.sqrt(v @ v) / np.sqrt(w @ w) >= least]
    degree, root = Counter(x for pair in links for x in pair), smallest_reachable([i for i, _ in rows], links)
    return [(i, degree[i], root[i], root[i] == i) for i, _ in rows]


def hard_negatives(rows, is_anchor, least=30, most=90):
    """From rows (vec_id, vector, label)."""
    good = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows
            if v is not None and label is not None and None not in v and np.isfinite(v).all()]
    out = []
    for anchor, own, vector in good:
        if is_anchor(anchor):
            ranked = sorted((-int(vector @ v), i, label) for i, label, v in good if i != anchor)
            for p, positive, _ in [r for r in ranked if r[2] == own][:5]:
                fitting = [(n, i) for n, i, label in ranked if label != own and least * p >= 100 * n >= most * p]
                out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fitting[:10], 1)]
    return sorted(out)


def source_targets(sizes: dict, weights: dict, share=1.5, most=2) -> dict:
    """Deal by weight, stop sources at their caps and deal the excess again until none is above."""
    targets, free = {}, set(sizes)
    while free:
        left, weight = share * sum(sizes.values()) - sum(targets.values()), sum(weights[s] for s in free)
        dealt = {s: left * weights[s] / weight for s in free}
        above = {s for s in free if dealt[s] > most * sizes[s]}
        targets |= {s: most * sizes[s] for s in above} if above else dealt
        free = free - above if above else set()
    return targets


def audit(docs, labels: dict):
    """Apply the five filters to rows (doc_id, text, source) in all 120 orders; ``labels`` holds (quality, toxic)."""
    first, parts, out = {}, defaultdict(list), []
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, source in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc_id}
        parts[source or ""].append(({f for f, failed in fails.items() if failed}, *labels.get(doc_id, (0, 0))))
    for part, held in parts.items():
        rows, removed = [], Counter()
        for order in permutations("ABCDE"):
            left = held
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                removed[f] += len(gone)
                rows.append((f, "".join(order), step, len(left), len(gone), sum(f in d[0] for d in held) - len(gone),
                             sum(d[0] == {f} for d in held), sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)))
        out += [(part, *row, removed[f]) for f, *row in rows]
    return sorted(out)
