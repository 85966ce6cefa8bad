"""Plain versions of the text jobs, for a few short texts."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def near_groups(docs, size, percent=80):
    sets = {}
    for i, text in docs:
        w = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def without_passages(docs, window):
    first, out = {}, {}
    for i, text in sorted(docs):
        w = WORD.findall(text or "")
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    for i, text in docs:
        w = WORD.findall(text or "")
        gone = {p for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for p in range(k, k + window)}
        out[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone).encode())
    return out


def without_bytes(docs, length):
    texts = [(i, (text or "").encode()) for i, text in docs]
    times = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = {}
    for i, t in texts:
        gone = {p for k in range(len(t) - length + 1) if times[t[k:k + length]] > 1 for p in range(k, k + length)}
        out[i] = (len(t), len(gone), len([p for p in gone if p - 1 not in gone]), bytes(c for p, c in enumerate(t) if p not in gone))
    return out


def benchmark_hits(docs, items, window):
    found = {}
    windows = {}
    for item, text in items:
        w = ALPHANUMERIC.findall((text or "").translate(LOWER))
        for k in range(max(1, len(w) - window + 1)) if w else ():
            windows.setdefault(tuple(w[k:k + window]), set()).add(item)
    for i, text in docs:
        w = ALPHANUMERIC.findall((text or "").translate(LOWER))
        hits, names = set(), set()
        for x, owners in windows.items():
            for k in range(len(w) - len(x) + 1):
                if tuple(w[k:k + len(x)]) == x:
                    hits |= set(range(k, k + len(x)))
                    names |= owners
        found[i] = (len(w), sorted(hits), sorted(n for n in names if n is not None))
    return found
