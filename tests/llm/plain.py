"""The operators' results worked out row by row in plain Python, for tables that fit into memory."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def simhash(text):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_components(rows):
    prints = {i: simhash(t) for i, t in rows}
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and top(a) != top(b):
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {i: (prints[i], top(i)) for i in ids}


def exact_groups(rows):
    solid = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    groups = defaultdict(list)
    for i, t in rows:
        groups[solid[i]].append((-len(t or ""), i))
    return {i: (min(groups[solid[i]])[1], len(groups[solid[i]]), hashlib.sha256(solid[i].encode()).hexdigest()) for i, _ in rows}


def without_repeats(rows, window=20):
    seen, out = set(), {}
    for i, t in sorted(rows):
        found = words(t)
        gone = set()
        for at in range(len(found) - window + 1):
            part = tuple(found[at:at + window])
            if part in seen:
                gone.update(range(at, at + window))
            seen.add(part)
        out[i] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    return out


def quality_counts(text):
    found, text = words(text), text or ""
    places = defaultdict(list)
    for at in range(len(found) - 7):
        places[tuple(found[at:at + 8])].append(at)
    repeated = {k for starts in places.values() if len(starts) > 1 for at in starts for k in range(at, at + 8)}
    lines = [x for x in text.split("\n") if words(x)]
    failed = len(found) < 20 or 100 * len(repeated) > 30 * len(found)
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def known_secrets(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share by weight again and again; whoever exceeds its limit is set to it and leaves the rest to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, left = set(), share * sum(sizes.values())
    while True:
        total = sum(weight[s] for s in names if s not in full)
        given = {s: left * weight[s] / total for s in names if s not in full}
        over = {s for s, x in given.items() if x > most * sizes[s]}
        if not over:
            return {s: given.get(s, most * sizes[s]) for s in names}
        full |= over
        left -= sum(most * sizes[s] for s in over)


