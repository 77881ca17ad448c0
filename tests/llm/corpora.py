"""Small corpora with odd rows, made up for the tests, and plain restatements of what the operators return."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

SCHEMA = "doc_id long, text string, lang string, score string, n_words string, places string"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(seed: int = 7) -> dict[int, str | None]:
    """Prose with exact and near copies, shared passages, repeats within a text, one very long text and empty ones."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeéßñ", k=pick.randint(1, 7))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return pick.choices(words, k=n)

    passage, base = prose(70), prose(120)
    found: list[str | None] = [None, "", " \t\n", "one", "Two  words ", "\n", " ".join(prose(20_000))]
    for i in range(60):
        found.append(" ".join(prose(pick.randint(3, 200))))
        near = list(base)
        for at in pick.sample(range(len(near)), i % 9):
            near[at] = "changed" + str(i)
        found.append(" ".join(near).upper() if i % 10 == 0 else " ".join(near))
        if i % 4 == 0:
            found.append("\n".join([*prose(i), *passage[i // 4:], *prose(5)]))
        if i % 15 == 0:
            found += [found[-1], " ".join(passage[:51] + prose(3) + passage[:51])]
    pick.shuffle(found)
    return dict(enumerate(found))


def table(spark, docs: dict[int, str | None]):
    """The texts as a table with columns whose names the operators use too, a row without a doc_id, and dealt over partitions."""
    rows = [(k, t, "xx", "own", "own", "own") for k, t in docs.items()]
    return spark.createDataFrame([*rows, (None, docs[8], None, None, None, None)], SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def without_repeated_passages(docs: dict, width: int) -> dict:
    first, words = {}, {k: SPACED.findall(t or "") for k, t in docs.items()}
    for k in sorted(words):
        for i in range(len(words[k]) - width + 1):
            first.setdefault(tuple(words[k][i:i + width]), k)
    out = {}
    for k, own in words.items():
        gone = set()
        for i in range(len(own) - width + 1):
            if first[tuple(own[i:i + width])] < k:
                gone.update(range(i, i + width))
        out[k] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


def without_repeated_strings(docs: dict, width: int) -> dict:
    raw = {k: (t or "").encode() for k, t in docs.items()}
    seen = Counter(b[i:i + width] for b in raw.values() for i in range(len(b) - width + 1))
    out = {}
    for k, own in raw.items():
        gone = bytearray(len(own))
        for i in range(len(own) - width + 1):
            if seen[own[i:i + width]] > 1:
                gone[i:i + width] = b"\1" * width
        out[k] = (len(own), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                  bytes(b for b, g in zip(own, gone, strict=True) if not g))
    return out


def contamination(docs: dict, items: list[tuple]) -> dict:
    windows = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(item)
    out = {}
    for k, text in docs.items():
        words, hit, found = ALPHANUMERIC.findall((text or "").translate(LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if (own := tuple(words[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[own]
        if hit:
            out[k] = (len(hit), found - {None})
    return out


def near_groups(docs: dict) -> dict:
    sets, parent = {}, {k: k for k in docs}
    for k, text in docs.items():
        words = SPACED.findall((text or "").translate(LOWER))
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: (len(s), root(k)) for k, s in sets.items()}
