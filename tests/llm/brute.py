"""Plain versions of the corpus operators over lists of ``(id, text)``, to compare with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def exact(docs: list[tuple]) -> dict:
    groups = defaultdict(list)
    digest = {i: sha(re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in docs}
    for i, _ in docs:
        groups[digest[i]].append(i)
    return {i: (min(groups[d]), len(groups[d]), i == min(groups[d]), d) for i, d in digest.items()}


def passages(docs: list[tuple], length: int = 13) -> dict:
    first: dict = {}
    split = {i: words(t) for i, t in docs}
    for i, w in split.items():
        for k in range(len(w) - length + 1):
            key = tuple(w[k : k + length])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, w in split.items():
        gone = set()
        for k in range(len(w) - length + 1):
            if first[tuple(w[k : k + length])] < i:
                gone.update(range(k, k + length))
        out[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def quality(text: str | None) -> tuple:
    w, text = words(text), text or ""
    windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
    times, again = Counter(windows), set()
    for k, x in enumerate(windows):
        if times[x] > 1:
            again.update(range(k, k + 8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(w) < 20 or 100 * len(again) > 30 * len(w)
    return len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again), failed


def near(docs: list[tuple], size: int, percent: int = 80) -> dict:
    """Component and set size by comparing every two documents that share a shingle."""
    sets, holders = {}, defaultdict(list)
    for i, t in docs:
        w = words((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    classes = defaultdict(list)
    for i, s in sets.items():
        classes[frozenset(s)].append(i)
    root = {i: (min(classes[frozenset(s)]) if s else i) for i, s in sets.items()}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        if root[i] != i:
            continue
        shared = Counter(j for x in sets[i] for j in holders[x])
        for j, n in shared.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for x in sets[i]:
            holders[x].append(i)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edits(a: tuple, b: tuple) -> int:
    """Words to change, add or leave out to make one line of the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def lines(docs: list[tuple], least_words: int) -> set:
    """Places of lines that go, by trying every two distinct lines that share enough words."""
    first: dict = {}
    places = []
    for i, t in sorted(docs):
        for k, line in enumerate((t or "").split("\n")):
            if w := tuple(words(line)):
                places.append((i, k, w))
                first.setdefault(w, (i, k))
    near, earlier = set(), []
    for w in sorted(first, key=first.get):
        if len(w) < least_words:
            continue
        own = set(w)
        for x, theirs in earlier:
            bound = max(1, max(len(w), len(x)) // 8)
            if abs(len(w) - len(x)) <= bound and len(own - theirs) <= bound and edits(w, x) <= bound:
                near.add(w)
                break
        earlier.append((w, own))
    return {(i, k) for i, k, w in places if w in near or first[w] != (i, k)}
