"""Plain-Python versions of the corpus operators, for comparison on small tables."""

import hashlib
import re
from collections import Counter, defaultdict

SPACE = " \t\n\x0b\x0c\r"
UPPER = {c: c + 32 for c in range(65, 91)}


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def copies(docs):
    groups = defaultdict(list)
    for i, text in docs:
        groups[text or ""].append(i)
    return {i: (max(g), len(g), i == max(g), sha256(text)) for text, g in groups.items() for i in g}


def without_repeated_lines(docs, min_chars=20, min_docs=3):
    lines = {i: (text or "").split("\n") for i, text in docs}
    key = lambda line: line.strip(SPACE).translate(UPPER)
    holders = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    left = {}
    for i, own in lines.items():
        kept = [x for x in own if len(holders[key(x)]) < min_docs or i == max(holders[key(x)])]
        left[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    return left


def license_phrases(docs, phrases):
    found = {}
    for i, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        spots = [(at, label) for phrase, label in phrases.items() for at in range(len(words))
                 if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in spots]
        found[i] = (len(words), len(spots), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted({label for _, label in spots})))
    return found


def shingles(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1)))


def near_copies(docs, percent=90):
    """Size of each document's shingle set and the smallest id it is linked with."""
    sets = {i: shingles(text) for i, text in docs}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    by_set = defaultdict(list)
    for i, s in sets.items():
        by_set[s].append(i)
    for s, ids in by_set.items():
        for i in ids[1:] if s else []:
            a, b = sorted((top(ids[0]), top(i)))
            root[b] = a
    distinct = sorted((s for s in by_set if s), key=len)
    for at, a in enumerate(distinct):
        for b in distinct[at + 1:]:
            if 100 * len(a) < percent * len(b):
                break
            if 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(by_set[a][0]), top(by_set[b][0])))
                root[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


def without_repeated_passages(docs, width=50):
    """Bytes, removed bytes, removed runs and what is left of each document."""
    first = {}
    texts = {i: (text or "").encode() for i, text in docs}
    for i in sorted(texts):
        for at in range(len(texts[i]) - width + 1):
            first.setdefault(texts[i][at:at + width], i)
    left = {}
    for i, data in texts.items():
        gone = bytearray(len(data))
        for at in range(len(data) - width + 1):
            if first[data[at:at + width]] < i:
                gone[at:at + width] = b"\1" * width
        runs = len(re.findall(rb"\x01+", bytes(gone)))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        left[i] = (len(data), sum(gone), runs, kept)
    return left


def maximal_conversations(rows):
    turns = defaultdict(set)
    for conv, turn, role, text in rows:
        turns[conv].add((-1 if turn is None else turn, "unknown" if role is None else role, text or ""))
    whole = {conv: tuple(sorted(t)) for conv, t in turns.items()}
    # Rows with one turn number belong together, so a beginning ends between numbers.
    beginnings = {t[:n] for t in set(whole.values()) for n in range(1, len(t)) if t[n - 1][0] < t[n][0]}
    stay = defaultdict(list)
    for conv, t in whole.items():
        if t not in beginnings:
            stay[t].append(conv)
    return {min(c): len(c) for c in stay.values()}


def source_divergence(docs, min_docs=30, top=50):
    """Rows as the audit returns them, from (lang, source, text)."""
    used, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        used[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    rows = []
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        own = {s: c for (other, s), c in used.items() if other == lang}
        whole = sum(own.values(), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept]

        p, q = {s: shares(c) for s, c in own.items()}, shares(whole)
        for s in own:
            pairs = sorted((-sum(abs(a - b) for a, b in zip(p[s], p[o])), o.encode(), o) for o in own if o != s)
            terms = sorted((b - a, t.encode(), t) for a, b, t in zip(p[s], q, kept) if own[s][t] and a > b)[:top]
            rows += [(lang, s, part, item, -value, rank) for part, found in (("pair", pairs), ("term", terms))
                     for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(rows)


def hard_negatives(rows, is_anchor, percent=80, k=5):
    """Rows as the operator returns them, from (vec_id, label, vector of integers)."""
    found, score = [], lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-score(vector, v), i, own) for i, own, v in rows if i != anchor)
        for high, positive, _ in [x for x in scored if x[2] == label][:k]:
            fits = [(s, i) for s, i, own in scored if own != label and -percent * high <= -100 * s <= -100 * high]
            found += [(anchor, positive, rank, i, -high, -s) for rank, (s, i) in enumerate(fits[:k], 1)]
    return sorted(found)


def fewest_edits(text, phrase):
    """Edits that turn ``phrase`` into some stretch of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(phrase, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


def notices(words, templates, slack=2, cover=0.85):
    """Labels of templates whose word pairs stand in a text, at offsets no more than ``slack`` apart."""
    labels = set()
    for template, label in templates.items():
        own = template.split()
        wanted = list(zip(own, own[1:]))
        offsets = defaultdict(set)
        for at, pair in enumerate(zip(words, words[1:])):
            for place, other in enumerate(wanted):
                if pair == other:
                    offsets[at - place].add(place)
        found, last = set(), None
        for offset in sorted(offsets):
            found = found | offsets[offset] if last is not None and offset - last <= slack else offsets[offset]
            last = offset
            if len(found) >= cover * len(wanted):
                labels.add(label)
    return sorted(labels)
