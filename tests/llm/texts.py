"""Documents made up for the tests, and plain versions of what the operators compute."""

import hashlib
import random
import re
from collections import defaultdict

import xxhash

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, n_words string"


def made_up(n=60, seed=1, vocabulary=400):
    """Rows with copies, near copies, shared passages, runs of one word, nulls and repeats."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)] + ["é", "日本", "Word,", "x" * 40]
    prose = lambda k: [pick.choice(words) for _ in range(k)]
    passage, texts = prose(120), []
    for i in range(n):
        own = prose(pick.choice([3, 30, 80, 200]))
        if i % 4 == 1:
            at = pick.randrange(len(own))
            own[at:at] = passage[pick.randrange(30) : 70 + pick.randrange(50)]
        if i % 7 == 2:
            own = ["again"] * (55 + i)
        if i % 5 == 3 and texts:
            own = SPACED.findall(pick.choice(texts))
            own[pick.randrange(len(own))] = "changed"
        texts.append(pick.choice([" ", "  ", "\n"]).join(own))
        if i % 9 == 4:
            texts[-1] = pick.choice(texts)
    ids = list(range(len(texts)))
    pick.shuffle(ids)
    rows = [(i, text, "en", "clashes") for i, text in zip(ids, texts)]
    odd = [(900, None, None, None), (901, "", "en", ""), (902, " \n\t ", "en", ""), (903, texts[0], None, None)]
    return rows + odd + [rows[5], (rows[6][0], "another text with the same id", "en", "")]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def simhash(text, shingle=3):
    words = SPACED.findall(lower(text))
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def without_windows(rows, window):
    """(words, removed, digest of what is left) of each row, by looking at every window."""
    first = {}
    split = [SPACED.findall(text or "") for _, text in rows]
    for (doc_id, _), words in zip(rows, split):
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for (doc_id, _), words in zip(rows, split):
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return out


def contamination(rows, items, window=13):
    """(doc_id, words, words in benchmark windows, their items) of each row, by looking at every window."""
    known = defaultdict(set)
    for item, text in items:
        words = WORD.findall(lower(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            known[tuple(words[i : i + size])].add(item)
    sizes, out = {len(k) for k in known}, []
    for doc_id, text in rows:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if own := known.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out)
