"""Plain single-process versions of the text operators, to compare with, and
small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WHITE = " \t\n\x0b\x0c\r"


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def plain_words(text):
    return WORD.findall((text or "").translate(LOWER))


def licenses(text, phrases):
    words = plain_words(text)
    at = [(i, label) for p, label in phrases.items() for k in [p.split()] for i in range(len(words)) if words[i:i + len(k)] == k]
    return (len(words), len(at), min((i for i, _ in at), default=None), max((i for i, _ in at), default=None),
            ",".join(sorted({label for _, label in at})))


def passages(docs, benchmark, window=10):
    places = defaultdict(set)
    for item, text in benchmark:
        w = plain_words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            places[tuple(w[i:i + n])].add(str(item))
    lengths = {len(p) for p in places}
    out = []
    for doc, text in docs:
        w = plain_words(text)
        hit, items = set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := places.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        out.append((doc, len(w), len(hit), sorted(items), bool(hit)))
    return out


def kept_lines(docs, min_chars=10):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 2 or doc == min(holders[key(x)])]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def fingerprint(text, shingle=3):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    h = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(prints, max_bits=3):
    """The smallest id reachable from each (id, fingerprint) row."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= max_bits:
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(prints):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return [least[find(i)] for i in range(len(prints))]


ODD_TEXTS = [None, "", " ", "\n", "\n\n\n", "\t \x0b", "a", "É é   ÀB", "MIT License", "mit\nlicense mit  LICENSE", "a,b;c\x00d\x7fe", "😀 zwölf ça va 中文 字",
             "same line of text here\nsame line of text here", "Same LINE of text here  \nother", "x" * 5000, "ha " * 400, "ha ha ha ha ha ha ha ha ha ha",
             "it's <|endoftext|> the   end  ", "tail spaces   ", "\U00010d40 new letters Ᲊ"]


def made_up_docs(n=120, seed=1):
    """(doc_id, text) rows made up for the tests: few words, so much repeats; near copies, shared lines and odd texts."""
    r = random.Random(seed)
    vocabulary = ["the", "of", "license", "mit", "apache", "cc", "by", "gnu", "general", "public", "Word", "zwölf", "42", "x1"] + [f"w{i}" for i in range(60)]
    line = lambda k: " ".join(r.choice(vocabulary) for _ in range(k))
    shared = [line(14) for _ in range(6)]
    docs = []
    for _ in range(n - len(ODD_TEXTS)):
        if docs and r.random() < 0.3:
            words = r.choice(docs).split(" ")
            words[r.randrange(len(words))] = r.choice(vocabulary)
            docs.append(" ".join(words))
        else:
            docs.append("\n".join(r.choice(shared) if r.random() < 0.3 else line(r.randint(1, 40)) for _ in range(r.randint(1, 6))))
    docs += ODD_TEXTS
    r.shuffle(docs)
    return list(enumerate(docs))
