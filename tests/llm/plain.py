"""Plain Python versions of the document operations, row by row, to compare with."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import xxhash

SPACE = "\x20\t\n\x0b\x0c\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {(d, max(groups[t or ""]), len(groups[t or ""]), d == max(groups[t or ""]),
             hashlib.sha256((t or "").encode()).hexdigest()) for d, t in rows}


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(rows, distance=3):
    marks = {d: simhash(t) for d, t in rows}
    ids = sorted(marks)
    values = np.array([marks[d] for d in ids], np.uint64)
    label = list(range(len(ids)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= distance) + i + 1:
            a, b = sorted((root(i), root(int(j))))
            label[b] = a
    return {(d, f"{marks[d]:016x}", ids[root(i)]) for i, d in enumerate(ids)}


def private_data(text):
    text = text or ""

    def luhn(digits):
        total = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
        return total % 10 == 0

    forms = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19
         and luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    found = [(m.start(), k, m.end(), kind) for k, (kind, form, valid) in enumerate(forms)
             for m in re.finditer(form, text) if valid(m[0])]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    at = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                if words[i:i + len(phrase.split())] == phrase.split())
    return (len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None,
            ",".join(sorted({x for _, x in at})))


def edited(rows):
    """doc_id to edited text; rows have distinct doc_ids."""
    order = sorted(((d, t or "") for d, t in rows), reverse=True)
    out = {}
    for i, (doc_id, text) in enumerate(order):
        third = len(text) // 3
        out[doc_id] = text[:len(text) - third] + order[(i + 1) % len(order)][1][:third]
    return out


def token_ids(tokenizer, text, end):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def checksum(ids):
    return zlib.crc32(ids.tobytes())


def leaks(text, items):
    """(words, hit words, ids of the items found) by comparing every place with every run."""
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))

    words, hit, ids = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        size = min(10, len(item))
        for run in [item[i:i + size] for i in range(len(item) - size + 1)] if item else []:
            for at in range(len(words) - size + 1):
                if words[at:at + size] == run:
                    hit.update(range(at, at + size))
                    ids.add(item_id)
    return len(words), len(hit), sorted(ids)


def prefix_nodes(conversations):
    """Rows of every distinct beginning, from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    out = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(path))))
        out.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                 sum(len(p) == len(path) + 1 for p in below),
                 sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below),
                 sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def repaired(turns):
    """Figures of one conversation, [(turn, role, text), ...], by trying edits of rising cost."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?"
                      else None)
        seen.add((role, text))
    queue, best = [(0, "", 0, ())], None
    while queue:
        queue.sort()
        cost, audit, i, lines = queue.pop(0)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
            best = cost, audit, lines
            break
        if i < len(turns):
            _, role, text = turns[i]
            queue.append((cost + 4, audit + "D", i + 1, lines))
            if faults[i] not in ("blank", "duplicate"):
                late = 3 if faults[i] else 0
                queue.append((cost + late, audit + "K", i + 1, (*lines, (role, text))))
                queue.extend((cost + late + 3, audit + "R", i + 1, (*lines, (r, text))) for r in ("user", "assistant"))
        queue.extend((cost + 3, audit + "I", i, (*lines, (r, ""))) for r in ("user", "assistant"))
        queue = [q for q in queue if re.fullmatch("s?(ua)*u?", "".join(role[:1] or "-" for role, _ in q[3]))]
    known = {t for t, *_ in turns if t is not None}
    initials = [role[:1] for _, role, _ in turns]
    return (max(known) - min(known) + 1 - len(known) if known else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), best[0], best[1],
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best[2]).encode()).hexdigest())
