"""Plain Python versions of what the corpus operators compute, for small inputs."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

SPACE = " \t\n\v\f\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def secret_spans(text):
    text, out = text or "", []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out += [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    out += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def _luhn(number):
    total = 0
    for k, d in enumerate(map(int, reversed(number))):
        d = d * 2 if k % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_spans(text):
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    out += [("email", *m.span()) for m in re.finditer(email, text)]
    ip = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    out += [("ip", *m.span()) for m in re.finditer(ip, text) if all(int(p) <= 255 for p in m[0].split("."))]
    card = r"[0-9]([\x20-]?[0-9])+"
    out += [("card", *m.span()) for m in re.finditer(card, text) if 16 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    phone = r"\+[0-9][\x20().0-9-]+[0-9]"
    out += [("phone", *m.span()) for m in re.finditer(phone, text) if 8 <= len(digits(m)) <= 15]
    return out


def joined(spans):
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def quality(text):
    text = text or ""
    w = words(text)
    lines = [x for x in text.split("\n") if words(x)]
    windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
    seen, inside = {}, set()
    for x in windows:
        seen[x] = seen.get(x, 0) + 1
    for k, x in enumerate(windows):
        if seen[x] > 1:
            inside |= {k, k + 1, k + 2}
    n = len(w)
    return {
        "n_words": n,
        "word_chars": sum(map(len, w)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(inside),
        "base_failed": n < 50 or 100 * len(inside) > 50 * n,
    }


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def shingles(text, width=5):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(w) < width:
        return {tuple(w)} if w else set()
    return {tuple(w[k : k + width]) for k in range(len(w) - width + 1)}


def near_groups(rows, percent=75):
    """{doc_id: (set size, smallest reachable id)} for (doc_id, text) rows."""
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}
