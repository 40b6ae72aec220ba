"""Plain versions of what the operators compute, for small inputs."""

import re
from collections import defaultdict


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def components(rows, words, percent):
    sets = {}
    for key, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        runs = {tuple(found[k : k + words]) for k in range(len(found) - words + 1)}
        sets[key] = runs or ({tuple(found)} if found else set())
    root = {key: key for key in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {key: (len(sets[key]), top(key)) for key in sets}


def without_shared_lines(rows, min_chars, min_docs):
    blank = "\t\n\v\f\r "
    holders = defaultdict(set)
    for key, text in rows:
        for line in (text or "").split("\n"):
            if len(line.strip(blank)) >= min_chars:
                holders[lowered(line.strip(blank))].add(key)
    out = {}
    for key, text in rows:
        lines = (text or "").split("\n")
        of = [holders.get(lowered(x.strip(blank)), ()) for x in lines]
        kept = [x for x, docs in zip(lines, of) if len(docs) < min_docs or max(docs) == key]
        out[key] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def contaminated(docs, items, window=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for key, text in items:
        found = word.findall(lowered(text))
        if size := min(window, len(found)):
            windows[key] = (size, {tuple(found[k : k + size]) for k in range(len(found) - size + 1)})
    out = {}
    for key, text in docs:
        found, hit, sources = word.findall(lowered(text)), set(), set()
        for item, (size, runs) in windows.items():
            for k in range(len(found) - size + 1):
                if tuple(found[k : k + size]) in runs:
                    hit |= set(range(k, k + size))
                    sources.add(str(item))
        out[key] = (len(found), len(hit), sorted(sources))
    return out


def formal_spans(text, luhn):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 12 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out
