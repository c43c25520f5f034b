"""Plain-Python statements of job results, for jobs SQL cannot state simply.

They read the test tables with pandas and compute the answer the obvious way.
"""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd

DELETED = {ord(c): None for c in "(),.!?:;[]"}


def read(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def tokens(text) -> list[str]:
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return []
    pieces = text.translate(DELETED).lower().split(" ")
    return [p for p in pieces if p and not p.isspace()]


def stopwords(tables_dir: str) -> set[str]:
    return set(read(tables_dir, "stopword_lines")["word"].dropna())


def word_counts(tables_dir: str, y: int) -> Counter:
    rv = read(tables_dir, "review_rows")
    stop = stopwords(tables_dir)
    c = Counter()
    for d, t in zip(rv["date"], rv["text"]):
        if isinstance(d, str) and d[:4] == str(y):
            c.update(w for w in tokens(t) if w not in stop)
    return c


def ranked(counter: Counter, k: int) -> list[tuple]:
    top = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(r + 1, w, n) for r, (w, n) in enumerate(top)]


# Market baskets -----------------------------------------------------------

import hashlib
import math
from itertools import combinations


def h(key: str) -> int:
    return int(hashlib.md5(key.encode("utf-8")).hexdigest()[:8], 16)


def visit_fields(tables_dir: str) -> list[tuple[int, list[str]]]:
    """``(line_no, fields)`` of every non-header line, stripped and split."""
    lines = read(tables_dir, "visit_lines")
    first = lines.groupby("file_name")["line_no"].min()
    out = []
    for no, f, line in zip(lines["line_no"], lines["file_name"], lines["line"]):
        if first[f] == no:
            continue
        out.append((int(no), line.strip().split(",")))
    return out


def visit_baskets(tables_dir: str, y, case: int = 1) -> dict[str, set[str]]:
    baskets: dict[str, set[str]] = {}
    for _, fs in visit_fields(tables_dir):
        if len(fs) < 3 or fs[0] != str(y) or not fs[1] or not fs[2]:
            continue
        key, item = (fs[1], fs[2]) if case == 1 else (fs[2], fs[1])
        baskets.setdefault(key, set()).add(item)
    return baskets


def apriori(baskets: list[set[str]], t: int) -> dict[tuple, int]:
    """Every itemset held by at least ``t`` baskets (t >= 1), level by level."""
    found: dict[tuple, int] = {}
    counts: dict[tuple, int] = {}
    for b in baskets:
        for i in b:
            counts[(i,)] = counts.get((i,), 0) + 1
    level = {k: v for k, v in counts.items() if v >= t}
    k = 1
    while level:
        found.update(level)
        k += 1
        frequent_items = sorted({i for s in level for i in s})
        prev = set(level)
        counts = {}
        for b in baskets:
            have = sorted(i for i in b if i in set(frequent_items))
            for c in combinations(have, k):
                if all(sub in prev for sub in combinations(c, k - 1)):
                    counts[c] = counts.get(c, 0) + 1
        level = {c: v for c, v in counts.items() if v >= t}
    return found


def son_candidates(baskets: dict[str, set[str]], t: int, n_chunks: int = 4) -> set[tuple]:
    n = len(baskets)
    chunks: dict[int, list[set[str]]] = {}
    for key, items in baskets.items():
        chunks.setdefault(h(key) % n_chunks, []).append(items)
    out: set[tuple] = set()
    for part in chunks.values():
        out.update(apriori(part, math.ceil(t * len(part) / n)))
    return out


def state_baskets(tables_dir: str, state: str = "NV", f: int = 5) -> dict[str, set[str]]:
    rv = read(tables_dir, "review_rows")[["user_id", "business_id"]]
    bz = read(tables_dir, "business_rows")[["business_id", "state"]]
    keep = set(bz.loc[bz["state"] == state, "business_id"])
    baskets: dict[str, set[str]] = {}
    for u, b in zip(rv["user_id"], rv["business_id"]):
        if b in keep:
            baskets.setdefault(u, set()).add(b)
    return {u: s for u, s in baskets.items() if len(s) > f}


# Raw JSON review drops ----------------------------------------------------

import json


def json_object(line):
    try:
        v = json.loads(line)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def json_kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def good_review(o) -> bool:
    if o is None:
        return False
    for k in ("review_id", "user_id", "business_id"):
        if not (isinstance(o.get(k), str) and o[k] != ""):
            return False
    if json_kind(o.get("stars")) not in ("integer", "number"):
        return False
    if not isinstance(o.get("text"), str) or not isinstance(o.get("date"), str):
        return False
    return all(json_kind(o.get(k)) in ("null", "integer") for k in ("useful", "funny", "cool"))


def parsed_row(no, o, arrived):
    return (
        int(no), o["review_id"], o["user_id"], o["business_id"], float(o["stars"]),
        o.get("useful"), o.get("funny"), o.get("cool"), o["text"], o["date"], arrived,
    )
