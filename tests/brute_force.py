"""Plain-Python restatements of the product-record rules, for comparison with the Spark jobs.

Everything here runs on small tables collected to the test process; it is a
second, independent reading of the rules, not a way to run them.
"""

from __future__ import annotations

import json
from collections import defaultdict

def _strip(text: str) -> str:
    return text.strip()


def _to_json(text: str) -> str | None:
    """Rewrite single-quoted strings as double-quoted ones; None when a string is unterminated."""
    out = []
    i, n = 0, len(text)
    while i < n:
        ch = text[i]
        if ch in "'\"":
            quote = ch
            buf = ['"']
            i += 1
            closed = False
            while i < n:
                c = text[i]
                if c == "\\":
                    if i + 1 >= n:
                        return None
                    nxt = text[i + 1]
                    if nxt == "'":
                        buf.append("'")
                    else:
                        buf.append("\\" + nxt)
                    i += 2
                    continue
                if c == quote:
                    closed = True
                    i += 1
                    break
                if c == '"':
                    buf.append('\\"')
                else:
                    buf.append(c)
                i += 1
            if not closed:
                return None
            buf.append('"')
            out.append("".join(buf))
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def _reject_constant(name):
    raise ValueError(name)


def _is_text(v) -> bool:
    return v is None or isinstance(v, str)


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31


def parse_line(text: str):
    """The record of a loadable line, or None when the line is rejected."""
    body = _strip(text)
    if not body:
        return None
    converted = _to_json(body)
    if converted is None:
        return None
    try:
        rec = json.loads(converted, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(rec, dict):
        return None
    for f in ("asin", "title", "description", "imUrl"):
        if not _is_text(rec.get(f)):
            return None
    price = rec.get("price")
    if price is not None and (isinstance(price, bool) or not isinstance(price, (int, float))):
        return None
    cats = rec.get("categories")
    if cats is not None:
        if not isinstance(cats, list):
            return None
        for path in cats:
            if path is not None and (not isinstance(path, list) or not all(_is_text(x) for x in path)):
                return None
    ranks = rec.get("salesRank")
    if ranks is not None:
        if not isinstance(ranks, dict) or not all(v is None or _is_int(v) for v in ranks.values()):
            return None
    rel = rec.get("related")
    if rel is not None:
        if not isinstance(rel, dict):
            return None
        for v in rel.values():
            if v is not None and (not isinstance(v, list) or not all(_is_text(x) for x in v)):
                return None
    return rec


def is_blank(text: str) -> bool:
    return not text.strip()


def loaded(lines):
    """(line_id, created_at, record) of every loadable line."""
    out = []
    for line_id, text, created_at in lines:
        rec = parse_line(text)
        if rec is not None:
            out.append((line_id, created_at, rec))
    return out


def latest_load(rows, key, load):
    """Rows of the latest load per key (keys compare with None equal to None)."""
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or load(r) > best[k]:
            best[k] = load(r)
    return [r for r in rows if load(r) == best[key(r)]]


def dim_product(records):
    rows = [(rec.get("asin"), rec.get("description"), rec.get("title"), rec.get("price"), rec.get("imUrl"), c)
            for _, c, rec in records]
    return [r[:5] for r in latest_load(rows, lambda r: r[0], lambda r: r[5])]


def category_names(records):
    out = []
    for _, c, rec in records:
        for path in rec.get("categories") or []:
            for name in path or []:
                if name is not None:
                    out.append((rec.get("asin"), name, c))
    return out


def dim_category(existing, names):
    known = {n: i for i, n in existing}
    top = max(known.values(), default=0)
    fresh = sorted({n for _, n, _ in names} - set(known), key=lambda s: s.encode("utf-8"))
    rows = list(existing)
    for k, n in enumerate(fresh):
        rows.append((top + 1 + k, n))
    return rows


def replay_category_ids(existing, names):
    known = {n for _, n in existing}
    rows = [(i, n, None) for i, n in existing]
    top = max((i for i, _ in existing), default=0)
    by_load = defaultdict(set)
    for _, n, c in names:
        by_load[c].add(n)
    for load in sorted(by_load):
        for n in sorted(by_load[load] - known, key=lambda s: s.encode("utf-8")):
            top += 1
            rows.append((top, n, load))
            known.add(n)
    return rows


def fact_product_category(names, categories):
    ids = {n: i for i, n in categories}
    return sorted({(a, ids[n]) for a, n, _ in names if n in ids}, key=repr)


def sales_rank_entries(records):
    return [(rec.get("asin"), k, v, c) for _, c, rec in records for k, v in (rec.get("salesRank") or {}).items()]


def fact_sales_rank(entries, categories):
    ids = {n: i for i, n in categories}
    rows = [(a, ids[n], r, c) for a, n, r, c in entries if n in ids]
    return [r[:3] for r in latest_load(rows, lambda r: (r[0], r[1]), lambda r: r[3])]


def edges(records):
    out = set()
    for _, c, rec in records:
        rel = rec.get("related") or {}
        for label in ("also_viewed", "buy_after_viewing"):
            for target in rel.get(label) or []:
                out.add((rec.get("asin"), target, label, c))
    return list(out)


def fact_product_related_product(records):
    return [r[:3] for r in latest_load(edges(records), lambda r: r[0], lambda r: r[3])]


def number_ranges(values_by_group):
    out = []
    for g, values in values_by_group.items():
        vs = sorted(set(values))
        start = prev = None
        for v in vs:
            if start is None:
                start = prev = v
            elif v == prev + 1:
                prev = v
            else:
                out.append((g, start, prev))
                start = prev = v
        if start is not None:
            out.append((g, start, prev))
    return [(g, s, e, str(s) if s == e else f"{s}-{e}") for g, s, e in out]


def parse_feed_line(line: str):
    """(user_id, item, rating text or None, epoch seconds) of a loadable feed line, else None."""
    import csv
    import decimal
    import re

    if line.endswith("\r"):
        line = line[:-1]
    if not line.strip():
        return None
    try:
        fields = next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True, strict=True))
    except (csv.Error, StopIteration):
        return None
    if len(fields) != 4:
        return None
    user, item, rating, ts = fields
    if not (1 <= len(user) <= 128 and 1 <= len(item) <= 32):
        return None
    rating = rating.strip(" ")
    if rating:
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", rating):
            return None
        value = decimal.Decimal(rating).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
    else:
        value = None
    ts = ts.strip(" ")
    if not re.fullmatch(r"[+-]?\d+", ts):
        return None
    return user, item, value, int(ts)
