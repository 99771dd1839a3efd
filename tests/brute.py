"""Straightforward Python versions of the cell rules, used as an independent check."""

from __future__ import annotations


def newest(cells):
    best = {}
    for rk, fam, q, ver, val in cells:
        c = (rk, fam, q)
        if c not in best or (ver, val) > best[c]:
            best[c] = (ver, val)
    return best


def merge(cells, puts):
    best = {}
    for rk, fam, q, ver, val in cells:
        key = (ver, 0, val)
        if (rk, fam, q) not in best or key > best[(rk, fam, q)]:
            best[(rk, fam, q)] = key
    for rk, fam, q, ver, val in puts:
        key = (ver, 1, val)
        if (rk, fam, q) not in best or key > best[(rk, fam, q)]:
            best[(rk, fam, q)] = key
    return {(c[0], c[1], c[2], k[0], k[2]) for c, k in best.items()}


def apply_mutations(cells, mutations):
    cells = list(cells)
    muts = list({m["mutation_id"]: m for m in mutations}.values())
    snap = newest(cells)
    remove = set()
    for m in muts:
        if m["op"] != "delete":
            continue
        c = (m["row_key"], m["family"], m["qualifier"])
        if m["version"] is not None:
            remove.add(c + (m["version"],))
        elif c in snap:
            remove.add(c + (snap[c][0],))
    remaining = [x for x in cells if tuple(x[:4]) not in remove]
    puts = [(m["row_key"], m["family"], m["qualifier"], m["version"], m["value"]) for m in muts
            if m["op"] == "put" and m["value"] is not None and m["version"] is not None]
    guarded = {}
    for m in muts:
        if m["op"] == "put_if_absent" and m["version"] is not None:
            guarded.setdefault((m["row_key"], m["version"]), []).append(m)
    lowest = {}
    for rk, ver in guarded:
        lowest[rk] = min(ver, lowest.get(rk, ver))
    outcomes = {}
    for (rk, ver), rows in guarded.items():
        guards = [snap.get((rk, "f", r["guard_qualifier"])) for r in rows if r["guard_qualifier"] is not None]
        ok = ver == lowest[rk] and all(g is None or g[1] == b"" for g in guards)
        outcomes[(rk, ver)] = (len({r["qualifier"] for r in rows}), ok)
        if ok:
            puts += [(r["row_key"], r["family"], r["qualifier"], r["version"], r["value"])
                     for r in rows if r["value"] is not None]
    return merge(remaining, puts), outcomes


_DECIMAL = __import__("re").compile(r"[ \t\n\x0b\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*")


def _whole(value):
    import math
    if isinstance(value, dict) and "$numberInt" in value:
        value = value["$numberInt"]
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, str):
        if not _DECIMAL.fullmatch(value):
            return None
        value = float(value)
    if isinstance(value, int):
        return value if -2**31 <= value < 2**31 else None
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return None
        t = int(value)
        return t if -2**31 <= t < 2**31 else None
    return None


def classify_person(doc):
    """(reason, name, age) of one person document."""
    import json
    try:
        obj = json.loads(doc)
    except (ValueError, TypeError):
        return "malformed", None, None
    if not isinstance(obj, dict):
        return "malformed", None, None
    if obj.get("name") is None:
        return "missing_name", None, None
    if obj.get("age") is None:
        return "missing_age", None, None
    age = _whole(obj["age"])
    if age is None:
        return "bad_age", None, None
    return None, obj["name"], age
