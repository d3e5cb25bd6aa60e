"""Plain-Python reference models the Spark jobs are checked against.

They follow the written rules directly -- one JSON payload at a time, one
window at a time -- and share no code with the library.
"""

from __future__ import annotations

import json
from collections import defaultdict

TEXT = ("timestamp", "name", "phone", "category", "message")
KEYS = ("city", "necessity", "disponibility")


def decode(side: str, value: bytes | None):
    """``(reason, record)`` for one payload; exactly one of the two is None."""
    if value is None:
        return "bad_json", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    if any(not isinstance(obj.get(k), str) for k in KEYS):
        return "bad_key", None
    if any(isinstance(obj.get(k), (dict, list)) for k in TEXT):
        return "bad_field", None
    for k in ("latitude", "longitude"):
        x = obj.get(k)
        if x is not None and (isinstance(x, bool) or not isinstance(x, (int, float))):
            return "bad_field", None
    p = obj.get("processed")
    if p is not None and (isinstance(p, bool) or not isinstance(p, int)):
        return "bad_field", None
    rec = {}
    for k in TEXT:
        if k not in obj:
            rec[k] = ""
        elif obj[k] is None or isinstance(obj[k], str):
            rec[k] = obj[k]
        else:
            rec[k] = json.dumps(obj[k])
    for k in KEYS:
        rec[k] = obj[k]
    rec["latitude"] = None if obj.get("latitude") is None else float(obj["latitude"])
    rec["longitude"] = None if obj.get("longitude") is None else float(obj["longitude"])
    rec["processed"] = p or 0
    ident = obj.get("affected_id" if side == "affected" else "volunteer_id")
    rec["record_id"] = None if ident is None else (ident if isinstance(ident, str) else json.dumps(ident))
    return None, rec


def replay(records: list[dict], max_attempts: int = 7):
    """Window-by-window replay of matching with retries.

    ``records`` have ``i`` (identity), ``side``, ``w`` (arrival window),
    ``key`` and ``processed``. Returns ``(pairs, fates)``: pairs as
    ``(window, affected i, volunteer i)`` and, per record identity,
    ``('matched', window)`` or ``('expired', window, processed)``.
    """
    by_key = defaultdict(lambda: defaultdict(list))
    for r in records:
        by_key[r["key"]][r["w"]].append(r)
    pairs, fates = [], {}
    for arrivals in by_key.values():
        windows = sorted(arrivals)
        pool, nxt = [], 0
        cur = windows[0]
        while True:
            if not pool:
                if nxt >= len(windows):
                    break
                cur = max(cur, windows[nxt])
            if nxt < len(windows) and windows[nxt] == cur:
                pool += [[r, r["processed"]] for r in arrivals[cur]]
                nxt += 1
            for entry in pool:
                entry[1] += 1
            aff = [e[0] for e in pool if e[0]["side"] == "affected"]
            vol = [e[0] for e in pool if e[0]["side"] == "volunteer"]
            if aff and vol:
                pairs += [(cur, a["i"], v["i"]) for a in aff for v in vol]
                for e in pool:
                    fates[e[0]["i"]] = ("matched", cur)
                pool = []
            else:
                keep = []
                for e in pool:
                    if e[1] >= max_attempts:
                        fates[e[0]["i"]] = ("expired", cur, e[1])
                    else:
                        keep.append(e)
                pool = keep
            cur += 1
    return pairs, fates
