"""A plain-Python ingest of landing files, for small inputs."""

from __future__ import annotations

import json
import re


def read_files(files):
    """files: list of (path, body, modified_at) -> the read ones."""
    return [f for f in files if "/" not in f[0] and f[0].endswith(".json")]


def classify(path, body):
    stem = path[: -len(".json")]
    if not re.fullmatch(r"[0-9]+", stem):
        return None, "bad_name"
    if body.startswith("﻿"):
        return int(stem), "bad_body"
    try:
        obj = json.loads(body)
    except ValueError:
        return int(stem), "bad_body"
    if not isinstance(obj, dict):
        return int(stem), "bad_body"
    return int(stem), None


def set_id(body, match_id):
    obj = json.loads(body)
    obj["match_id"] = match_id
    return obj


def ingest(files, store):
    """store: dict id -> (source_file, parsed doc). Returns (new store, rejects, audit)."""
    read = read_files(files)
    rejects, best = {}, {}
    for path, body, ts in read:
        mid, reason = classify(path, body)
        if reason:
            rejects[path] = reason
            continue
        if mid not in best or (ts, path) > (best[mid][1], best[mid][0]):
            best[mid] = (path, ts, body)
    new = dict(store)
    ins = upd = same = 0
    for mid, (path, _, body) in best.items():
        doc = set_id(body, mid)
        if mid not in store:
            ins += 1
        elif list(store[mid][1].items()) == list(doc.items()) and _ordered_equal(store[mid][1], doc):
            same += 1
        else:
            upd += 1
        new[mid] = (path, doc)
    audit = (len(read), len(rejects), ins, upd, same, len(store) + ins)
    return new, rejects, audit


def _ordered_equal(a, b):
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and all(_ordered_equal(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_ordered_equal(x, y) for x, y in zip(a, b))
    return a == b and type(a) is type(b)
