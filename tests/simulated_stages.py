"""Both stages row by row in plain Python, to check the Spark plans against."""

import json
import re
from collections import Counter
from itertools import count

import pyarrow.parquet as pq

from snapledger.schemas import (EARLIEST_KEY, JOBS_KEY, LATEST_KEY, MATCH_REQUEST_FIELDS, POSTED_COLUMNS, POSTED_KEY,
                                POSTING_COLUMNS)

FLAGS = {"True": True, "False": False}
ASKED = ["issuer", "postalCode", "street", "regionLocality"]
numbers = count()


def rows(folder, name):
    found = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [dict(r, isExpired=FLAGS.get(r["isExpired"])) if "isExpired" in r else r for r in found]


def key(row, columns):
    return tuple(row[c] for c in columns)


def least(value):
    """Sorts null last."""
    return (value is None, value or "")


def bag(found, columns):
    """The rows without their ids, counted."""
    def plain(v):
        return tuple(v.values()) if isinstance(v, dict) else tuple(v) if isinstance(v, (list, tuple)) else v
    return Counter(tuple(plain(r[c]) for c in columns if c != "_id") for r in found)


def latest_batches(scrapes, month=None):
    """Every website's last snapshot, of one month or of all."""
    came = {}
    for r in scrapes:
        came[r["snapshot_id"]] = min(r["received_at"], came.get(r["snapshot_id"], r["received_at"]))
    last = {}
    for r in scrapes:
        at = (came[r["snapshot_id"]], r["snapshot_id"])
        if month in (None, f"{at[0]:%Y-%m}"):
            last[r["website"]] = max(at, last.get(r["website"], at))
    return [r for r in scrapes if last.get(r["website"], (0, 0))[1] == r["snapshot_id"]
            and month in (None, f"{came[r['snapshot_id']]:%Y-%m}")]


def months(scrapes):
    came = {}
    for r in scrapes:
        came[r["snapshot_id"]] = min(r["received_at"], came.get(r["snapshot_id"], r["received_at"]))
    return sorted({f"{t:%Y-%m}" for t in came.values()})


def sync(batch, jobs, day):
    """Stage 1 on `jobs`, in place; returns (inserted, expired)."""
    sites = {r["website"] for r in batch}
    scope = [r for r in jobs if r["isExpired"] is False and r["website"] in sites]
    stored, listed = {key(r, JOBS_KEY) for r in scope}, {key(r, JOBS_KEY) for r in batch}
    gone = [r for r in scope if key(r, JOBS_KEY) not in listed]
    new = [dict({c: r[c] for c in POSTING_COLUMNS}, _id=f"new{next(numbers):09d}", scrapeDate=day, isExpired=False)
           for r in batch if key(r, JOBS_KEY) not in stored]
    for r in gone:
        r["isExpired"] = True
    jobs += new
    return len(new), len(gone)


def answer(response):
    """Listing id text and evidence of a matcher's answer."""
    try:
        found = json.loads(response)["results"]
    except (ValueError, KeyError, TypeError):
        found = None
    found = found if isinstance(found, dict) else {}
    ids = found.get("listingId")
    text = "[" + ", ".join(f"'{i}'" for i in ids) + "]" if isinstance(ids, list) else "None" if ids is None else ids
    score = found.get("score")
    texts = [v if isinstance(v, str) else None for v in map(found.get, ("textMatch", "near", "notes"))]
    return text, (float(score) if isinstance(score, (int, float)) else None, *texts)


def recorded(folder):
    return {key(r, MATCH_REQUEST_FIELDS): answer(r["response"]) for r in rows(folder, "listing_matches")}


def request(row):
    return tuple((row[c] or "").strip() for c in ASKED)


def publish(jobs, posted, answers, ask=lambda request: ("None", None)):
    """Stage 2 on `posted`, in place; returns (inserted, vanished)."""
    active = [r for r in jobs if r["isExpired"] is False]
    if not active:
        return 0, 0
    groups = {}
    for r in active:
        groups.setdefault(key(r, LATEST_KEY), []).append(r)
    candidates = []
    for group in groups.values():
        newest = max((r["postedDate"] for r in group if r["postedDate"] is not None), default=None)
        candidates.append(min((r for r in group if r["postedDate"] == newest), key=lambda r: (least(r["url"]), r["_id"])))
    live = [r for r in posted if r["isExpired"] is False]
    published, wanted = {key(r, POSTED_KEY) for r in live}, {key(r, POSTED_KEY) for r in candidates}
    vanished = [r for r in live if key(r, POSTED_KEY) not in wanted]
    urls = {r["url"] for r in vanished}
    new = []
    for r in candidates:
        if key(r, POSTED_KEY) not in published:
            listing, evidence = answers.get(request(r)) or ask(request(r))
            new.append(dict(r, listingId=listing, matchingResults=evidence))
    first = {}
    for r in new:
        if None not in key(r, EARLIEST_KEY):
            first.setdefault(key(r, EARLIEST_KEY), []).append(r["timestamp"])
    first = {k: min((t for t in ts if t is not None), default=None) for k, ts in first.items()}
    new = [r for r in new if key(r, EARLIEST_KEY) in first and first[key(r, EARLIEST_KEY)] == r["timestamp"]]
    for r in posted:
        if r["url"] in urls:
            r["isExpired"] = True
    posted += [{c: r[c] for c in POSTED_COLUMNS} for r in new]
    return len(new), len(vanished)


def edits(a, b):
    """Least number of characters inserted, deleted or replaced."""
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            before, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, before + (x != y))
    return line[-1]


def similar_answer(asked, answers):
    """The best listing id and score among all answers of the postal code."""
    found = []
    for (name, postcode, *_), (listing, _) in answers.items():
        if name and postcode and postcode == asked[1] and listing not in ("None", "[]"):
            a, b = (re.sub(r"\s+", " ", n.lower()) for n in (asked[0], name))
            n = max(len(a), len(b))
            d = edits(a, b)
            if 5 * d <= n:
                found.append((-100 * (1 - d / n), listing))
    return (min(found)[1], -min(found)[0]) if found else ("[]", None)
