"""Plain-Python versions of the parsing and folding rules, row by row.

They read the landed tables with pyarrow and apply each rule literally with
the csv and json modules, so the Spark jobs can be checked against an
independent implementation on whole tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import json
import math
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
      "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def na(v):
    return None if v is None or v in NA else v


# -- catalog --------------------------------------------------------------------

def kev_date(v):
    v = na(v)
    if v is None:
        return None
    for pat, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y")):
        if re.fullmatch(pat, v, flags=re.ASCII):
            try:
                return dt.datetime.strptime(v, fmt).date()
            except ValueError:
                return None
    return None


def kev_raw_rows(root):
    out = []
    for r in rows(root, "kev_rows"):
        out.append({
            "run_date": r["run_date"], "row_no": r["row_no"], "cve_id": na(r["cveID"]),
            "vendor_project": na(r["vendorProject"]), "product": na(r["product"]),
            "vulnerability_name": na(r["vulnerabilityName"]),
            "date_added": kev_date(r["dateAdded"]),
            "short_description": na(r["shortDescription"]),
            "required_action": na(r["requiredAction"]), "due_date": kev_date(r["dueDate"]),
            "notes": na(r["notes"])})
    return out


# -- URL feed -------------------------------------------------------------------

def _strip(s: str) -> str:
    return s.strip()


def split(line: str, sep: str) -> list[str]:
    return next(csv.reader([line], delimiter=sep, quotechar='"', doublequote=True))


def feed_data_lines(root):
    files = {}
    for r in rows(root, "url_feed_lines"):
        files.setdefault(r["file_name"], {"run_date": r["run_date"], "lines": []})
        line = r["line"]
        if line.endswith("\r"):
            line = line[:-1]
        if line.startswith("#") or _strip(line) == "":
            continue
        files[r["file_name"]]["lines"].append((r["line_no"], line))
    return files


def delimiters(root):
    out = {}
    for name, f in feed_data_lines(root).items():
        chosen = None
        for sep in ("\t", ",", ";"):
            kept = [split(line, sep) for _, line in f["lines"]]
            kept = [x for x in kept if len(x) <= 9]
            if not kept:
                continue
            http = sum(1 for x in kept if len(x) >= 3 and x[2].startswith("http"))
            if http / len(kept) > 0.8:
                chosen = sep
                break
        out[name] = {"run_date": f["run_date"], "delimiter": chosen,
                     "status": "ok" if chosen else "failed", "data_lines": len(f["lines"])}
    return out


def feed_ts(v):
    v = na(v)
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v, re.ASCII):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None


def feed_rows(root):
    det = delimiters(root)
    out = []
    for name, f in feed_data_lines(root).items():
        sep = det[name]["delimiter"]
        if sep is None:
            continue
        for line_no, line in f["lines"]:
            x = split(line, sep)
            if len(x) > 9:
                continue
            x = x + [None] * (9 - len(x))
            out.append({"file_name": name, "line_no": line_no, "url": na(x[2]),
                        "url_status": na(x[3]), "date_added": feed_ts(x[1]),
                        "threat": na(x[5]), "tags": na(x[6]), "urlhaus_link": na(x[7]),
                        "reporter": na(x[8]), "run_date": f["run_date"]})
    return out


def failed_dates(root):
    return {v["run_date"] for v in delimiters(root).values() if v["status"] == "failed"}


def space_trim(v):
    if v is None:
        return None
    t = v.strip(" ")
    return t or None


def stg_kev(root):
    bad = failed_dates(root)
    out = []
    for r in kev_raw_rows(root):
        if r["run_date"] in bad:
            continue
        r = dict(r)
        for c in ("cve_id", "vendor_project", "product", "vulnerability_name"):
            r[c] = space_trim(r[c])
        out.append(r)
    return out


def stg_urlhaus(root):
    bad = failed_dates(root)
    out = []
    for r in feed_rows(root):
        if r["run_date"] in bad:
            continue
        r = dict(r)
        for c in ("url", "url_status", "threat", "tags", "urlhaus_link", "reporter"):
            r[c] = space_trim(r[c])
        out.append(r)
    return out


def md5(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest()


# -- event records --------------------------------------------------------------

class _Bad(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Bad("duplicate key")
    return dict(pairs)


def _no_const(name):
    raise _Bad(name)


def strict_json(text):
    return json.loads(text, object_pairs_hook=_no_dups, parse_constant=_no_const)


def iso(v):
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return t.astimezone(UTC)


def _missing(o, k):
    v = o.get(k)
    return None if v is None or v == "" else v


def decode(text, as_of):
    """(fields, None) for a valid body, (None, reason) otherwise."""
    if text is None:
        return None, "null_value"
    try:
        o = strict_json(text)
    except (ValueError, _Bad):
        return None, "bad_json"
    if not isinstance(o, dict):
        return None, "not_object"
    eid = o.get("event_id")
    if not isinstance(eid, str) or eid == "":
        return None, "missing_event_id"
    et_t, it_t = _missing(o, "event_time"), _missing(o, "ingested_at")
    et = iso(str(et_t)) if et_t is not None else None
    it = iso(str(it_t)) if it_t is not None else None
    if (et_t is not None and et is None) or (it_t is not None and it is None):
        return None, "bad_time"
    src = _missing(o, "source")
    p = o["payload"] if "payload" in o else "__absent__"
    url = feed = None
    if isinstance(p, dict):
        url = p.get("url") if isinstance(p.get("url"), str) else None
        feed = p.get("feed") if isinstance(p.get("feed"), str) else None
    return {"event_id": eid, "event_time": et if et_t is not None else it,
            "ingested_at": it if it is not None else as_of,
            "source": "urlhaus" if src is None else str(src), "url": url, "feed": feed,
            "payload": {} if p == "__absent__" else p, "body": o}, None


def topic_records(root, as_of):
    valid, rejected = {}, {}
    for r in rows(root, "topic_messages"):
        key = (r["msg_topic"], r["msg_partition"], r["msg_offset"])
        fields, reason = decode(r["msg_value"], as_of)
        if fields is None:
            rejected[key] = reason
        else:
            fields.update(msg_time=r["msg_time"].astimezone(UTC), _kafka_topic=key[0],
                          _kafka_partition=key[1], _kafka_offset=key[2])
            valid[key] = fields
    return valid, rejected


def fold(records, order_key):
    out = {}
    for rec in sorted(records, key=order_key):
        cur = out.get(rec["event_id"])
        if cur is None:
            cur = out[rec["event_id"]] = {k: rec[k] for k in (
                "event_id", "event_time", "source", "url", "feed")}
        for k in ("ingested_at", "payload", "_kafka_topic", "_kafka_partition",
                  "_kafka_offset", "_consumer_ingested_at"):
            cur[k] = rec.get(k)
    return out


def raw_events(root, as_of):
    valid, _ = topic_records(root, as_of)
    return fold(valid.values(), lambda r: (r["msg_time"], r["_kafka_partition"],
                                           r["_kafka_offset"]))


def host(url):
    if url is None:
        return "unknown"
    cut = re.sub(r"^https?://", "", url, count=1).split("/", 1)[0]
    return cut or "unknown"


def is_nan(x):
    return isinstance(x, float) and math.isnan(x)


# -- marts, profiles and reports --------------------------------------------------

def kev_parse_report(root):
    out = {}
    for r in rows(root, "kev_rows"):
        d = out.setdefault(r["run_date"], [0, 0, 0, 0, 0, 0, set()])
        cve, vendor, product = (space_trim(na(r[c])) for c in ("cveID", "vendorProject",
                                                                 "product"))
        d[0] += 1
        d[1] += cve is None
        d[2] += vendor is None
        d[3] += product is None
        d[4] += na(r["dateAdded"]) is not None and kev_date(r["dateAdded"]) is None
        d[5] += na(r["dueDate"]) is not None and kev_date(r["dueDate"]) is None
        if cve is not None:
            d[6].add(cve)
    return {k: tuple(v[:6]) + (len(v[6]),) for k, v in out.items()}


def fact_kev(root):
    return [r for r in stg_kev(root) if r["cve_id"] is not None]


def dim_product(root):
    return {(r["vendor_project"], r["product"]) for r in stg_kev(root)
            if r["vendor_project"] is not None and r["product"] is not None}


def top_vendors(root, n=5):
    dims = {}
    for v, p in dim_product(root):
        dims.setdefault(md5(f"{v}|{p}"), []).append(v)
    counts = {}
    for r in fact_kev(root):
        key = md5(f"{r['vendor_project'] or ''}|{r['product'] or ''}")
        for v in dims.get(key, [None]):
            counts[v] = counts.get(v, 0) + 1
    ranked = sorted(((("unknown" if v is None else v), c) for v, c in counts.items()),
                    key=lambda x: (-x[1], x[0].encode()))
    return ranked[:n]


def catalog_changes(root):
    snaps = {}
    for r in stg_kev(root):
        s = snaps.setdefault(r["run_date"], set())
        if r["cve_id"] is not None:
            s.add(r["cve_id"])
    dates = sorted(d for d in snaps if d is not None)
    return {d: (p, len(snaps[d]), len(snaps[d] - snaps[p]), len(snaps[p] - snaps[d]))
            for p, d in zip(dates, dates[1:])}


def url_history(root):
    per = {}
    for r in stg_urlhaus(root):
        if r["url"] is not None:
            per.setdefault(r["url"], []).append((r["run_date"], r["url_status"]))
    out = {}
    for url, obs in per.items():
        days = [d for d, _ in obs]
        last = max(days)
        statuses = [s for d, s in obs if d == last and s is not None]
        off = [d for d, s in obs if s == "offline"]
        on = [d for d, s in obs if s == "online"]
        out[url] = (min(days), last, len(set(days)), max(statuses, key=str.encode)
                    if statuses else None, bool(off and on and max(off) > min(on)))
    return out


def overdue_by_vendor(root, today):
    s = stg_kev(root)
    latest = max(r["run_date"] for r in s)
    out = {}
    for r in s:
        if r["run_date"] != latest or r["cve_id"] is None:
            continue
        d = out.setdefault(r["vendor_project"], [set(), set(), None])
        d[0].add(r["cve_id"])
        if r["due_date"] is not None and r["due_date"] < today:
            d[1].add(r["cve_id"])
            d[2] = r["due_date"] if d[2] is None else min(d[2], r["due_date"])
    return {k: (len(a), len(b), c) for k, (a, b, c) in out.items()}


def archive_inventory(root):
    out = {}
    for r in rows(root, "event_archive_lines"):
        d = out.setdefault((r["dt"], r["hour"]), [set(), 0, set()])
        o = json.loads(r["line"])
        d[0].add(r["object_key"])
        d[1] += 1
        d[2].add((o["_kafka_topic"], o["_kafka_partition"], o["_kafka_offset"]))
    return {k: (len(a), b, len(c), b - len(c)) for k, (a, b, c) in out.items()}


# -- incremental fact, replay and rebuild -------------------------------------------

FACT = ("event_id", "event_time", "ingested_at", "source", "url", "feed")


def fact_chain(root, as_of, lookback=dt.timedelta(hours=48)):
    valid, _ = topic_records(root, as_of)
    recs = sorted(valid.values(), key=lambda r: (r["msg_time"], r["_kafka_partition"],
                                                 r["_kafka_offset"]))
    days = sorted({r["msg_time"].astimezone(UTC).date()
                   for r in rows(root, "topic_messages")})
    fact = None
    for day in days:
        end = dt.datetime.combine(day, dt.time(), tzinfo=UTC) + dt.timedelta(days=1)
        raw = fold([r for r in recs if r["msg_time"] < end],
                   lambda r: (r["msg_time"], r["_kafka_partition"], r["_kafka_offset"]))
        day_rows = {k: tuple(v[c] for c in FACT) for k, v in raw.items()}
        if fact is None:
            fact = day_rows
            continue
        m = max((v[2] for v in fact.values()), default=dt.datetime(1970, 1, 1, tzinfo=UTC))
        bound = m - lookback
        for k, v in day_rows.items():
            if v[2] is not None and v[2] >= bound:
                fact[k] = v
    return fact or {}


def lookback_increment(root, as_of, cutoff, lookback=dt.timedelta(hours=48)):
    raw = raw_events(root, as_of)
    target = [v for v in raw.values() if v["ingested_at"] < cutoff]
    m = max((v["ingested_at"] for v in target), default=dt.datetime(1970, 1, 1, tzinfo=UTC))
    return {k for k, v in raw.items() if v["ingested_at"] >= m - lookback}


def archive_records(root, as_of):
    out = []
    for r in rows(root, "event_archive_lines"):
        fields, _ = decode(r["line"], as_of)
        if fields is None:
            continue
        body = fields["body"]
        fields.update(_kafka_topic=body.get("_kafka_topic"),
                      _kafka_partition=body.get("_kafka_partition"),
                      _kafka_offset=body.get("_kafka_offset"),
                      _consumer_ingested_at=iso(body["_consumer_ingested_at"]),
                      object_key=r["object_key"], line_no=r["line_no"])
        out.append(fields)
    return out


def archive_replay(root, as_of):
    recs = archive_records(root, as_of)
    return fold(recs, lambda r: (r["_consumer_ingested_at"], r["_kafka_partition"],
                                 r["_kafka_offset"], r["object_key"], r["line_no"]))


def history_rebuild(root, as_of):
    first = {}
    for r in sorted(archive_records(root, as_of),
                    key=lambda r: (r["_consumer_ingested_at"], r["object_key"], r["line_no"])):
        key = (r["_kafka_topic"], r["_kafka_partition"], r["_kafka_offset"])
        if key not in first:
            first[key] = dict(r, arrival=r["_consumer_ingested_at"])
    valid, _ = topic_records(root, as_of)
    for key, r in valid.items():
        if key not in first:
            first[key] = dict(r, arrival=r["msg_time"], _consumer_ingested_at=None)
    return fold(first.values(), lambda r: (r["arrival"], r["_kafka_partition"],
                                           r["_kafka_offset"]))
