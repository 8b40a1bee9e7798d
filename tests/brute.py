"""Plain-Python statements of what the topic and response jobs return.

They read the stored tables with pyarrow and use Python's json module, so they
share no code with the Spark jobs they check.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow.parquet as pq

UTC = dt.timezone.utc


class Raw(str):
    """A JSON number or literal kept as written."""


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def text_of(value):
    return None if value is None else value.decode("utf-8", "replace")


def parse_object(text):
    """The payload as a dict of key -> value (numbers as Raw), or None if it is not
    exactly one JSON object."""
    if text is None or text == "":
        return None
    try:
        obj = json.loads(text, parse_int=Raw, parse_float=Raw, parse_constant=Raw)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def parse_payload(value):
    """Payload bytes as a dict, or None if they are not UTF-8 text of one JSON object."""
    try:
        return None if value is None else parse_object(value.decode("utf-8"))
    except UnicodeDecodeError:
        return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (Raw, str)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def as_number(v):
    if isinstance(v, Raw):
        return float(v)
    return None


def as_string_field(v):
    """A symbol as text: strings as they are, numbers as written, other types None."""
    return str(v) if isinstance(v, (Raw, str)) else None


_DT = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
_D = re.compile(r"\d{4}-\d{2}-\d{2}")
_ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2}|Z)")


def poll_time(text, tz="UTC"):
    if text is None:
        return None
    zone = ZoneInfo(tz)
    try:
        if _DT.fullmatch(text):
            naive = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        elif _D.fullmatch(text):
            naive = dt.datetime.strptime(text, "%Y-%m-%d")
        elif _ISO.fullmatch(text):
            return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)
        else:
            return None
    except ValueError:
        return None
    # fold=0: earlier instant of a repeated wall time; for a skipped wall time the
    # offset before the jump, as java.time does.
    local = naive.replace(tzinfo=zone, fold=0)
    if local.astimezone(UTC).astimezone(zone).replace(tzinfo=None) != naive:
        before = (naive - dt.timedelta(hours=3)).replace(tzinfo=zone)
        return (naive - before.utcoffset()).replace(tzinfo=UTC)
    return local.astimezone(UTC)


def decoded(rec):
    obj = parse_payload(rec["value"])
    if obj is None:
        return obj, dict(symbol=None, price=None, high=None, low=None, open=None, timestamp=None)
    return obj, dict(symbol=as_string_field(obj.get("symbol")),
                     price=as_number(obj.get("price")), high=as_number(obj.get("high")),
                     low=as_number(obj.get("low")), open=as_number(obj.get("open")),
                     timestamp=obj.get("timestamp") if type(obj.get("timestamp")) is str else None)


def usable(price):
    return price is not None and math.isfinite(price) and price > 0


def valid_quotes(data_dir, numeric_symbols=False):
    out = []
    for rec in table(data_dir, "topic_messages"):
        obj, q = decoded(rec)
        if obj is None or "error" in obj:
            continue
        ts = poll_time(q["timestamp"])
        if (type(obj.get("symbol")) is str or numeric_symbols and q["symbol"] is not None) and ts is not None and usable(q["price"]):
            out.append((rec, q, ts))
    return out


def naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None).isoformat() if ts is not None else None


def decode_quotes_double(data_dir):
    rows = []
    for rec in table(data_dir, "topic_messages"):
        _, q = decoded(rec)
        rows.append((rec["topic"], rec["partition"], rec["offset"], naive(rec["broker_ts"]),
                     q["symbol"], q["price"], q["high"], q["low"], q["open"], q["timestamp"]))
    return rows


def quote_and_error_split(data_dir):
    quotes, errors = [], []
    for rec in table(data_dir, "topic_messages"):
        obj, q = decoded(rec)
        if obj is not None and "error" in obj:
            errors.append((rec["topic"], rec["partition"], rec["offset"], naive(rec["broker_ts"]),
                           as_text(obj.get("symbol")), as_text(obj.get("error"))))
        else:
            quotes.append((rec["topic"], rec["partition"], rec["offset"], q["symbol"], q["price"], q["high"],
                           q["low"], q["open"], q["timestamp"]))
    return quotes, errors


def decode_dynamic(data_dir):
    rows = []
    for rec in table(data_dir, "topic_messages"):
        obj = parse_payload(rec["value"])
        if obj is not None:
            rows.append((rec["topic"], rec["partition"], rec["offset"],
                         tuple(sorted((k, as_text(v)) for k, v in obj.items()))))
    return rows


def malformed(data_dir):
    rows = []
    for rec in table(data_dir, "topic_messages"):
        v = rec["value"]
        if v is not None and len(v) and parse_payload(v) is not None:
            continue
        reason = "null" if v is None else "empty" if len(v) == 0 else "not_object"
        rows.append((rec["topic"], rec["partition"], rec["offset"], naive(rec["broker_ts"]), reason, text_of(v)))
    return rows


def ingest_stage_counts(data_dir):
    recs = table(data_dir, "topic_messages")
    objs = [parse_payload(r["value"]) for r in recs]
    mal = sum(o is None for o in objs)
    err = sum(o is not None and "error" in o for o in objs)
    v = valid_quotes(data_dir)
    return [(len(recs), mal, err, len(recs) - mal - err, len(v), len({(q["symbol"], ts) for _, q, ts in v}))]


def hourly_bars(data_dir):
    best = {}
    for rec, q, ts in valid_quotes(data_dir):
        k = (q["symbol"], ts)
        pos = (rec["topic"], rec["partition"], rec["offset"])
        if k not in best or pos < best[k][0]:
            best[k] = (pos, q["price"])
    groups = defaultdict(list)
    for (sym, ts), (_, price) in best.items():
        groups[(sym, ts.replace(minute=0, second=0, microsecond=0))].append((ts, price))
    rows = []
    for (sym, hour), pts in groups.items():
        pts.sort()
        prices = [p for _, p in pts]
        rows.append((sym, naive(hour), pts[0][1], max(prices), min(prices), pts[-1][1], len(pts)))
    return rows


def symbol_activity_rank(data_dir):
    c = Counter(q["symbol"] for _, q, _ in valid_quotes(data_dir, numeric_symbols=True))
    total = sum(c.values())
    levels = sorted(set(c.values()), reverse=True)
    return [(s, n, n / total, levels.index(n) + 1) for s, n in c.items()]


_TOKEN = re.compile(r"""token=([^&\s"'()]+)""")


def leaks(text):
    return 0 if text is None else sum(1 for m in _TOKEN.finditer(text) if m.group(1) != "***")


def token_leak_audit(data_dir):
    rows = []
    for r in table(data_dir, "api_responses"):
        n = leaks(r["exception"]) + leaks(r["body"])
        if n:
            rows.append(("api_responses", str(r["response_id"]), n))
    for r in table(data_dir, "topic_messages"):
        n = leaks(text_of(r["value"]))
        if n:
            rows.append(("topic_messages", f"{r['topic']}/{r['partition']}/{r['offset']}", n))
    return rows


def offset_gaps(data_dir):
    parts = defaultdict(set)
    for r in table(data_dir, "topic_messages"):
        parts[(r["topic"], r["partition"])].add(r["offset"])
    rows = []
    for (t, p), offs in parts.items():
        o = sorted(offs)
        rows += [(t, p, a, b, b - a - 1) for a, b in zip(o, o[1:]) if b - a > 1]
    return rows


def late_messages(data_dir):
    parts = defaultdict(list)
    for r in table(data_dir, "topic_messages"):
        _, q = decoded(r)
        ts = poll_time(q["timestamp"])
        if ts is not None:
            parts[(r["topic"], r["partition"])].append((r["offset"], ts))
    rows = []
    for (t, p), recs in parts.items():
        high = None
        for off, ts in sorted(recs):
            if high is not None and ts < high - dt.timedelta(seconds=60):
                rows.append((t, p, off, naive(ts), naive(high), math.floor((high - ts).total_seconds())))
            high = ts if high is None else max(high, ts)
    return rows


def duplicate_payloads(data_dir):
    groups = defaultdict(list)
    for r in table(data_dir, "topic_messages"):
        if r["value"]:
            groups[r["value"]].append(r)
    return [(text_of(v), len(rs), naive(min(r["broker_ts"] for r in rs)), naive(max(r["broker_ts"] for r in rs)),
             len({(r["topic"], r["partition"]) for r in rs})) for v, rs in groups.items() if len(rs) > 1]


def is_quote_response(r):
    if r["exception"] is not None or r["status"] != 200:
        return False
    obj = parse_object(r["body"])
    return obj is not None and all(k in obj for k in "chlo")


def publish_messages(data_dir):
    rows = []
    for r in table(data_dir, "api_responses"):
        if is_quote_response(r):
            obj = parse_object(r["body"])
            rows.append((r["response_id"], r["symbol"], as_number(obj["c"]), as_number(obj["h"]),
                         as_number(obj["l"]), as_number(obj["o"]),
                         r["fetched_at"].astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S"), None, False))
        else:
            err = (re.sub(r"""token=[^&\s"'()]*""", "token=***", r["exception"])
                   if r["exception"] is not None else "Invalid API response")
            rows.append((r["response_id"], r["symbol"], None, None, None, None, None, err, True))
    return rows


def stamp_quote_times(data_dir, zones=("UTC", "Europe/Berlin")):
    return [(r["response_id"], z, r["fetched_at"].astimezone(ZoneInfo(z)).strftime("%Y-%m-%d %H:%M:%S"))
            for r in table(data_dir, "api_responses") for z in zones]


def poll_targets(data_dir):
    groups = defaultdict(list)
    for t in table(data_dir, "tickers"):
        if t["active"] is True:
            s = t["symbol"].strip(" ").upper()
            if s:
                groups[s].append(t["ticker_id"])
    return [(s, min(ids), len(ids)) for s, ids in groups.items()]


def landed_clean(data_dir):
    """Clean landed quotes as (symbol, ts, price) with the kept row per key."""
    best = {}
    for r in table(data_dir, "landed_quotes"):
        ts = poll_time(r["timestamp"])
        p = r["price"]
        if r["symbol"] is None or ts is None or p is None or not math.isfinite(p) or p <= 0:
            continue
        order = (r["partition"], r["offset"]) + tuple(
            (0, 0.0) if r[c] is None else (1, r[c]) for c in ("price", "high", "low", "open"))
        k = (r["symbol"], ts)
        if k not in best or order < best[k][0]:
            best[k] = (order, r)
    return [(k[0], k[1], float(v[1]["price"])) for k, v in best.items()]


def ema(data_dir, alpha=0.1):
    seqs = defaultdict(list)
    for sym, ts, price in landed_clean(data_dir):
        seqs[sym].append((ts, price))
    rows = []
    for sym, pts in seqs.items():
        level = None
        for ts, p in sorted(pts):
            level = p if level is None else alpha * p + (1 - alpha) * level
            rows.append((sym, naive(ts), p, level))
    return rows


def topic_symbols(data_dir):
    for r in table(data_dir, "topic_messages"):
        obj = parse_payload(r["value"])
        yield r, (None if obj is None else as_text(obj.get("symbol")))


def partition_skew(data_dir):
    parts = defaultdict(lambda: {"records": 0, "bytes": 0, "symbols": Counter()})
    for r, sym in topic_symbols(data_dir):
        p = parts[(r["topic"], r["partition"])]
        p["records"] += 1
        p["bytes"] += len(r["value"] or b"")
        if sym is not None:
            p["symbols"][sym] += 1
    rows = []
    for (t, part), p in parts.items():
        c = p["symbols"]
        top = min(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8"))) if c else None
        rows.append((t, part, p["records"], p["bytes"], len(c), top[0] if top else None,
                     top[1] / sum(c.values()) if top else None))
    return rows


def norm(s):
    return s.strip(" ").upper()


def unknown_symbols(data_dir):
    known = {norm(t["symbol"]) for t in table(data_dir, "tickers")}
    c = Counter(sym for _, sym in topic_symbols(data_dir) if sym is not None and norm(sym) not in known)
    return list(c.items())


def inactive_quotes(data_dir):
    entries = defaultdict(bool)
    for t in table(data_dir, "tickers"):
        entries[norm(t["symbol"])] |= t["active"] is True
    per = defaultdict(list)
    for _, q, ts in valid_quotes(data_dir):
        per[norm(q["symbol"])].append(ts)
    return [(s, len(v), naive(max(v))) for s, v in per.items() if s in entries and not entries[s]]


def staleness(data_dir):
    watch = {norm(t["symbol"]) for t in table(data_dir, "tickers") if t["active"] is True}
    last = {}
    for _, q, ts in valid_quotes(data_dir):
        s = norm(q["symbol"])
        last[s] = max(last.get(s, ts), ts)
    as_of = max(r["broker_ts"] for r in table(data_dir, "topic_messages"))
    return [(s, naive(last.get(s)), naive(as_of),
             None if s not in last else math.floor((as_of - last[s]).total_seconds())) for s in watch]


def broker_lag(data_dir):
    groups = defaultdict(list)
    for r in table(data_dir, "topic_messages"):
        _, q = decoded(r)
        ts = poll_time(q["timestamp"])
        if ts is not None:
            lag = (r["broker_ts"] - ts) / dt.timedelta(microseconds=1) / 1e6
            groups[(r["topic"], r["broker_ts"].astimezone(UTC).date().isoformat())].append(lag)
    return [(t, d, len(v), sum(v) / len(v), max(v), min(v), sum(x > 60 for x in v)) for (t, d), v in groups.items()]


def consumer_lag(data_dir):
    latest = defaultdict(int)
    for r in table(data_dir, "topic_messages"):
        latest[(r["topic"], r["partition"])] = max(latest[(r["topic"], r["partition"])], r["offset"] + 1)
    committed = {}
    for o in table(data_dir, "stream_offsets"):
        k = (o["topic"], o["partition"])
        order = (o["batch_id"], o["stream_id"])
        if k not in committed or order > committed[k][0]:
            committed[k] = (order, o["end_offset"])
    return [(t, p, lo, committed.get((t, p), (None, None))[1],
             None if (t, p) not in committed else lo - committed[(t, p)][1]) for (t, p), lo in latest.items()]


def progress_rows(data_dir):
    return {(o["stream_id"], o["batch_id"], o["topic"], o["partition"]): o for o in table(data_dir, "stream_offsets")}


def rewinds(data_dir):
    seqs = defaultdict(list)
    for (s, b, t, p), o in progress_rows(data_dir).items():
        seqs[(s, t, p)].append((b, o["end_offset"]))
    rows = []
    for (s, t, p), v in seqs.items():
        v.sort()
        rows += [(s, b2, t, p, e1, e2, e1 - e2) for (b1, e1), (b2, e2) in zip(v, v[1:]) if e2 < e1]
    return rows


def throughput(data_dir):
    rows = progress_rows(data_dir)
    batches = defaultdict(dict)
    ts = {}
    for (s, b, t, p), o in rows.items():
        batches[(s, b)][(t, p)] = o["end_offset"]
        ts[(s, b)] = o["batch_ts"]
    out = []
    per_stream = defaultdict(list)
    for s, b in batches:
        per_stream[s].append(b)
    for s, bs in per_stream.items():
        bs.sort()
        for prev, b in zip(bs, bs[1:]):
            cur, before = batches[(s, b)], batches[(s, prev)]
            adv = sum(max(e - before.get(tp, 0), 0) for tp, e in cur.items())
            gap = (ts[(s, b)] - ts[(s, prev)]) / dt.timedelta(microseconds=1) / 1e6
            out.append((s, b, naive(ts[(s, b)]), adv, len(cur), gap))
    return out


def status_summary(data_dir):
    g = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in table(data_dir, "api_responses"):
        v = g[(r["symbol"], r["fetched_at"].astimezone(UTC).date().isoformat())]
        q = is_quote_response(r)
        v[0] += 1
        v[1] += q
        v[2] += r["status"] == 200 and not q
        v[3] += r["status"] is not None and r["status"] != 200
        v[4] += r["exception"] is not None
    return [(s, d, *v, (v[0] - v[1]) / v[0]) for (s, d), v in g.items()]


def coverage(data_dir):
    active = {t["ticker_id"] for t in table(data_dir, "tickers") if t["active"] is True}
    days, covered = set(), defaultdict(set)
    for r in table(data_dir, "api_responses"):
        d = r["fetched_at"].astimezone(UTC).date().isoformat()
        days.add(d)
        if is_quote_response(r) and r["ticker_id"] in active:
            covered[d].add(r["ticker_id"])
    n = len(active)
    return [(d, n, len(covered[d]), n - len(covered[d]), len(covered[d]) / n) for d in days]


def exchange_summary(data_dir):
    venue = {t["ticker_id"]: t["exchange"] for t in table(data_dir, "tickers")}
    g = defaultdict(lambda: [0, 0, set()])
    for r in table(data_dir, "api_responses"):
        v = g[(venue.get(r["ticker_id"]), r["fetched_at"].astimezone(UTC).date().isoformat())]
        v[0] += 1
        v[1] += is_quote_response(r)
        v[2].add(r["ticker_id"])
    return [(e, d, v[0], v[1], v[0] - v[1], len(v[2])) for (e, d), v in g.items()]


def parsed_landed_times(data_dir, zones=("UTC", "America/New_York")):
    return [(r["partition"], r["offset"], z, r["timestamp"], naive(poll_time(r["timestamp"], z)))
            for r in table(data_dir, "landed_quotes") for z in zones]


def ingest_history(data_dir):
    best = {}
    for r in table(data_dir, "api_responses"):
        if not is_quote_response(r):
            continue
        obj = parse_object(r["body"])
        price = as_number(obj["c"])
        if r["symbol"] is None or not usable(price):
            continue
        ts = r["fetched_at"].astimezone(UTC).replace(microsecond=0)
        k = (r["symbol"], ts)
        row = (r["symbol"], price, as_number(obj["h"]), as_number(obj["l"]), as_number(obj["o"]), naive(ts))
        if k not in best or r["response_id"] < best[k][0]:
            best[k] = (r["response_id"], row)
    history = [(h["symbol"], h["price"], h["high"], h["low"], h["open"], naive(h["timestamp"]))
               for h in table(data_dir, "quote_history")]

    def key(row):
        return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in row)

    have = {key(h) for h in history}
    return history + [row for _, row in best.values() if key(row) not in have]


def landing_reconcile(data_dir, topic="quotes.raw"):
    on_topic = defaultdict(set)
    for r in table(data_dir, "topic_messages"):
        if r["topic"] == topic:
            on_topic[r["partition"]].add(r["offset"])
    landed = defaultdict(Counter)
    for r in table(data_dir, "landed_quotes"):
        landed[r["partition"]][r["offset"]] += 1
    rows = []
    for p in set(on_topic) | set(landed):
        t, lc = on_topic[p], landed[p]
        high = max(lc) if lc else None
        rows.append((topic, p, len(t), sum(lc.values()), sum(1 for n in lc.values() if n > 1),
                     sum(1 for o in lc if o not in t),
                     sum(1 for o in t if o not in lc and high is not None and o <= high)))
    return rows


def salvaged_quotes(data_dir):
    """Quotes in payloads that are not usable as they are, read without regard to case and type."""
    def first_of(pairs, name):
        same = [v for k, v in pairs if k == name][-1:] or [v for k, v in pairs if k.lower() == name]
        return same[0] if same else None

    def number(v):
        return float(v) if isinstance(v, Raw) or isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) else None

    usable_now = {(r["topic"], r["partition"], r["offset"]) for r, _, _ in valid_quotes(data_dir, numeric_symbols=True)}
    rows = []
    for r in table(data_dir, "topic_messages"):
        position = (r["topic"], r["partition"], r["offset"])
        try:
            found = json.loads((r["value"] or b"").decode(), object_pairs_hook=tuple, parse_int=Raw, parse_float=Raw,
                               parse_constant=Raw)
        except ValueError:
            continue
        for item, pairs in enumerate(found if isinstance(found, list) else [found], 1):
            if position in usable_now or not isinstance(pairs, tuple) or any(k.lower() == "error" for k, _ in pairs):
                continue
            symbol, time = as_string_field(first_of(pairs, "symbol")), first_of(pairs, "timestamp")
            ts = poll_time(time) if type(time) is str else None
            prices = [number(first_of(pairs, p)) for p in ("price", "high", "low", "open")]
            if symbol is not None and ts is not None and usable(prices[0]):
                rows.append((*position, item, symbol, naive(ts), *prices))
    return rows


def repaired_landing(data_dir):
    """Landed rows and the raw topic's records as they would land, each different row once."""
    def narrow(price):
        return None if price is None else "nan" if math.isnan(price) else float(np.float32(price)) + 0.0

    rows = [[r[c] for c in ("symbol", "price", "high", "low", "open", "timestamp", "partition", "offset")]
            for r in table(data_dir, "landed_quotes")]
    for r in table(data_dir, "topic_messages"):
        if r["topic"] == "quotes.raw":
            rows.append([*decoded(r)[1].values(), r["partition"], r["offset"]])
    return list({(row[0], *map(narrow, row[1:5]), *row[5:]) for row in rows})
