"""Plain-Python statements of the payload rules, used as brute-force checks.

They process one response at a time with the standard ``json`` module and
Python's ``round``; the Spark jobs must agree with them row for row.
"""

import datetime as dt
import json
import re

ISO = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"
)
MEASURE_KEYS = [
    ("temperature", "temperature"),
    ("dewpoint", "dewpoint"),
    ("windSpeed", "wind_speed"),
    ("barometricPressure", "barometric_pressure"),
    ("relativeHumidity", "relative_humidity"),
    ("precipitationLastHour", "precipitation_last_hour"),
]


def parse_object(body):
    if body is None or not body.lstrip().startswith("{"):
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse_instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def features(payload_rows):
    """(fetch_id, pos, feature) for every feature of every usable response."""
    out = []
    for r in payload_rows:
        if r["http_status"] != 200:
            continue
        doc = parse_object(r["body"])
        if doc is None:
            continue
        feats = doc.get("features")
        if not isinstance(feats, list):
            continue
        for pos, f in enumerate(feats):
            out.append((r["fetch_id"], pos, f))
    return out


def flatten(feature):
    """The flat row and reject reason of one feature."""
    props = feature.get("properties") if isinstance(feature, dict) else None
    if not isinstance(props, dict):
        props = {}
    url = props.get("station")
    if url is not None and not isinstance(url, str):
        url = json.dumps(url)
    station_id = url.split("/")[-1] if url else None
    ts_text = props.get("timestamp") if isinstance(props.get("timestamp"), str) else None
    ts = parse_instant(ts_text)
    row = {"station_url": url, "station_id": station_id, "timestamp_text": ts_text,
           "observation_timestamp": ts}
    bad = False
    for key, column in MEASURE_KEYS:
        value = None
        if key in props:
            obj = props[key]
            if obj is None:
                bad = True
            elif isinstance(obj, dict) and "value" in obj:
                v = obj["value"]
                if is_number(v):
                    value = round(float(v), 2)
                elif v is not None:
                    bad = True
        row[column] = value
    if station_id is None:
        reason = "missing_station"
    elif ts is None:
        reason = "bad_timestamp"
    elif bad:
        reason = "bad_value"
    else:
        reason = None
    row["reject_reason"] = reason
    return row


def station_row(r):
    """The dimension row of one usable metadata response, or None."""
    if r["http_status"] != 200:
        return None
    doc = parse_object(r["body"])
    if doc is None:
        return None
    props = doc.get("properties")
    props = props if isinstance(props, dict) else {}

    def text(v):
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v)

    ident = text(props.get("stationIdentifier"))
    geometry_null = "geometry" in doc and doc["geometry"] is None
    geometry = doc.get("geometry") if isinstance(doc.get("geometry"), dict) else {}
    coords = geometry.get("coordinates")
    n = len(coords) if isinstance(coords, list) else None
    readable = n is None or n >= 2
    lon = coords[0] if readable and n and is_number(coords[0]) else None
    lat = coords[1] if readable and n and n > 1 and is_number(coords[1]) else None
    return {
        "fetch_id": r["fetch_id"],
        "identifier": ident,
        "station_id": ident if ident else r["requested_id"],
        "station_name": text(props.get("name")),
        "station_timezone": text(props.get("timeZone")),
        "n_coordinates": n,
        "longitude": float(lon) if lon is not None else None,
        "latitude": float(lat) if lat is not None else None,
        "valid": (not geometry_null) and readable,
    }


MEASURES = [c for _, c in MEASURE_KEYS]
BACKFILL = dt.timedelta(days=7)
SECOND = dt.timedelta(seconds=1)


def _naive(t):
    if t is None:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def brute_force_load(stored, stations, obs_payloads, station_payloads, sequential=False,
                     order=None, ignore_windows=False):
    """Apply landed fetches the plain way; returns (table dict, outcomes dict).

    ``stored`` maps (station_id, ts) to the six measurements; ``stations`` maps
    station_id to its row. A single batch plans every fetch against the marks
    before the load and upserts every valid metadata response first; a
    sequential load applies fetches one at a time in ``order`` (default
    ``fetched_at``, ``fetch_id``); each one that admits a report upserts its
    paired valid metadata, and moves the marks for the next if it is loaded.
    """
    table = dict(stored)
    dims = dict(stations)
    metas = [dict(r, fetched_at=_naive(r["fetched_at"])) for r in station_payloads]
    fetches = [dict(r, fetched_at=_naive(r["fetched_at"])) for r in obs_payloads]
    meta_rows = {r["fetch_id"]: station_row(r) for r in metas}

    def pair(f):
        cands = [m for m in metas if m["request_id"] == f["request_id"]
                 and m["requested_id"] == f["requested_id"] and m["fetched_at"] > f["fetched_at"]]
        if not cands:
            return None
        m = min(cands, key=lambda m: (m["fetched_at"], m["fetch_id"]))
        row = meta_rows[m["fetch_id"]]
        return row if row is not None and row["valid"] else None

    def marks_of(t):
        out = {}
        for (sid, ts) in t:
            if sid not in out or ts > out[sid]:
                out[sid] = ts
        return out

    def upsert_station(row):
        dims[row["station_id"]] = {k: row[k] for k in
                                   ("station_name", "station_timezone", "latitude", "longitude")}

    if not sequential:
        marks = marks_of(table)
        valid = sorted((m for m in metas if meta_rows[m["fetch_id"]] is not None
                        and meta_rows[m["fetch_id"]]["valid"]),
                       key=lambda m: (m["fetched_at"], m["fetch_id"]))
        for m in valid:
            upsert_station(meta_rows[m["fetch_id"]])

    ordered = order(fetches) if order else sorted(fetches, key=lambda f: (f["fetched_at"], f["fetch_id"]))
    outcomes, pending = {}, []
    for seq, f in enumerate(ordered):
        if sequential:
            marks = marks_of(table)
        paired = pair(f)
        mark = marks.get(f["requested_id"])
        start = mark + SECOND if mark is not None else f["fetched_at"] - BACKFILL
        end = f["fetched_at"]
        doc = parse_object(f["body"]) if f["http_status"] == 200 else None
        if doc is None:
            outcomes[f["fetch_id"]] = ("error", 0, start)
            continue
        feats = doc.get("features") if isinstance(doc.get("features"), list) else []
        admitted = []
        for pos, feat in enumerate(feats):
            row = flatten(feat)
            ts = row["observation_timestamp"]
            if ignore_windows or ts is None or start <= ts <= end:
                admitted.append((pos, row))
        if not admitted:
            outcomes[f["fetch_id"]] = ("no_new_data", 0, start)
            continue
        if paired is None:
            outcomes[f["fetch_id"]] = ("error", 0, start)
            continue
        if sequential:
            upsert_station(paired)
        bad = any(r["reject_reason"] is not None or not r["station_id"] or r["station_id"] not in dims
                  for _, r in admitted)
        if bad:
            outcomes[f["fetch_id"]] = ("error", 0, start)
            continue
        outcomes[f["fetch_id"]] = ("loaded", len(admitted), start)
        for pos, r in admitted:
            key = (r["station_id"], r["observation_timestamp"])
            if sequential:
                table[key] = tuple(r[m] for m in MEASURES)
            else:
                pending.append(((seq, pos), key, tuple(r[m] for m in MEASURES)))
    for _, key, values in sorted(pending, key=lambda p: p[0]):
        table[key] = values
    return table, outcomes, dims
