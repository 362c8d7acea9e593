"""Plain-Python models of the bronze rules, used as independent checks."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

FIELDS = ["event_id", "ip_address", "user_id", "action", "timestamp", "page_url", "session_id"]
EVOLVED = ["referrer", "device", "app_version"]
_ISO = re.compile(r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\Z")
MIN = -(2**63)


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def parse(value, fields=FIELDS):
    """Seven (or more) fields, or None when the payload is malformed."""
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in fields:
        x = obj.get(f)
        out[f] = None if x is None else (x if isinstance(x, str) else json.dumps(x, separators=(",", ":")))
    return out


def version_ms(ts):
    if ts is None or not _ISO.match(ts):
        return None
    try:
        d = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    except ValueError:
        return None
    return int(d.timestamp()) * 1000


def utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def records(tables_dir: str, fields=FIELDS) -> list[dict]:
    """Every topic record parsed, versioned and given its bronze reason."""
    out = []
    for r in load(tables_dir, "topic_records"):
        p = parse(r["value"], fields)
        row = dict.fromkeys(fields) if p is None else dict(p)
        row["malformed"] = p is None
        row["timestamp_ms"] = version_ms(row["timestamp"])
        row["kafka_ingestion_timestamp"] = utc(r["timestamp"])
        row["kafka_offset"] = r["offset"]
        row["kafka_partition"] = r["partition"]
        row["value"] = r["value"]
        if row["malformed"]:
            row["reject_reason"] = "malformed_json"
        elif row["event_id"] is None:
            row["reject_reason"] = "missing_event_id"
        elif row["timestamp_ms"] is None:
            row["reject_reason"] = "bad_timestamp"
        else:
            row["reject_reason"] = None
        out.append(row)
    return out


def stored(tables_dir: str) -> list[dict]:
    rows = load(tables_dir, "bronze_events")
    for r in rows:
        r["kafka_ingestion_timestamp"] = utc(r["kafka_ingestion_timestamp"])
    return rows


BRONZE = FIELDS + ["kafka_ingestion_timestamp", "kafka_offset", "timestamp_ms", "kafka_partition"]


def event_time_key(r):
    return (MIN if r["timestamp_ms"] is None else r["timestamp_ms"], r["kafka_partition"], r["kafka_offset"])


def upsert(tables_dir: str, policy: str = "event_time") -> dict[str, dict]:
    """event_id -> winning bronze row (with an '_origin' of 'stored' or 'record')."""
    best: dict[str, tuple] = {}
    for r in stored(tables_dir):
        row = {c: r[c] for c in BRONZE}
        row["_origin"] = "stored"
        k = event_time_key(row) if policy == "event_time" else (0, r["kafka_ingestion_timestamp"], r["kafka_partition"], r["kafka_offset"])
        best[r["event_id"]] = (k, row)
    for r in records(tables_dir):
        if r["reject_reason"] is not None:
            continue
        row = {c: r[c] for c in BRONZE}
        row["_origin"] = "record"
        k = event_time_key(row) if policy == "event_time" else (1, r["kafka_ingestion_timestamp"], r["kafka_partition"], r["kafka_offset"])
        cur = best.get(r["event_id"])
        if cur is None or k > cur[0]:
            best[r["event_id"]] = (k, row)
    return {e: row for e, (_, row) in best.items()}
