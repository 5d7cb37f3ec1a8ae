"""A plain-Python, row-by-row model of request ingest, used as a test oracle.

It follows the written rules directly (sequential throttle, linear beacon
scan, bisect over IP ranges) with no Spark involved, so the distributed
jobs can be compared with it on whole tables.
"""

from __future__ import annotations

import bisect
import datetime as dt
import hashlib
import ipaddress
import re
from urllib.parse import unquote_to_bytes

import pyarrow.parquet as pq

UTC = dt.timezone.utc
F = re.IGNORECASE | re.ASCII

BOT = re.compile("|".join(re.escape(t) for t in (
    "bot", "crawl", "spider", "slurp", "sogou", "ia_archiver", "semrush", "ahrefs", "chatgpt", "archive.org",
    "wget", "curl", "python-requests", "go-http-client", "java/", "headlesschrome", "phantomjs", "lighthouse",
    "pagespeed", "pingdom", "statuspage")), F)


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def pdecode(text: str) -> str:
    if re.search(r"%(?![0-9A-Fa-f]{2})", text):
        return text
    try:
        return unquote_to_bytes(text.replace("+", " ")).decode("utf-8")
    except UnicodeDecodeError:
        return text


def parse_query(text: str) -> dict:
    out: dict = {}
    for pair in (text or "").split("&"):
        key, sep, value = pair.partition("=")
        key = pdecode(key)
        if key == "":
            continue
        out.pop(key, None)
        out[key] = pdecode(value)
    return out


def decode(rows: list[dict]) -> dict:
    """request_id -> decoded request (copies collapsed)."""
    out = {}
    for r in rows:
        uri = r["request_uri"] or ""
        query = parse_query(uri.split("?", 1)[1] if "?" in uri else "")
        kind = "hit" if "hit" in query else "beacon" if "beacon" in query else "event" if "event" in query else None
        if kind is None:
            continue
        params = parse_query(r["body"] or "") if kind == "beacon" else query
        out[r["request_id"]] = {**r, "kind": kind, "params": params}
    return out


def clean_site(raw: str) -> str:
    return re.sub(r"[^A-Za-z0-9.\-]", "", raw).lower()[:253]


def site_of(r: dict) -> str:
    p = r["params"]
    if r["kind"] == "beacon":
        return clean_site(p.get("site", ""))
    return clean_site(p["site"] if "site" in p else (r["host"] or ""))


def allowed(site: str, domains: set) -> bool:
    if not domains:
        return True
    return site != "" and any(site == d or site.endswith("." + d) for d in domains)


def normalized_ip(ip) -> str:
    ip = ip or ""
    if ip.startswith("::ffff:"):
        ip = ip[7:]
    if ":" in ip and "%" not in ip:
        try:
            n = int(ipaddress.IPv6Address(ip)) >> 64 << 64
            return str(ipaddress.IPv6Address(n))
        except ValueError:
            return ip
    return ip


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def verified(r) -> bool:
    return r["params"].get("_v", "") not in ("", "0")


def not_bot(r) -> bool:
    ua = r["user_agent"] or ""
    return ua != "" and not BOT.search(ua)


def not_opted_out(r) -> bool:
    return r["dnt"] != "1" and r["gpc"] != "1"


def throttle(reqs: list[dict]) -> set:
    keys: dict = {}
    for r in reqs:
        keys.setdefault((r["kind"], sha(normalized_ip(r["ip"]))), []).append(r)
    accepted = set()
    for group in keys.values():
        last = None
        for r in sorted(group, key=lambda x: (x["ts"], x["request_id"])):
            if last is None or (r["ts"] - last) >= dt.timedelta(seconds=1):
                last = r["ts"]
                accepted.add(r["request_id"])
    return accepted


def day_of(ts: dt.datetime) -> dt.date:
    return ts.astimezone(UTC).date()


def vhash(r, salts: dict):
    salt = salts.get(day_of(r["ts"]))
    if salt is None:
        return None
    return sha(f"{r['ip'] or ''}|{r['user_agent'] or ''}|{salt}")


def nz(v):
    return None if v in (None, "", "0") else v


def referrer_domain(url):
    if url is None:
        return None
    m = re.match(r"(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)", url)
    if not m:
        return None
    host = re.sub(r"^.*@", "", m.group(1), flags=re.S)
    host = re.match(r"(\[[^\]]*\]|[^:]*)", host).group(1)
    host = host.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    host = re.sub(r"^www\.", "", host)
    return host or None


def first(rules, ua, default):
    for name, pattern, *unless in rules:
        if re.search(pattern, ua, F) and not (unless and unless[0] and re.search(unless[0], ua, F)):
            return name
    return default


DEVICE = [("tablet", r"iPad|Android(?!.*Mobile)|Tablet|PlayBook|Silk|Kindle"),
          ("mobile", r"Mobile|iPhone|iPod|Windows Phone|Opera Mini|Opera Mobi|BlackBerry|IEMobile|wpdesktop")]
BROWSER = [("Edge", r"Edg(e|A|iOS)?/[0-9.]+", None), ("Opera", r"OPR/|Opera", None),
           ("Samsung Internet", r"SamsungBrowser", None), ("UC Browser", r"UCBrowser|UCWEB", None),
           ("Brave", r"Brave", None), ("Vivaldi", r"Vivaldi", None), ("Yandex", r"YaBrowser", None),
           ("Firefox", r"Firefox|FxiOS", None), ("Chrome", r"CriOS", None), ("Chrome", r"Chrome/[0-9.]+", "Chromium"),
           ("Chromium", r"Chromium", None), ("Safari", r"Safari/[0-9.]+", r"Chrome|Chromium"),
           ("Internet Explorer", r"MSIE|Trident", None)]
OS = [("iOS", r"iPhone|iPad|iPod"), ("Android", "Android"), ("Windows", "Windows"),
      ("macOS", r"Macintosh|Mac OS X"), ("Chrome OS", "CrOS"), ("Linux", "Linux"), ("FreeBSD", "FreeBSD")]
V = r"([0-9]+(?:\.[0-9]+)?)"
BVER = [rf"Edg(?:e|A|iOS)?/{V}", rf"OPR/{V}", rf"SamsungBrowser/{V}", rf"UCBrowser/{V}", rf"Brave/{V}",
        rf"Vivaldi/{V}", rf"YaBrowser/{V}", rf"(?:Firefox|FxiOS)/{V}", rf"CriOS/{V}", rf"Chrome/{V}",
        rf"Version/{V}.*Safari", rf"(?:MSIE |rv:){V}"]
OSVER = {"iOS": r"OS ([0-9]+[_.][0-9]+(?:[_.][0-9]+)?)", "Android": rf"Android {V}",
         "Windows": r"Windows NT ([0-9]+\.[0-9]+)", "macOS": r"Mac OS X ([0-9]+[_.][0-9]+(?:[_.][0-9]+)?)",
         "Chrome OS": rf"CrOS [^ ]+ {V}"}


def agent(ua):
    ua = ua or ""
    os_name = first(OS, ua, "Other")
    bver = next((m.group(1) for p in BVER if (m := re.search(p, ua, F))), None)
    m = re.search(OSVER[os_name], ua, F) if os_name in OSVER else None
    return {"device_type": first(DEVICE, ua, "desktop"), "browser": first(BROWSER, ua, "Other"), "os": os_name,
            "browser_ver": bver, "os_ver": m.group(1).replace("_", ".") if m else None}


class Geo:
    def __init__(self, ranges):
        ranges = sorted(ranges, key=lambda r: r["ip_from"])
        self.starts = [r["ip_from"] for r in ranges]
        self.codes = [r["country_code"] for r in ranges]

    def country(self, ip):
        ip = ip or ""
        if ip.startswith("::ffff:"):
            ip = ip[7:]
        m = re.fullmatch(r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})", ip)
        if not m or any(int(g) > 255 for g in m.groups()):
            return None
        a, b, c, d = (int(g) for g in m.groups())
        n = (a << 24) | (b << 16) | (c << 8) | d
        i = bisect.bisect_right(self.starts, n) - 1
        if i < 0:
            return None
        code = self.codes[i]
        return None if code == "-" else code.upper()


def beacon_seconds(raw: str) -> int:
    m = re.match(r"\s*([+-]?[0-9]+)", raw or "")
    return int(m.group(1)) if m else 0


def second(ts: dt.datetime) -> dt.datetime:
    return ts.replace(microsecond=0)


def ingest(tables_dir: str):
    """(hits by id, events by id) following the ingest rules row by row."""
    decoded = decode(load(tables_dir, "request_log"))
    salts = {r["day"]: r["salt"] for r in load(tables_dir, "salts")}
    domains = {d["domain"].lower() for d in load(tables_dir, "site_domains") if d["domain"]}
    geo = Geo(load(tables_dir, "geo_ranges"))
    reqs = list(decoded.values())
    gated = [r for r in reqs if r["kind"] in ("hit", "event") and verified(r) and not_bot(r) and not_opted_out(r)]
    accepted = throttle(gated)
    hits, events = {}, {}
    for r in gated:
        if r["request_id"] not in accepted:
            continue
        site = site_of(r)
        if not allowed(site, domains):
            continue
        h = vhash(r, salts)
        if h is None:
            continue
        p = r["params"]
        ua = agent(r["user_agent"])
        base = {"id": r["request_id"], "site": site, "visitor_hash": h, "country_code": geo.country(r["ip"]),
                "device_type": ua["device_type"], "browser": ua["browser"], "os": ua["os"],
                "created_at": second(r["ts"]), "day": day_of(r["ts"]), "_ts": r["ts"]}
        if r["kind"] == "hit":
            ref = p["ref"] if "ref" in p else r["referer"]
            ref = nz(ref[:2048]) if ref is not None else None
            row = {**base, "page_path": (p["page"] if "page" in p else r["request_uri"])[:2048],
                   "referrer_url": ref, "referrer_domain": referrer_domain(ref),
                   "browser_ver": ua["browser_ver"], "os_ver": ua["os_ver"],
                   "screen_res": nz((p.get("res") or "")[:20]), "language": nz((p.get("lang") or "")[:20]),
                   "time_on_page": None, "last_active_at": None}
            for k in ("utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content"):
                row[k] = nz((p.get(k) or "")[:256])
            hits[r["request_id"]] = row
        else:
            name = p.get("name", "")
            if not re.fullmatch(r"[A-Za-z0-9_]{1,64}", name):
                continue
            value, page = p.get("value"), p.get("page")
            events[r["request_id"]] = {**base, "name": name, "value": value[:256] if value else None,
                                       "page_path": page[:2048] if page else None, "props": p.get("p")}
    beacons = []
    for r in reqs:
        if r["kind"] != "beacon":
            continue
        p = r["params"]
        seconds = beacon_seconds(p.get("time", ""))
        site = clean_site(p.get("site", ""))
        if not (r["method"] == "POST" and verified(r) and 1 <= seconds <= 3600 and allowed(site, domains)):
            continue
        h = vhash(r, salts)
        if h is not None:
            beacons.append((r["ts"], r["request_id"], h, site, (p.get("page") or "")[:2048], seconds))
    by_key: dict = {}
    for h in hits.values():
        by_key.setdefault((h["visitor_hash"], h["site"], h["page_path"], h["day"]), []).append(h)
    for ts, rid, vh, site, page, seconds in sorted(beacons):
        candidates = [h for h in by_key.get((vh, site, page, day_of(ts)), [])
                      if (h["_ts"], h["id"]) < (ts, rid)]
        if candidates:
            owner = max(candidates, key=lambda h: (h["_ts"], h["id"]))
            owner["time_on_page"] = seconds
            owner["last_active_at"] = second(ts)
    return hits, events, accepted, decoded
