"""Plain-Python statements of the page rules, used to check the Spark jobs.

Everything here works on small tables held in memory and follows the rules
literally with Python string operations.
"""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

import duckdb

EVENT = re.compile(r"/olympics/([^/]+)/([0-9]+)/([^/]+)/([^/]+)\.html")
WS = " \t\n\r\x0b\x0c"


def table(tables_dir: str, name: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{Path(tables_dir) / (name + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def latest(pages: list[dict], kinds=None) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for p in pages:
        if p["status"] != 200 or p["html"] is None or (kinds and p["kind"] not in kinds):
            continue
        cur = best.get(p["page_key"])
        if cur is None or (p["fetched_at"], p["fetch_id"]) > (cur["fetched_at"], cur["fetch_id"]):
            best[p["page_key"]] = p
    return best


ATHLETE = re.compile(r'html">([^<]*)')
TEAM = re.compile(r"[^>]*>[^>]*>([^<]*)")


def winner(piece: str) -> tuple:
    """(name, nation): the first athlete link's text, or what follows a team's two tags."""
    found = ATHLETE.search(piece) or TEAM.match(piece)
    return (found and found[1], re.match('[^"]*', piece)[0])


def classify(tables_dir: str) -> list[dict]:
    codes = {r["code"]: r["name"] for r in table(tables_dir, "sport_codes")}
    out = []
    for key, page in latest(table(tables_dir, "site_pages"), {"discipline"}).items():
        pieces = page["html"].split('<tr valign="top"  class="">')
        for pos, piece in enumerate(pieces[1:], start=1):
            row = piece.split("</tr>")[0]
            if not row.lstrip(WS).startswith('<td align="right" ><a href="/olympics'):
                continue
            href = row.split('href="', 1)[1].split('"')[0]
            m = EVENT.fullmatch(href)
            cells = row.split('<td align="left"')[1:]
            rec = {"page_key": key, "row_pos": pos, "code": m.group(3) if m else None}
            if not m:
                rec["reason"] = "bad_key"
            elif m.group(3) not in codes:
                rec["reason"] = "unknown_sport"
            elif len(cells) < 3:
                rec["reason"] = "missing_cells"
            else:
                rec["reason"] = None
                rec["Year"] = int(m.group(2))
                rec["Sport"] = codes[m.group(3)]
                rec["Discipline"] = m.group(4)
                rec["slots"] = [[winner(w) for w in c.split(' title="')[1:]] for c in cells[:3]]
            out.append(rec)
    return out


def medals(tables_dir: str) -> list[tuple]:
    rows = []
    for r in classify(tables_dir):
        if r["reason"]:
            continue
        def join(ws, i):
            vals = [w[i] for w in ws if w[i] is not None]
            return "; ".join(vals) if ws else None
        rows.append((r["page_key"], r["row_pos"], r["Year"], r["Sport"], r["Discipline"],
                     *[join(s, 0) for s in r["slots"]], *[join(s, 1) for s in r["slots"]]))
    return rows


def rejects(tables_dir: str) -> list[tuple]:
    return [(r["page_key"], r["row_pos"], r["reason"]) for r in classify(tables_dir) if r["reason"]]


def sport_links(tables_dir: str) -> list[tuple]:
    out = []
    for key, page in latest(table(tables_dir, "site_pages"), {"seed"}).items():
        host = key.split("/")[0]
        pieces = [x for x in page["html"].split('<td align="left" ><a href="')[1:]
                  if not (x.startswith('/olympics/summer/">S') or x.startswith('/olympics/winter/">W'))]
        for pos, x in enumerate(pieces, start=1):
            href = x[:20]
            out.append((key, pos, href, "http://" + host + href, host + "/" + href.replace("/", "") + ".html"))
    return out


def discipline_links(tables_dir: str) -> list[tuple]:
    out = []
    for key, page in latest(table(tables_dir, "site_pages"), {"sport"}).items():
        host = key.split("/")[0]
        pieces = [x for x in page["html"].split('<td align="left" ><a href="')[1:] if x.startswith("/olympics/sports/")]
        for pos, x in enumerate(pieces, start=1):
            href = x.split(">")[0][:-1]
            out.append((key, pos, href, "http://" + host + href, host + "/" + href.replace("/", "")[:-1]))
    return out


def pending(tables_dir: str) -> list[tuple]:
    pages = table(tables_dir, "site_pages")
    stored = {p["page_key"] for p in pages if p["status"] == 200 and p["html"] is not None}
    found: dict[str, list] = defaultdict(list)
    for l in sport_links(tables_dir):
        found[l[4]].append((l[3], "sport"))
    for l in discipline_links(tables_dir):
        found[l[4]].append((l[3], "discipline"))
    out = []
    for key, ls in found.items():
        if key in stored:
            continue
        kinds = {k for _, k in ls}
        out.append((key, min(u for u, _ in ls), "sport" if "sport" in kinds else "discipline"))
    return out


def reachability(tables_dir: str) -> list[tuple]:
    stored = latest(table(tables_dir, "site_pages"))
    edges = defaultdict(set)
    for l in sport_links(tables_dir):
        edges[l[0]].add(l[4])
    for l in discipline_links(tables_dir):
        edges[l[0]].add(l[4])
    depth = {k: 0 for k, p in stored.items() if p["kind"] == "seed"}
    frontier = list(depth)
    d = 0
    while frontier:
        d += 1
        nxt = []
        for k in frontier:
            for t in edges.get(k, ()):
                if t in stored and t not in depth:
                    depth[t] = d
                    nxt.append(t)
        frontier = nxt
    return [(k, v, stored[k]["kind"]) for k, v in depth.items()]


def changes(tables_dir: str) -> list[tuple]:
    by_key = defaultdict(list)
    for p in table(tables_dir, "site_pages"):
        if p["status"] == 200 and p["html"] is not None:
            by_key[p["page_key"]].append(p)
    out = []
    for key, ps in by_key.items():
        ps.sort(key=lambda p: (p["fetched_at"], p["fetch_id"]))
        for prev, cur in zip(ps, ps[1:]):
            if cur["html"] != prev["html"]:
                out.append((key, cur["fetch_id"], cur["fetched_at"].replace(tzinfo=None), prev["fetch_id"]))
    return out
