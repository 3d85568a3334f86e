"""Plain-Python readings of the two feeds, used as the brute-force check of the Spark parsers."""

from __future__ import annotations

import json
from html.parser import HTMLParser

FIELDS = ("as", "assists", "backstabs", "dapd", "dapm", "dt", "dmg", "deaths", "headshots",
          "headshots_hit", "heal", "medkits_hp", "hr", "kapd", "kpd", "kills", "lks", "medkits",
          "cpc", "sentries", "suicides", "drops", "ubers")
CELLS = ((0, "damage"), (1, "damage_per_minute"), (2, "kills"), (4, "assists"), (6, "deaths"),
         (8, "heals_received"), (9, "medic_kills"), (10, "point_captures"),
         (14, "ubercharges_used"), (15, "ubercharges_dropped"))


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def json_players(doc_id, map_, body):
    """Player rows of one JSON document, or None when it is not usable."""
    try:
        j = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(j, dict) or not isinstance(j.get("teams"), dict) \
            or not isinstance(j.get("players"), dict):
        return None
    rows = []
    for pid, p in j["players"].items():
        team = p.get("team")
        other = {"Red": "Blue", "Blue": "Red"}.get(team)
        def score(side):
            s = j["teams"].get(side) if side else None
            s = s.get("score") if isinstance(s, dict) else None
            n = number(s)
            return int(n) if n is not None else None
        ck = (j.get("classkills") or {}).get(pid)
        rows.append({
            "doc_id": doc_id, "map": map_, "player": pid, "team": team,
            "rounds_won": score(team), "rounds_lost": score(other),
            "class_stats": tuple((e.get("type"), int(number(e.get("kills")))
                                  if number(e.get("kills")) is not None else None)
                                 for e in (p.get("class_stats") or [])) if p.get(
                "class_stats") is not None else None,
            "classkills": tuple(sorted((k, int(v)) for k, v in ck.items())) if ck is not None
            else None,
            **{f: number(p.get(f)) for f in FIELDS}})
    return rows


class _Page(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = []
        self.heading = None
        self.h1 = None
        self.rows = []
        self.row = None
        self.cell = None

    def _inside(self, test):
        return any(test(tag, attrs) for tag, attrs in self.stack)

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        self.stack.append((tag, a))
        if tag == "h1" and self.heading is None and self._inside(
                lambda t, x: "match-header" in (x.get("class") or "").split()) and self._inside(
                lambda t, x: x.get("id") == "stats-match-view"):
            self.h1 = ""
        side = next((int(x["id"][-1]) for t, x in self.stack
                     if x.get("id") in ("body-match-total1", "body-match-total2")), None)
        if tag == "tr" and side is not None:
            self.row = {"side": side, "user": None, "cells": []}
            self.rows.append(self.row)
        if tag == "a" and self.row is not None and self.row["user"] is None \
                and (a.get("href") or "").startswith("/users/"):
            self.row["user"] = a["href"][len("/users/"):].strip()
        if tag == "td" and self.row is not None and "stat" in (a.get("class") or "").split():
            self.cell = ""
            self.row["cells"].append(self.cell)

    def handle_endtag(self, tag):
        while self.stack:
            t, _ = self.stack.pop()
            if t == tag:
                break
        if tag == "h1" and self.h1 is not None and self.heading is None:
            self.heading = self.h1
            self.h1 = None
        if tag == "td" and self.row is not None and self.cell is not None:
            self.cell = None
        if tag == "tr":
            self.row = None

    def handle_data(self, data):
        if self.h1 is not None:
            self.h1 += data
        if self.cell is not None and self.row is not None:
            self.row["cells"][-1] += data


def html_players(doc_id, map_, body):
    """Player rows of one HTML page, or None when it is not usable."""
    if body is None:
        return None
    page = _Page()
    page.feed(body)
    words = (page.heading or "").split()
    last = words[-1] if words else ""
    parts = last.split("-")
    if len(parts) != 2 or not all(p.isdigit() for p in parts):
        return None
    a, b = int(parts[0]), int(parts[1])
    rows, positions = [], {1: 0, 2: 0}
    for r in page.rows:
        if r["user"] is None:
            continue
        positions[r["side"]] += 1
        out = {"doc_id": doc_id, "map": map_, "side": r["side"], "position": positions[r["side"]],
               "player": r["user"], "rounds_won": a if r["side"] == 1 else b,
               "rounds_lost": b if r["side"] == 1 else a}
        for i, name in CELLS:
            out[name] = number(r["cells"][i]) if i < len(r["cells"]) else None
        rows.append(out)
    return rows or None
