"""The Spark parsers against plain-Python readings, on stored and hand-made documents."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from leaguebook.sources import feeds, schemas
from leaguebook.sources.tables import League, read_table

from plain_feed_readers import html_players, json_players
from oracle import rows_of


def _docs(spark, base):
    return League(spark, base).feed_documents


def _expected(spark, base, feed, reader):
    docs = {r.doc_id: r for r in _docs(spark, base).where(f"feed = '{feed}'").collect()}
    rows = []
    for d in docs.values():
        rows.extend(reader(d.doc_id, d.map, d.body) or [])
    return rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_match_json_matches_python(spark, folder, request):
    base = request.getfixturevalue(folder)
    got = feeds.parse_match_json(_docs(spark, base))
    cols = got.columns
    records = [r.asDict(recursive=True) for r in got.collect()]
    for r in records:
        r["class_stats"] = None if r["class_stats"] is None else [
            (e["type"], e["kills"]) for e in r["class_stats"]]
        r["classkills"] = None if r["classkills"] is None else sorted(r["classkills"].items())
    want = _expected(spark, base, "json", json_players)
    assert rows_of(records, cols) == rows_of(want, cols)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_match_html_matches_python(spark, folder, request):
    base = request.getfixturevalue(folder)
    got = feeds.parse_match_html(_docs(spark, base))
    records = [r.asDict() for r in got.collect()]
    want = _expected(spark, base, "html", html_players)
    assert rows_of(records, got.columns) == rows_of(want, got.columns)


def test_feed_rejects_reasons(spark, odd):
    lg = League(spark, odd)
    got = {r.doc_id: r.reason for r in feeds.feed_rejects(lg.feed_documents, lg.maps).collect()}
    urls = {r.url for r in lg.maps.collect()}
    want = {}
    for d in lg.feed_documents.collect():
        if d.body is None:
            want[d.doc_id] = "null_body"
        elif (json_players if d.feed == "json" else html_players)(d.doc_id, d.map, d.body) is None:
            want[d.doc_id] = "unparsable"
        elif d.map not in urls:
            want[d.doc_id] = "unknown_map"
    assert got == want


def _page(score, side1, side2):
    """A made-up match page in the feed's layout; rows are (id, 16 cell values)."""
    def rows(players):
        return "".join(
            f'<tr><td class="player"><a href="/users/{pid}">P</a></td>'
            + "".join(f'<td class="stat">{v}</td>' for v in cells) + "</tr>"
            for pid, cells in players)
    return ('<html><body><div id="stats-match-view"><section class="match-header">'
            f'<h1>Alpha vs Beta {score}</h1></section>'
            f'<table><tbody id="body-match-total1">{rows(side1)}</tbody></table>'
            f'<table><tbody id="body-match-total2">{rows(side2)}</tbody></table>'
            '</div></body></html>')


def _cells(damage=100, kills=1, assists=0, deaths=1, heals=50, used=0, dropped=0):
    c = [0] * 16
    c[0], c[2], c[4], c[6], c[8], c[14], c[15] = damage, kills, assists, deaths, heals, used, dropped
    return c


@pytest.fixture(scope="module")
def made_up_documents(spark):
    """Hand-made documents (invented for this test): a 10-9 score, a draw, zero deaths,
    tied leaders, a side with no medic, a side with two, a player missing from the
    victim table, and a truncated document."""
    t = datetime(2025, 1, 1)
    html_a = _page("10-9", [("1", _cells(kills=5, deaths=0, used=2)), ("2", _cells(kills=5, heals=40)),
                            ("3", _cells(deaths=3, dropped=1))],
                   [("4", _cells(heals=70)), ("5", _cells(damage=900))])
    html_b = _page("3-3", [("6", _cells())], [("7", _cells())])
    js = ('{"teams": {"Red": {"score": 9}, "Blue": {"score": "10"}}, "players": {'
          '"r1": {"team": "Red", "kills": 7, "dmg": 500, "kpd": "2.5", '
          '"class_stats": [{"type": "medic", "kills": 2}, {"type": "scout", "kills": 5}]},'
          '"r2": {"team": "Red", "kills": 7, "dmg": 100, "kpd": 1},'
          '"b1": {"team": "Blue", "kills": 3, "dmg": 500, "kpd": "x"}},'
          '"classkills": {"r1": {"medic": 2, "scout": 1}, "b1": {"medic": 4}}}')
    rows = [(1, "m1", "html", t, html_a), (2, "m2", "html", t, html_b), (3, "m3", "json", t, js),
            (4, "m4", "json", t, js[:60]), (5, "m5", "html", t, "<html><h1>no score</h1>")]
    return spark.createDataFrame(rows, schemas.FEED_DOCUMENTS)


def test_read_table_defaults(spark, odd):
    managers = read_table(spark, "manager", f"{odd}/manager.parquet")
    assert managers.where("muted IS NULL OR admin IS NULL").count() == 0
    assert managers.count() == spark.read.parquet(f"{odd}/manager.parquet").count()


def test_pages_are_read_whatever_their_spelling(spark):
    """The same made-up page with other quotes, capitals, line breaks and blanks says the same."""
    page = _page("10-9", [("1", _cells(kills=5)), ("2", _cells(kills=12))], [("3", _cells())])
    spellings = [page, page.replace('"', "'"), re.sub(r"<(/?)(\w+)", lambda m: f"<{m[1]}{m[2].upper()}", page),
                 page.replace("10-9<", "\n\t10-9\u00a0\n <"), re.sub(r">(\d+)<", r">\n \1&nbsp;\r\n<", page),
                 re.sub(r'="([^" ]*)"', r"=\1", page), page.replace('class="stat"', 'title="a stat" class="left stat wide"'),
                 page.replace('"match-header"', '"wide  match-header"').replace("href=", "HREF = ")]
    t = datetime(2025, 1, 1)
    docs = spark.createDataFrame([(k, "m", "html", t, body) for k, body in enumerate(spellings)], schemas.FEED_DOCUMENTS)
    found = {}
    for r in feeds.parse_match_html(docs).collect():
        found.setdefault(r.doc_id, []).append(tuple(r)[2:])
    assert len(found) == len(spellings) and all(sorted(rows) == sorted(found[0]) for rows in found.values())
    assert {(r[2], r[3], r[4], r[7]) for r in found[0]} == {("1", 10, 9, 5.0), ("2", 10, 9, 12.0), ("3", 9, 10, 1.0)}
    near = page.replace('"match-header"', '"match-header-small"')
    assert feeds.parse_match_html(spark.createDataFrame([(1, "m", "html", t, near)], schemas.FEED_DOCUMENTS)).isEmpty()
