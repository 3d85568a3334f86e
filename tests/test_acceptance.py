"""Which documents, records and roster requests are accepted, on small cases made up for the tests."""

from __future__ import annotations

from datetime import datetime
from leaguebook.sources import feeds, schemas

T = datetime(2024, 5, 1, 20)


def test_json_documents_are_whole_objects(spark):
    good = '{"teams": {"Red": {"score": 1}, "Blue": {"score": 2}}, "players": {"p": {"team": "Red", "kills": "12d", "deaths": "3", "dmg": 4.5}}, "classkills": []}'
    bodies = [good, good + " tail", good + ", " + good, "[" + good + "]", good + "]", f"  {good}\n", good.replace('"players": {', '"players": [{', 1)]
    docs = spark.createDataFrame([(k, "m", "json", T, body) for k, body in enumerate(bodies)], schemas.FEED_DOCUMENTS)
    rows = {r.doc_id: r for r in feeds.parse_match_json(docs).collect()}
    assert sorted(rows) == [0, 5]
    assert (rows[0].kills, rows[0].deaths, rows[0].dmg, rows[0].classkills) == (None, 3.0, 4.5, None)
    rejects = feeds.feed_rejects(docs, spark.createDataFrame([("m", 1)], schemas.MAPS)).collect()
    assert sorted(r.doc_id for r in rejects if r.reason == "unparsable") == [1, 2, 3, 4, 6]
