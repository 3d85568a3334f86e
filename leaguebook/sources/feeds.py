"""Parsing raw match documents of the two feeds, entirely inside the JVM.

JSON documents are parsed in layers with ``from_json``: the outer object
with each player kept as raw text, then every player on its own, so a
malformed player entry cannot spoil the others. Numbers are read as text
and cast, which accepts both 12 and "12". HTML pages are cut with regular
expressions: the heading score, the two player tables, the rows with a
``/users/`` link and their ``stat`` cells by position.

Documents come as rows (doc_id, map, feed, fetched_at, body); identical rows
count once. Nothing is collected; every step is a per-row expression or an
explode, so parsing scales with the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 23 direct statistic fields of a JSON player entry, in feed order.
JSON_FIELDS = ("as", "assists", "backstabs", "dapd", "dapm", "dt", "dmg", "deaths", "headshots",
               "headshots_hit", "heal", "medkits_hp", "hr", "kapd", "kpd", "kills", "lks",
               "medkits", "cpc", "sentries", "suicides", "drops", "ubers")

# HTML stat cells by position (from 0) and the column each one fills.
HTML_CELLS = ((0, "damage"), (1, "damage_per_minute"), (2, "kills"), (4, "assists"),
              (6, "deaths"), (8, "heals_received"), (9, "medic_kills"), (10, "point_captures"),
              (14, "ubercharges_used"), (15, "ubercharges_dropped"))

_S = T.StringType()
_OUTER = T.StructType([
    T.StructField("teams", T.MapType(_S, _S)),
    T.StructField("players", T.MapType(_S, _S)),
    T.StructField("classkills", _S),
])
_PLAYER = T.StructType(
    [T.StructField("team", _S),
     T.StructField("class_stats", T.ArrayType(T.StructType([T.StructField("type", _S),
                                                            T.StructField("kills", _S)])))]
    + [T.StructField(name, _S) for name in JSON_FIELDS])
_TEAM = T.StructType([T.StructField("score", _S)])
_SPACE = r"(?:[\s\u00a0]|&nbsp;|&#160;)"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def distinct_documents(feed_documents: DataFrame, feed: str | None = None) -> DataFrame:
    """Documents with identical copies removed, spread over the shuffle partitions.

    Rows sharing a doc_id are identical copies, so a ``distinct`` is exact;
    hashing on doc_id with an explicit partition count serves it without a
    second shuffle. The count is explicit because documents are few in bytes
    but costly to parse, and adaptive coalescing would otherwise put them all
    in one task.
    """
    docs = feed_documents
    if feed is not None:
        docs = docs.where(F.col("feed") == feed)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.repartition(parts, "doc_id").distinct()


def _stripped(text: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(text, rf"^{_SPACE}+|{_SPACE}+$", "")


def _number(text: Column) -> Column:
    """A plain decimal number; other spellings that a cast takes, such as 12d or NaN, are NULL."""
    digits = _stripped(text)
    return F.when(digits.rlike(_NUMBER), digits.try_cast(T.DoubleType()))


def json_outer(docs: DataFrame) -> DataFrame:
    """Adds ``j`` (outer JSON object) and ``json_ok``: the body is an object holding objects
    'teams' and 'players'.

    The body is read as the only element of an array: the reader stops after a complete value,
    so text behind the object would pass unseen otherwise.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(_OUTER))
    parsed = docs.withColumn("_listed", listed).withColumn("j", F.get("_listed", F.lit(0)))
    ok = (F.col("body").rlike(r"^\s*\{") & F.col("body").rlike(r"\}\s*$") & (F.size("_listed") == 1)
          & F.col("j.teams").isNotNull() & F.col("j.players").isNotNull())
    return parsed.withColumn("json_ok", F.coalesce(ok, F.lit(False))).drop("_listed")


def parse_match_json(feed_documents: DataFrame) -> DataFrame:
    """One row per JSON document and player key: side, both scores, class breakdown,
    victim-class kills and the 23 direct fields as numbers (NULL when absent or not numeric)."""
    docs = json_outer(distinct_documents(feed_documents, "json")).where("json_ok")
    players = docs.select("doc_id", "map", F.col("j.teams").alias("teams"),
                          F.from_json("j.classkills", T.MapType(_S, _S)).alias("ck"),
                          F.explode(F.col("j.players")).alias("player", "raw"))
    p = players.withColumn("p", F.from_json(F.col("raw"), _PLAYER, {"mode": "PERMISSIVE"}))
    team = F.col("p.team")
    other = F.when(team == "Red", F.lit("Blue")).when(team == "Blue", F.lit("Red"))
    own_score = F.from_json(F.try_element_at(F.col("teams"), team), _TEAM).score
    other_score = F.from_json(F.try_element_at(F.col("teams"), other), _TEAM).score
    class_stats = F.transform(
        F.col("p.class_stats"),
        lambda e: F.struct(e["type"].alias("type"), F.trim(e["kills"]).try_cast("bigint").alias("kills")))
    raw_kills = F.from_json(F.try_element_at(F.col("ck"), F.col("player")), T.MapType(_S, _S))
    classkills = F.transform_values(raw_kills, lambda k, v: F.trim(v).try_cast("bigint"))
    return p.select(
        "doc_id", "map", "player", team.alias("team"),
        F.trim(own_score).try_cast("int").alias("rounds_won"),
        F.trim(other_score).try_cast("int").alias("rounds_lost"),
        class_stats.alias("class_stats"), classkills.alias("classkills"),
        *[_number(F.col("p")[name]).alias(name) for name in JSON_FIELDS])


# ---- HTML --------------------------------------------------------------------------------

def _with(attribute: str, value: str, one_of_many: bool = False) -> str:
    """Pattern of an attribute in double, single or no quotes; of a list of values one may match."""
    before, after = (r"(?:[^{0}]*\s)?", r"(?:\s[^{0}]*)?") if one_of_many else (r"\s*", r"\s*")
    quoted = (f"{q}{before.format(q)}{value}{after.format(q)}{q}" for q in "\"'")
    return rf"\b{attribute}\s*=\s*(?:{'|'.join(quoted)}|{value}(?=[\s>]))"


_HEADING = (rf"(?is){_with('id', 'stats-match-view')}.*?<section[^>]*{_with('class', 'match-header', True)}"
            r"[^>]*>.*?<h1[^>]*>(.*?)</h1\s*>")
_SCORE = r"^(\d+)-(\d+)$"
_ROW = r"(?is)<tr[\s>].*?(?=<tr[\s>]|</tr\s*>|</tbody\s*>|$)"
_USER = r"""(?i)\bhref\s*=\s*(?:["']/users/([^"']*)["']|/users/([^\s>]*))"""
_CELL = rf"(?is)<td[^>]*{_with('class', 'stat', True)}[^>]*>(.*?)(?=</td\s*>|<td[\s>]|</tr\s*>|$)"


def _tbody(side: int) -> str:
    return (rf"(?is){_with('id', f'body-match-total{side}')}[^>]*>(.*?)(?=</tbody\s*>|"
            r"\bid\s*=\s*[\"']?body-match-total|$)")


def html_heading(body: Column) -> tuple[Column, Column]:
    """The two integers of the heading's last word 'a-b', or NULLs."""
    heading = F.regexp_replace(F.regexp_extract(body, _HEADING, 1), "<[^>]*>", "")
    words = F.split(_stripped(heading), f"{_SPACE}+")
    last = F.element_at(words, -1)
    a = F.when(last.rlike(_SCORE), F.regexp_extract(last, _SCORE, 1))
    b = F.when(last.rlike(_SCORE), F.regexp_extract(last, _SCORE, 2))
    return a.try_cast("int"), b.try_cast("int")


def _side_rows(body: Column, side: int) -> Column:
    """Player rows of one side: array of struct(side, row html), rows with a user link only."""
    rows = F.regexp_extract_all(F.regexp_extract(body, _tbody(side), 1), F.lit(_ROW), 0)
    with_user = F.filter(rows, lambda r: r.rlike(_USER))
    return F.transform(with_user, lambda r, i: F.struct(
        F.lit(side).alias("side"), (i + 1).alias("position"), r.alias("html")))


def html_rows(docs: DataFrame) -> DataFrame:
    """Adds ``rounds_a``, ``rounds_b`` and ``rows`` (player rows of both sides)."""
    a, b = html_heading(F.col("body"))
    return docs.select("*", a.alias("rounds_a"), b.alias("rounds_b"),
                       F.concat(_side_rows(F.col("body"), 1), _side_rows(F.col("body"), 2))
                       .alias("rows"))


def html_ok() -> Column:
    """A usable page: a body, both heading scores, and at least one player row."""
    return (F.col("body").isNotNull() & F.col("rounds_a").isNotNull() & F.col("rounds_b").isNotNull()
            & (F.size(F.col("rows")) > 0))


def parse_match_html(feed_documents: DataFrame) -> DataFrame:
    """One row per HTML player row: side, position within the side, player id, the ten named
    cell statistics and the rounds each side won and lost."""
    docs = html_rows(distinct_documents(feed_documents, "html").where(F.col("body").isNotNull()))
    docs = docs.where(html_ok())
    exploded = docs.select("doc_id", "map", "rounds_a", "rounds_b",
                           F.explode(F.col("rows")).alias("r"))
    numbered = exploded.select("doc_id", "map", "rounds_a", "rounds_b", F.col("r.side").alias("side"),
                               F.col("r.position").alias("position"), F.col("r.html").alias("html"))
    cells = F.regexp_extract_all(F.col("html"), F.lit(_CELL), 1)
    values = [_number(F.regexp_replace(F.try_element_at(cells, F.lit(i + 1)), "<[^>]*>", ""))
              .alias(name) for i, name in HTML_CELLS]
    won = F.when(F.col("side") == 1, F.col("rounds_a")).otherwise(F.col("rounds_b"))
    lost = F.when(F.col("side") == 1, F.col("rounds_b")).otherwise(F.col("rounds_a"))
    return numbered.select(
        "doc_id", "map", F.col("side").cast("int").alias("side"),
        F.col("position").cast("int").alias("position"),
        _stripped(F.concat(F.regexp_extract("html", _USER, 1), F.regexp_extract("html", _USER, 2))).alias("player"),
        won.alias("rounds_won"), lost.alias("rounds_lost"), *values)


def judge_documents(feed_documents: DataFrame, maps: DataFrame) -> DataFrame:
    """Distinct documents with the first ``reason`` why each cannot be used, NULL if it can:
    'null_body', 'unparsable' or 'unknown_map'.

    Both feeds are judged in one pass; each reader sees only the bodies of its own feed.
    """
    feed, columns = F.col("feed"), feed_documents.columns
    docs = distinct_documents(feed_documents).withColumnRenamed("body", "_body")
    docs = json_outer(docs.withColumn("body", F.when(feed == "json", F.col("_body"))))
    docs = html_rows(docs.withColumn("body", F.when(feed == "html", F.col("_body"))))
    parsed = (F.when(feed == "json", F.col("json_ok")).when(feed == "html", F.coalesce(html_ok(), F.lit(False)))
              .otherwise(F.lit(True)))
    known = maps.select(F.col("url").alias("map")).distinct().withColumn("_known", F.lit(True))
    judged = docs.withColumn("_parsed", parsed).drop("body").withColumnRenamed("_body", "body").join(known, "map", "left")
    reason = (F.when(F.col("body").isNull(), F.lit("null_body"))
              .when(~F.col("_parsed"), F.lit("unparsable"))
              .when(F.col("_known").isNull(), F.lit("unknown_map")))
    return judged.select(*columns, reason.alias("reason"))


def feed_rejects(feed_documents: DataFrame, maps: DataFrame) -> DataFrame:
    """Documents that cannot be used, with the first reason that applies."""
    return (judge_documents(feed_documents, maps).where(F.col("reason").isNotNull())
            .select("doc_id", "map", "feed", "reason"))
