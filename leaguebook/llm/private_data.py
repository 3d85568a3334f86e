"""Personal data in texts: email addresses, IP addresses, card and phone numbers, plain or disguised.

Plain identifiers are matched directly. Disguises are undone by rewriting the
text (lookalike letters, spelled digits, "at" and "dot") while remembering
which source characters each rewritten one stands for; identifiers found in
the rewritten text are reported as spans of the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic, Greek and old letters that look like Latin ones, and the Latin letters.
_LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧοſıİ", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXosiI"))
# Full-width forms and digits of other scripts or styles stand for one ASCII character each.
_ONE_TO_ONE = {c: p for c in map(chr, [*range(0xFF01, 0xFF5F), *range(0x2460, 0x2469), *range(0x1D7CE, 0x1D800)])
               if len(p := unicodedata.normalize("NFKC", c)) == 1 and p.isascii()} | _LOOKALIKES
_DIGITS = {word: str(k) for k, word in enumerate("zero one two three four five six seven eight nine".split())}
_DOT = r" ?[\[({<] ?dot ?[\])}>] ?| dot "
_REWRITE = re.compile(
    rf"(?P<at> ?[\[({{<] ?at ?[\])}}>] ?| at (?=[a-z0-9-]+(?:{_DOT})))|(?P<dot>{_DOT})"
    rf"|(?P<plus>\bplus (?=[0-9]|{'|'.join(_DIGITS)}))|\b(?P<digit>{'|'.join(_DIGITS)})\b", re.IGNORECASE)
_TABLE = str.maketrans(_ONE_TO_ONE)


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """(start, end, kind) of undisguised identifiers, leftmost and without overlap within a kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end(), "email"))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return _ordered(found)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def undisguise(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with disguises undone, and its pieces as (start there, start here, length here).

    A piece is either copied, one character for one, or rewritten to a single character.
    """
    text = text.translate(_TABLE)
    out, pieces, size, done = [], [], 0, 0
    for m in _REWRITE.finditer(text):
        if m.start() > done:
            out.append(text[done:m.start()])
            pieces.append((size, done, m.start() - done))
            size += m.start() - done
        out.append({"at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup) or _DIGITS[m[0].lower()])
        pieces.append((size, m.start(), m.end() - m.start()))
        size, done = size + 1, m.end()
    out.append(text[done:])
    pieces.append((size, done, len(text) - done))
    return "".join(out), pieces


def disguised_spans(text: str) -> list[Span]:
    """Spans in ``text`` of identifiers that appear only once disguises are undone."""
    clear, pieces = undisguise(text)
    if clear == text:
        return []
    found, k = [], 0
    for start, end, kind in plain_spans(clear):
        while k + 1 < len(pieces) and pieces[k + 1][0] <= start:
            k += 1
        j = k
        while j + 1 < len(pieces) and pieces[j + 1][0] < end:
            j += 1
        rewritten = j + 1 < len(pieces) and pieces[j + 1][0] == pieces[j][0] + 1
        last = pieces[j][1] + (pieces[j][2] if rewritten else end - pieces[j][0])
        found.append((pieces[k][1] + start - pieces[k][0], last, kind))
    return found


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and plain and disguised ones together; a disguised one never overlaps a plain one of its kind."""
    plain = plain_spans(text)
    added = []
    starts = {kind: [s[0] for s in plain if s[2] == kind] for kind in KINDS}
    ends = {kind: [s[1] for s in plain if s[2] == kind] for kind in KINDS}
    for start, end, kind in disguised_spans(text):
        k = bisect_left(starts[kind], end)  # plain spans of a kind don't overlap, so the last one before the end decides
        if not k or ends[kind][k - 1] <= start:
            added.append((start, end, kind))
    return plain, _ordered(plain + added)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_private_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (doc_id, text); a NULL text counts as empty.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count plain identifiers
    and ``base_sha256`` is the checksum of their list; ``spans`` lists all
    identifiers, disguised ones included, as kind:start:end in code points;
    ``n_disguised`` counts the disguised ones.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                plain, every = all_spans(text or "")
                kinds = [s[2] for s in plain]
                rows.append([*map(kinds.count, KINDS), hashlib.sha256(_listed(plain).encode()).hexdigest(), _listed(every), len(every) - len(plain)])
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        find, f"doc_id {id_type}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long")
