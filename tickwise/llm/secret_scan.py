"""Secret scanning that reads assignments in source code and configuration.

Three plain patterns find secrets by their form. Beside them, a small lexer
pairs names with the literals assigned to them, follows constants that are
assigned to other names, and scores each literal by the most sensitive name it
reaches.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tickwise.llm.blocks import map_texts

KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# One of these is in every match of the first pattern, in lower case.
_HINTS = ("passw", "secret", "token", "apikey", "api_key")

# A name, an assignment sign, and a quoted literal, another name or a bare value.
# Literals in three quotes may span lines; others may be joined to more by "+".
# All may have any length; they never give back what they took, so the scan stays linear.
_PAIR = re.compile(
    r"""(?<![\w.$-])["']?(?P<name>[A-Za-z_][\w.-]*+)["']?[ \t]*(?::=|=>|[:=](?!=))[ \t]*"""
    r"""(?:(?P<fence>"{3}|'{3})(?P<lines>(?:(?!(?P=fence)).|\n)++)(?P=fence)"""
    r"""|(?P<quote>["'])(?P<quoted>(?:(?!(?P=quote))[^\\\n]|\\.)++)(?P=quote)|(?P<bare>[^\s"',;(){}\[\]]++))""", re.A)
_JOINED = re.compile(r"""\s*\+\s*(?P<quote>["'])(?P<quoted>(?:(?!(?P=quote))[^\\\n]|\\.)*+)(?P=quote)""")
_IDENTIFIER = re.compile(r"[A-Za-z_][\w.-]*", re.A)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
# How sensitive the parts of a name are; a name counts as the sum of its parts.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "private": 0.5, "auth": 0.5, "access": 0.4, "api": 0.4, "key": 0.5,
}
LEAST_SCORE = 0.9
LEAST_LENGTH = 6


def name_score(name: str) -> float:
    return min(1.0, sum(SENSITIVE.get(p.lower(), 0.0) for p in set(_NAME_PART.findall(name))))


def literal_score(literal: str) -> float:
    """From 0 for a repeated character to 1 for text as varied as a random key."""
    n = len(literal)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    return min(1.0, bits / 2.5)


def best_scores(names: Iterable[str], sources: dict[str, set[str]]) -> dict[str, float]:
    """The score of the most sensitive name that the value of each name reaches.

    ``sources`` has the names whose values are assigned to a name. Going back
    from the most sensitive names on visits every name once.
    """
    best: dict[str, float] = {}
    for score, name in sorted(((name_score(n), n) for n in {*names, *sources}), reverse=True):
        todo = [name]
        while todo:
            if (reached := todo.pop()) not in best:
                best[reached] = score
                todo += sources.get(reached, ())
    return best


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of the literals whose value ends up under a sensitive name; joined literals have one span."""
    literals: list[tuple[str, int, int, str]] = []
    sources: dict[str, set[str]] = {}
    for match in _PAIR.finditer(text):
        name, kind = match["name"], next(k for k in ("lines", "quoted", "bare") if match[k] is not None)
        value, (start, end) = match[kind], match.span(kind)
        if kind == "bare" and _IDENTIFIER.fullmatch(value):
            sources.setdefault(name, set()).add(value)
        if kind == "quoted":
            pieces, more = [value], _JOINED.match(text, match.end())
            while more:
                pieces.append(more["quoted"])
                end, more = more.end("quoted"), _JOINED.match(text, more.end())
            value = "".join(pieces)
        if kind != "bare" or any(c.isdigit() for c in value):
            literals.append((name, start, end, value))
    best = best_scores((name for name, *_ in literals), sources)
    return sorted({(a, b) for name, a, b, value in literals
                   if best[name] and len(value) >= LEAST_LENGTH and best[name] * literal_score(value) >= LEAST_SCORE})


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all secrets by start, then kind; code points, end exclusive.

    Literals found by their names are left out where a plain pattern already
    covers them.
    """
    found = [(*m.span(), 1) for m in _ACCESS.finditer(text)] + [(*m.span(), 2) for m in _HEX.finditer(text)]
    if ":" in text or "=" in text:
        lower = text.lower()
        if any(h in lower for h in _HINTS):
            found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        covered = sorted(found)
        at, reach = 0, -1
        for a, b in assigned_secrets(text):
            while at < len(covered) and covered[at][0] <= a:
                reach = max(reach, covered[at][1])
                at += 1
            if b > reach:
                found.append((a, b, 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every row of ``docs``; null texts count as empty.

    Returns doc_id, the number of matches of each plain pattern, the digest of
    their spans and all spans, written as kind:start:end and joined by commas.
    """
    def scan(columns: list[list], texts: list[bytes | None]) -> dict:
        found = [find_secrets((t or b"").decode()) for t in texts]
        written = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)
        out = {f"n_{KINDS[k]}": [sum(s[2] == k for s in f) for f in found] for k in range(3)}
        return out | {"doc_id": columns[0], "spans": [written(f) for f in found],
                      "base_sha256": [hashlib.sha256(written([s for s in f if s[2] < 3]).encode()).hexdigest() for f in found]}

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    schema = f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs, ["doc_id", "text"], schema, scan)
