"""Secrets in whole texts: known patterns, and literals assigned to sensitive names.

Beside fixed patterns, assignments of source code and configuration files are
read as pairs of a name and a value.  A value may be a literal, another name
whose literal is then followed, or a sum of both.  A literal counts as a secret
when its own form and the most sensitive name that it reaches score high enough.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: How much a word in a name says that its value is secret.
NAME_WEIGHTS = {
    "password": 3.0, "passwd": 3.0, "passphrase": 3.0, "pwd": 3.0, "pass": 2.5, "secret": 3.0, "token": 2.5,
    "credential": 2.5, "credentials": 2.5, "apikey": 3.0, "auth": 2.0, "authorization": 2.5, "bearer": 2.5,
    "private": 1.5, "access": 1.0, "api": 1.0, "key": 1.5, "signing": 1.0, "encryption": 1.0, "salt": 1.5,
}
#: A literal needs this much from its name (at most 3), its mix of characters and its length together.
LEAST_SCORE = 4.5
#: A name and the operator that gives it a value.  Each run of name characters is tried once, from its start.
_TARGET = re.compile(r"""(?<![\w$.-])[\d.-]*([A-Za-z_$][\w$.-]*)["'\]]*[ \t]*(?::=|=>|=(?![=~])|:(?![:/]))""", re.ASCII)
_TERM = re.compile(r"""[ \t]*(?:(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)')|([A-Za-z_$][\w$.]*)(?![\w(-])|([A-Za-z0-9+/_=.-]{8,}))[ \t]*(\+?)""",
                   re.ASCII)
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_DUMMY = re.compile(r"^(?:\$\{.*\}|<.*>|%\w+%|\{\{.*\}\}|(.)\1*|(?:your|my|example|changeme|placeholder|test).*)$", re.IGNORECASE)


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by start; ends are exclusive, in code points."""
    found = []
    if "=" in text or ":" in text:
        found += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def name_weight(name: str) -> float:
    """How sensitive a name is, from 0 to 3."""
    return min(3.0, sum(NAME_WEIGHTS.get(w.lower(), 0.0) for w in set(_WORDS.findall(name))))


def literal_weight(value: str) -> float:
    """How much a literal looks like a secret, from 0 to 3."""
    if len(value) < 8 or " " in value or _DUMMY.match(value):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.5, entropy / 2.5) + min(1.5, 0.5 * kinds)


def assignments(text: str) -> list[tuple[str, list[tuple[int, int]], list[tuple[int, int]]]]:
    """(name, spans of its literals, spans of the names that it takes over) for each assignment in order."""
    out = []
    for target in _TARGET.finditer(text):
        at, literals, names = target.end(), [], []
        while term := _TERM.match(text, at):
            k = next(i for i in (1, 2, 3, 4) if term[i] is not None)
            (names if k == 3 else literals).append(term.span(k))
            at = term.end()
            if not term[5]:
                break
        if literals or names:
            out.append((target[1], literals, names))
    return out


def literal_spans(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through other names."""
    if "=" not in text and ":" not in text:
        return []
    latest: dict[str, int] = {}  # the assignment that a name's present value comes from
    steps = []
    for i, (name, literals, names) in enumerate(assignments(text)):
        sources = []
        for a, b in names:
            if text[a:b] in latest:
                sources.append(latest[text[a:b]])
            elif re.search(r"\d", text[a:b]):  # an unknown name with digits is a configuration value without quotes
                literals.append((a, b))
        steps.append((name_weight(name), literals, sources))
        latest[name] = i
    # values come from earlier assignments only, so one walk from the last to the first carries every weight
    reached = [0.0] * len(steps)
    found = []
    for i in range(len(steps) - 1, -1, -1):
        own, literals, sources = steps[i]
        weight = max(own, reached[i])
        for source in sources:
            reached[source] = max(weight, reached[source])
        if weight:
            found += [Span(a, 3, b) for a, b in literals if weight + literal_weight(text[a:b]) >= LEAST_SCORE]
    return sorted(set(found))


def all_spans(text: str) -> list[Span]:
    """Base spans, and literals that no base span holds."""
    base = base_spans(text)
    outside, k, covered = [], 0, 0
    for x in literal_spans(text):
        while k < len(base) and base[k].start <= x.start:
            covered, k = max(covered, base[k].end), k + 1
        if x.end > covered:
            outside.append(x)
    return sorted(base + outside)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def _report(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = all_spans(text or "")
        base = [s for s in spans if s.kind < 3]
        n = Counter(s.kind for s in base)
        rows.append((n[0], n[1], n[2], hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists kind:start:end of all findings by start, in code points with
    the end exclusive; ``base_sha256`` is the SHA-256 of that list for the fixed
    patterns alone.  A null or empty text has none.  Repeated rows give repeated rows.
    """
    report = F.pandas_udf(_report, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    return docs.select(F.col(id_col).alias("doc_id"), report(text_col).alias("r")).select("doc_id", "r.*")


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret replaced by a mark; overlapping findings count as one."""
    if not text:
        return text
    out, at = [], 0
    for span in all_spans(text):
        if span.start >= at:
            out += [text[at:span.start], mark]
        at = max(at, span.end)
    return "".join(out) + text[at:] if out else text


def _redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact, na_action="ignore")


def redacted(text: Column | str) -> Column:
    """A text column with its secrets replaced."""
    return F.pandas_udf(_redacted, "string")(text)
