"""Secrets in texts: keys and passwords by their form, and parts of credentials by what stands near them.

Some forms are proof enough by themselves: a value assigned to a name like `password` or `api_key`, an access key id that begins
with AKIA, a long hexadecimal number. Others are weak: a user name, an address to connect to, a random-looking
string. Each is common in clean text, but together they are a login. So the parts of a credential (identifier,
secret, endpoint) are joined by their intervals: a weak part counts only if its complements lie within `REACH`
characters of it in the same paragraph. Every part looks up the nearest intervals of the other kinds, so no pairs are
made, however many parts a text has.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from squeezelab.llm.textarrays import portions

REACH = 200

#: Forms that are reported wherever they stand.
BASE = ("assign", "access", "hex")
#: Parts that are reported with their complements only.
WEAK = ("identifier", "secret", "endpoint")
KINDS = BASE + WEAK

_NAMES = "password|passwd|secret|token|api_?key"
_ACCOUNTS = "user|username|user_?name|login|account|client_?id|access_?key_?id"
_ASSIGN = re.compile(rf"""(?:{_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(
    rf"""(?<![a-z0-9_])(?:{_ACCOUNTS})["']?\x20*[:=]\x20*["']?[a-z0-9@._+-]{{3,}}|(?<![a-z0-9._+-])[a-z0-9._+-]+@[a-z0-9-]+(?:\.[a-z0-9-]+)+""",
    re.A | re.I,
)
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_ENDPOINT = re.compile(
    r"(?<![a-z])[a-z][a-z0-9+]{1,20}://[^\s\"'<>]+|(?<![a-z0-9.-])[a-z0-9-]+(?:\.[a-z0-9-]+)+:[0-9]{2,5}(?![0-9])|(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9.])",
    re.A | re.I,
)
_PARAGRAPH = re.compile(r"\n[\x20\t\r]*\n")

# A text without any of these has no span: weak parts need an identifier, which has a sign of its own.
_ANY = rf"""(?i:(?:{_NAMES}|{_ACCOUNTS})["']? *[:=])|AKIA|[0-9a-f]{{24}}|@"""

Span = tuple[int, int]


def _near(spans: list[Span], low: int, high: int) -> bool:
    """Whether any of the spans, which are in order and do not overlap, touches the range from low to high."""
    i = bisect_left(spans, low, key=lambda s: s[1])
    return i < len(spans) and spans[i][0] <= high


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end) in code points, by start and then in order of `KINDS`."""
    found: dict[str, list[Span]] = {
        "assign": [m.span() for m in _ASSIGN.finditer(text) if len(m[1]) >= 6],
        "access": [m.span() for m in _ACCESS.finditer(text)],
        "hex": [m.span() for m in _HEX.finditer(text)],
    }
    strong = [found[k] for k in BASE]

    def weak(pattern: re.Pattern) -> list[re.Match]:
        return [m for m in pattern.finditer(text) if not any(_near(s, m.start() + 1, m.end() - 1) for s in strong)]

    found["identifier"] = [m.span() for m in weak(_IDENTIFIER)]
    if found["identifier"] or found["access"]:
        found["endpoint"] = [m.span() for m in weak(_ENDPOINT)]
        mixed = (m for m in weak(_SECRET) if all(re.search(c, m[0]) for c in ("[a-z]", "[A-Z]", "[0-9]")))
        apart = [*found["identifier"]], found["endpoint"]
        found["secret"] = [m.span() for m in mixed if not any(_near(s, m.start() + 1, m.end() - 1) for s in apart)]
    breaks = [0, *(m.start() for m in _PARAGRAPH.finditer(text)), len(text)] if any(found.get(k) for k in WEAK) else []

    def has(low: int, high: int, *kinds: str) -> bool:
        return any(_near(found.get(k, []), low, high) for k in kinds)

    out = [(k, *s) for k in BASE for s in found[k]]
    for kind in WEAK:
        for start, end in found.get(kind, ()):
            at = bisect_left(breaks, start + 1)
            low, high = max(start - REACH, breaks[at - 1]), min(end + REACH, breaks[at])
            if kind == "identifier":
                linked = has(low, high, "assign", "hex") or has(low, high, "secret") and has(low, high, "endpoint")
            elif kind == "secret":
                linked = has(low, high, "access") or has(low, high, "identifier") and has(low, high, "endpoint")
            else:
                linked = has(low, high, "assign", "hex", "secret") and has(low, high, "access", "identifier")
            if linked:
                out.append((kind, start, end))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text of `docs` (`doc_id`, `text`).

    Returns one row per input row, repeated and null ids included: `doc_id` and `spans`, an array of `kind`, `start` and `end`
    (code points, end exclusive) by start and then in order of `KINDS`. A null or empty text has no spans. Spans of
    one base kind never overlap; a weak part never overlaps a base span. Other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                texts = part.column("text")
                likely = pc.fill_null(pc.match_substring_regex(texts, _ANY), False)
                spans = [
                    [dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] if hit else []
                    for hit, t in zip(likely.to_pylist(), texts)
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(spans, _SPANS)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: bigint, end: bigint>>")
