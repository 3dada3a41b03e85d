"""Find credentials in texts: keyword automaton first, then anchored patterns, then checksums."""

from __future__ import annotations

import functools
import hashlib
import re
import zlib

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Span kinds, in the order that breaks ties of equal starts.
KINDS = ("assign", "access", "hex", "checked")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Access tokens whose last six characters are the base-62 CRC-32 of the thirty before.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_CLASS = bytes(ord("h") if chr(i) in "0123456789abcdef" else ord(".") for i in range(256))


@functools.cache
def automaton() -> ahocorasick.Automaton:
    a = ahocorasick.Automaton()
    for kind, keywords in (("assign", ("password", "passwd", "secret", "token", "apikey", "api_key")),
                           ("access", ("akia",)),
                           ("checked", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"))):
        for word in keywords:
            a.add_word(word, (kind, len(word)))
    a.make_automaton()
    return a


def checksum_holds(body: str, check: str) -> bool:
    value, out = zlib.crc32(body.encode()), ""
    while value:
        value, digit = divmod(value, 62)
        out = DIGITS[digit] + out
    return out.rjust(6, "0") == check


def spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind; null has none."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    one = raw.decode("latin-1")  # one character per byte: offsets are byte offsets
    found, ends = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in automaton().iter(raw.lower().decode("latin-1")):
        start = last - length + 1
        if start < ends[kind]:
            continue
        m = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(one, start)
        if not m:
            continue
        ends[kind] = m.end()
        if (kind == "assign" and len(m[1]) >= 8 or kind == "access" and len(m[0]) >= 16
                or kind == "checked" and checksum_holds(m[1], m[2])):
            found.append((kind, start, m.end()))
    classes, at = raw.translate(HEX_CLASS), 0
    while (at := classes.find(b"h" * 32, at)) >= 0:
        end = HEX.match(one, at).end()
        found.append(("hex", at, end))
        at = end
    if len(raw) != len(text or "") and found:
        points = {0: 0}
        done = count = 0
        for p in sorted({p for _, a, b in found for p in (a, b)}):
            count += sum((c & 0xC0) != 0x80 for c in raw[done:p])
            points[p], done = count, p
        found = [(k, points[a], points[b]) for k, a, b in found]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _found(text: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans(t)] for t in text], dtype=object)


def secret_spans(text: Column | str) -> Column:
    """Spans of secrets in a text; a null or empty text has none."""
    return F.pandas_udf(_found, "array<struct<kind:string,start:int,end:int>>")(text)


def redacted(text: Column, found: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with its spans replaced by ``mark``; overlapping spans become one mark."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(a: Column, s: Column) -> Column:
        before = F.substring(text, a["at"] + 1, F.greatest(F.lit(0), s["start"] - a["at"]))
        fresh = (s["start"] >= a["at"]) | (a["at"] == 0)
        return F.struct(F.when(fresh, F.concat(a["out"], before, F.lit(mark))).otherwise(a["out"])
                        .alias("out"), F.greatest(a["at"], s["end"]).alias("at"))

    return F.when(F.size(found) == 0, text).otherwise(F.aggregate(
        found, start, step, lambda a: F.concat(a["out"], F.substring(
            text, a["at"] + 1, F.length(text)))))


def _digests(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for value in texts:
        text = [(k, f"{k}:{a}:{b}") for k, a, b in spans(value)]
        kinds = [k for k, _ in text]
        base = ",".join(t for k, t in text if k != "checked")
        rows.append((*(kinds.count(k) for k in KINDS[:3]),
                     hashlib.sha256(base.encode()).hexdigest(), ",".join(t for _, t in text)))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Counts and spans of secrets per document, one row for each row of doc_id and text.

    Null and empty texts have no spans; other columns are ignored.
    """
    digest = F.pandas_udf(_digests, "n_assign long, n_access long, n_hex long, base_sha256 string, "
                                    "spans string")
    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")
