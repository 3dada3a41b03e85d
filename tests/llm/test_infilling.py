"""Infilling against plain Python on odd texts, and exact restoring."""

import hashlib
import re

from ledgerline.llm import infilling

TEXTS = ["", None, "\n", "\n\n", "one line", "a\nb", "a\nb\n", "é\r\n漢字 x\n\n𝄞 end", "holds <S> already\nb",
         "<\nP>\n<P\n>", "".join(f"line {i} {'x' * (i % 90)}\n" for i in range(5000)) + "tail"]


def by_hand(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[8 * i:8 * i + 8], 16) for i in range(4)]
    if text == "" or any(m in text for m in infilling.MARKS):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_cuts_equal_plain_python_and_texts_come_back(spark):
    rows = [(100 * k + i, t, "kept") for k in range(8) for i, t in enumerate(TEXTS)] + [(None, "a\nb\nc", "kept"), (3, "\n\n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, infilled string")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [(i, *(f := by_hand(i, t))[:4], digest(f[4]), digest(t or "")) for i, t, _ in rows]
    assert sorted(map(tuple, infilling.infilling_digests(docs).collect()), key=str) == sorted(want, key=str)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    whole = infilling.fill_in_middle(docs, percent=0)
    assert whole.columns == docs.columns and {r.infilled.form for r in whole.collect()} == {"plain"}
    assert infilling.infilling_digests(docs.limit(0)).count() == 0


def test_lanes_reach_every_line():
    text = "".join("y" * (i % 7) + "\n" for i in range(3000))
    lanes, at = infilling.LineLanes(text), 0
    assert len(lanes.lanes) == 3
    for rank, line in enumerate(text.splitlines(keepends=True)):
        assert lanes.chars_before(rank) == at
        at += len(line)
    assert lanes.chars_before(3000) == len(text)
