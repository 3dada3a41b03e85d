"""Each corpus operator on small built rows, compared with plain Python where that states the result."""

import datetime as dt
import hashlib
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import bpe, credentials, hilbert, host_rules, imatch, mixing, quality, revisits, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size int, key string"
PROSE = "the river runs past old mills and quiet farms where people mend nets and tell long stories each night"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: nulls, an empty and a long text, repeated rows and near copies."""
    long = " ".join(f"{w}{i}" for i in range(400) for w in ("alpha", "beta", "gamma"))
    texts = [PROSE, PROSE, None, "", " \t\n ", long, long + " end", "É ñ 漢字 a b", "one", PROSE.upper(),
             "\n".join([PROSE] * 5), "x" * 30]
    out = [(i, t, "en", "s%d" % (i % 3) if i % 4 else None, None, "f", 1, "k") for i, t in enumerate(texts)]
    return out + [out[0], (None, PROSE, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(12)], "doc_id long, quality int, toxic int")


def test_golay_keys_find_all_fingerprints_within_three_bits():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2 ** 63, 500, dtype=np.uint64)
    b = a.copy()
    for i in range(500):
        for bit in rng.choice(64, i % 4, replace=False):
            b[i] ^= np.uint64(1 << int(bit))
    keys = [{}, {}]
    for side, prints in enumerate((a, b)):
        for row, key, at in zip(*simhash.search_keys(prints)):
            if at == side:
                keys[side].setdefault(row, set()).add(key)
    assert all(keys[0][i] & keys[1][i] for i in range(500))


def test_near_duplicates_match_brute_force(docs, rows):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = [(r[0], simhash.fingerprint(r[1])) for r in rows]
    group = {p: p for _, p in prints}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min(i for i, p in prints if i is not None and group[p] == g) for g in set(group.values())}
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == sorted(
        (str(i), f"{p:016x}", least[group[p]]) for i, p in prints)


def test_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.root for r in simhash.components(edges).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(docs, rows):
    whole = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(), special_tokens={})
    want = sorted((str(r[0]), len(ids := whole.encode_ordinary(r[1] or "")),
                   hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                   hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in rows)
    got = bpe.token_digests(docs).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == want


def test_secret_spans():
    # Made-up credentials.
    body = "a" * 30
    value, check = zlib.crc32(body.encode()), ""
    while value:
        value, d = divmod(value, 62)
        check = credentials.DIGITS[d] + check
    good = f"ghp_{body}{check.rjust(6, '0')}"
    text = f"é Password: 'abcdefgh1' token=short AKIA{'B' * 12} {'0f' * 16} {good} ghp_{'z' * 36}"
    found = credentials.spans(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("assign", "Password: 'abcdefgh1"), ("access", "AKIA" + "B" * 12), ("hex", "0f" * 16), ("checked", good)]
    assert credentials.spans(None) == credentials.spans("") == []


def test_text_rules_match_brute_force(docs, rows):
    def brute(text):
        text = text or ""
        w, lines = re.findall(r"[^ \t-\r]+", text), [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        at = {}
        for i in range(len(w) - 7):
            at.setdefault(tuple(w[i:i + 8]), []).append(i)
        repeated = len({j for p in at.values() if len(p) > 1 for i in p for j in range(i, i + 8)})
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                repeated, len(w) < 20 or 100 * repeated > 30 * len(w))

    junk = PROSE + " " + "#$ " * 30 + "\n" + "same line\n \n" * 3
    got = host_rules.judge_hosts(docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(99), "text": F.lit(junk)}))).collect()
    want = [(r[0], *brute(r[1])) for r in rows] + [(99, *brute(junk))]
    assert sorted((tuple(r)[:7] for r in got), key=str) == sorted(want, key=str)
    assert not any(r.kept for r in got if r.base_failed)


def test_host_with_mostly_failing_documents_is_rejected(spark):
    bad = [(i, "too short" if i % 10 else PROSE + " 1 2 3", "bad") for i in range(100)]
    good = [(100 + i, PROSE + " 1 2 3", f"good{i % 5}") for i in range(200)]
    got = host_rules.judge_hosts(spark.createDataFrame(bad + good, "doc_id long, text string, source string"))
    kept = {r.doc_id for r in got.where("kept").collect()}
    assert kept == set(range(100, 300))


def test_hosts_of_symbols_or_repeated_lines_are_rejected(spark):
    # Made-up junk: long texts full of symbols, and short lines repeated between new ones.
    symbols = lambda i: " ".join(f"{w}{i} ###" for w in PROSE.split())
    lines = lambda i: "\n".join(f"story {i} {k}\nread more here" for k in range(10))
    clean = lambda i: f"{PROSE} {i} 2 3\n{i} #1"
    texts = [(i, clean(i) if i % 10 == 0 else junk(i), host) for host, junk, ids in (
        ("symbols", symbols, range(40)), ("lines", lines, range(40, 80))) for i in ids]
    texts += [(i, clean(i), f"clean{i % 5}") for i in range(80, 200)]
    got = host_rules.judge_hosts(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in got if r.junk} == {i for i in range(80) if i % 10}
    assert {r.doc_id for r in got if r.kept} == set(range(80, 200))


def test_mix_comes_near_its_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 50), "abc"[i % 3] if i % 7 else None) for i in range(3000)],
                                 "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == 3000 and (got["taken"] <= 2 * got["size"]).all()
    for _, g in got.groupby("source", dropna=False):
        assert g["source_size"].iloc[0] == g["size"].sum()
        assert abs(g["taken"].sum() - g["target"].iloc[0]) <= 50
    assert got.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(1.5 * got["size"].sum())


def test_mix_repeats_each_row_by_its_own_count(spark):
    docs = spark.createDataFrame([(i if i % 3 == 0 else None if i % 3 == 1 else 5, f"w{i} " * 20, "en", "abc"[i % 4 % 3], 9)
                                  for i in range(600)], "doc_id long, text string, lang string, source string, n_chars long")
    want = {r.source: r.target for r in mixing.mix_sources(docs).select("source", "target").distinct().collect()}
    got = corpus_pipeline.mix(spark, docs, "").groupBy("source").count().collect()
    assert {r.source for r in got} == set(want)
    assert all(abs(20 * r["count"] - want[r.source]) <= 20 for r in got)


def test_hilbert_curve_is_continuous_and_shards_are_even(docs, rows):
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = grid[np.argsort(hilbert.curve_index(grid, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()
    got = hilbert.hilbert_shards(docs, 4).toPandas()
    assert len(got) == len(rows) and np.ptp(got.groupby("shard").size().to_numpy()) <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])


def test_edited_texts_take_the_next_document(spark):
    texts = [(i, f"{'word' * (i % 5)} {i} tail {i * 7}") for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    after = dict((i, texts[i - 1][1]) for i in range(200))
    for r in imatch.compare_edited(docs).collect():
        own, nxt = texts[r.doc_id][1], after[r.doc_id]
        half = len(own) // 2
        assert r.edited_sha256 == hashlib.sha256((own[:len(own) - half] + nxt[:half]).encode()).hexdigest()


def test_models_learn_and_score_odd_rows(spark, docs, labels, rows):
    for got in (quality.score_quality(docs, labels), toxicity.score_toxicity(docs, labels)):
        assert all(0 <= r.score <= 1 for r in got.collect()) and got.count() == len(rows)
    texts = [(i, PROSE + f" n{i} " + ("you pathetic fool" if i % 5 == 0 else "good day")) for i in range(600)]
    marks = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    # Insults written to escape a word list.
    texts += [(1000, PROSE + " you p4thet1c fool"), (1001, PROSE + " p a t h e t i c fool"), (1002, PROSE + " 4 mills")]
    got = toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), marks)
    found = {r.doc_id: r.predicted for r in got.collect()}
    assert all(found[i] == (i % 5 == 0) for i in range(600))
    assert (found[1000], found[1001], found[1002]) == (1, 1, 0)


def test_toxicity_reads_words_of_any_script(spark):
    # Made-up texts: an insult among plain words, in scripts with and without spaces.
    scripts = [("река течет мимо старых мельниц", "жалкий дурак", "добрый день"),
               ("河水流过古老的磨坊", "你是白痴吧", "你好朋友吧")]
    texts = [(i, f"{plain} {i} {bad if i % 5 == 0 else good}")
             for i in range(600) for plain, bad, good in [scripts[i % 2]]]
    marks = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), marks)
    assert all(r.predicted == (r.doc_id % 5 == 0) for r in got.collect())
    plain = toxicity.restored_words("Miły příliš हिन्दी haaał 白痴吧", toxicity.reader({}))
    assert plain == {"miły", "příliš", "हिन्दी", "haaał", "白痴", "痴吧", "吧"}


CAPTURES = "record_id long, url string, at timestamp, status int, headers map<string,string>, body string"


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    got = revisits.resolve_revisits(spark.createDataFrame([
        (1, "http://www.Example.org:80/a/?b=2&a=1#x", day(1), 200, {"etag": '"1"', "x": "old", "content-length": "3"}, "one"),
        (2, "https://example.org/a?a=1&b=2", day(3), 304, {"etag": 'W/"1"', "x": "new", "content-length": "0"}, None),
        (3, "https://example.org/a?a=1&b=2", day(4), 304, {"etag": '"2"'}, None),
        (4, "https://example.org/none", day(4), 304, None, None),
        (5, None, None, None, None, None)], CAPTURES)).collect()
    found = {r.record_id: r for r in got}
    assert [found[i].outcome for i in range(1, 6)] == ["full", "resolved", "changed", "unresolved", "other"]
    assert found[2].body == "one" and found[2].headers == {"etag": 'W/"1"', "x": "new", "content-length": "3"}


def test_revisits_match_brute_force(spark):
    rng = np.random.default_rng(5)
    urls, rows = ["http://busy.example/"] * 6 + ["http://a.example/x", "http://b.example/y", None], []
    for i in range(600):  # many captures of one URL, with ties in time
        status = [200, 304, 304, 500, None][rng.integers(5)]
        at = None if i % 17 == 0 else dt.datetime(2024, 1, 1) + dt.timedelta(seconds=int(rng.integers(200)))
        tag = {} if i % 5 == 0 else {"etag": str(rng.integers(2))}
        rows.append((None if i % 71 == 0 else i, urls[rng.integers(9)], at, status, tag, None if status == 304 else f"body {i}"))
    rows += rows[:150]

    def brute(row):
        i, url, at, status, tag, body = row
        if status != 304:
            return i, "full" if status == 200 else "other", None, body
        before = [r for r in rows if r[3] == 200 and r[0] is not None and r[1] == url and r[2] and at and url and r[2] < at]
        if not before:
            return i, "unresolved", None, None
        full = max(before, key=lambda r: (r[2], r[0]))
        if tag and full[4] and tag != full[4]:
            return i, "changed", None, None
        return i, "resolved", full[0], full[5]

    got = revisits.resolve_revisits(spark.createDataFrame(rows, CAPTURES)).collect()
    assert sorted(((r.record_id, r.outcome, r.refers_to, r.body) for r in got), key=str) == sorted(map(brute, rows), key=str)
    assert revisits.resolve_revisits(spark.createDataFrame([], CAPTURES)).count() == 0


def test_long_words_reach_the_letter_model(spark):
    word = "ab" * 40
    counts = toxicity.letter_counts(spark.createDataFrame([(f"{word} cab {word} x1",), (None,)], "text string"))
    assert counts == {"^^a": 1, "^ab": 1, "aba": 39, "bab": 39, "ab$": 2, "^^c": 1, "^ca": 1, "cab": 1}


def test_models_tell_held_out_documents_apart(spark, data_root):
    tables = [spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels")]
    for score, label in ((quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        got = score(*tables).where("held_out").join(tables[1], "doc_id").where(f"{label} is not null").toPandas()
        ranks, bad = got["score"].rank(), got[label] == 1
        auc = (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
        assert bad.sum() >= 5 and auc > 0.9, label


def test_operators_accept_empty_tables(spark, docs, labels):
    none, no_labels = docs.limit(0), labels.limit(0)
    for got in (simhash.near_duplicates(none), bpe.token_digests(none), credentials.scan_secrets(none),
                host_rules.judge_hosts(none), mixing.mix_sources(none), hilbert.hilbert_shards(none),
                imatch.compare_edited(none), quality.score_quality(none, no_labels),
                toxicity.score_toxicity(none, no_labels)):
        assert got.count() == 0


def test_one_document_stays_per_group_whatever_its_id(spark):
    text = lambda k: " ".join(f"{w}{k}" for w in PROSE.split())
    ids = [None, None, None, 7, 7, 7, 8, 9, None, 7]
    texts = [text(k) for k in (0, 1, 2, 3, 4, 5, 5, 6, 6, 3)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in zip(ids, texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == sorted(
        (str(i), text(k)) for i, k in ((None, 0), (None, 1), (None, 2), (7, 3), (7, 4), (7, 5), (9, 6)))


def test_pipeline_stages_on_odd_rows(spark, docs, labels, scratch):
    labels.write.parquet(f"{scratch}/labels.parquet")
    at = docs
    for name, stage in corpus_pipeline.STAGES:
        at = stage(spark, at, scratch)
        if name != "encoding":
            assert at.columns == list(corpus_pipeline.COLUMNS), name
    assert at.count() > 0
