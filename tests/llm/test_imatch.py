"""I-Match fingerprints: edited texts stay recognisable, unrelated ones do not, odd rows keep their place."""

import hashlib
import random

from ledgerline.llm import imatch


def edited(own, following):
    half = len(own) // 2
    return own[:len(own) - half] + following[:half]


def test_half_edited_texts_are_recognised_and_the_next_document_is_not(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = imatch.compare_edited(docs).where("n_chars > 200").toPandas()
    assert (got.near_edited > 0).mean() >= 0.9
    assert (got.near_next > 0).mean() < 0.1
    assert got.near_next.mean() < 0.01


def test_missing_and_repeated_ids_follow_each_other(spark):
    """Made-up texts: most rows lack an id or share one."""
    draw = random.Random(3)
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, f"text {i} " + "x" * draw.randrange(40)) for i in range(300)]
    rows += [(7, None), (-5, "below"), (-(1 << 63), "lowest")]
    docs = spark.createDataFrame([(*r, 1, "f") for r in rows], "doc_id long, text string, row int, fingerprint string")
    chain = imatch.with_next(docs.selectExpr("doc_id", "coalesce(text, '') text")).collect()
    assert sorted((str(r.doc_id), r.text) for r in chain) == sorted((str(i), t or "") for i, t in rows)
    # Following the texts from one to the next visits every row once, by descending id.
    after = {r.text: r for r in chain}
    ids, at = [], next(r for r in chain if r.doc_id == 299)
    for _ in rows:
        ids.append(at.doc_id)
        at = after[at.next_text]
    known = sorted((i for i, _ in rows if i is not None), reverse=True)
    assert at.doc_id == 299 and ids == known + [None] * (len(rows) - len(known))


def test_equal_texts_have_equal_fingerprints_and_odd_tables_pass(spark):
    schema = "doc_id long, text string"
    rows = [(1, "a b c"), (2, "a b c"), (3, None), (4, ""), (4, ""), (5, "a b d " * 5000), (None, "a b c")]
    got = imatch.compare_edited(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == len(rows)
    assert len({r.fingerprint for r in got if r.n_chars == 5}) == 1
    assert len({r.fingerprint for r in got}) == 3
    assert all(r.near_edited == 1 for r in got if r.n_chars == 0)
    alone = imatch.compare_edited(spark.createDataFrame([(9, "only one")], schema)).first()
    assert alone.edited_sha256 == hashlib.sha256(edited("only one", "only one").encode()).hexdigest()
    assert alone.near_next == 1
    assert imatch.compare_edited(spark.createDataFrame([], schema)).count() == 0
