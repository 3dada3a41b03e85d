"""Shard files hold whole documents and let filters on two columns skip most of them."""

import glob

import pyarrow.parquet as pq

from ledgerline.llm import hilbert


def test_filters_on_two_columns_skip_files(spark, scratch):
    rows = [(i, f"text {i} " * (1 + i % 40), f"l{i % 4}", f"s{i * 7 % 11}", i, "x") for i in range(4000)]
    rows += [(None, None, None, None, None, None), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, slot int, shard string")
    hilbert.write_shards(docs, f"{scratch}/shards", 16)
    back = spark.read.parquet(f"{scratch}/shards")
    columns = [c for c in docs.columns if c != "shard"]
    assert back.columns == [*columns, "shard"]
    assert sorted(map(tuple, back.select(*columns).collect()), key=str) == sorted((r[:5] for r in rows), key=str)
    files = glob.glob(f"{scratch}/shards/shard=*/*.parquet".removeprefix("file:"))
    assert {f.split("shard=")[1].split("/")[0] for f in files} == {str(i) for i in range(16)}

    def may_hold(file, **wanted):
        meta = pq.ParquetFile(file).metadata
        at = {meta.schema.column(i).name: i for i in range(meta.num_columns)}
        stats = [meta.row_group(0).column(at[c]).statistics for c in wanted]
        return all(s.has_min_max and s.min <= v <= s.max for s, v in zip(stats, wanted.values()))

    for lang, source in (("l0", "s3"), ("l3", "s10"), ("l2", "s0")):
        assert 0 < sum(may_hold(f, lang=lang, source=source) for f in files) <= len(files) / 2
