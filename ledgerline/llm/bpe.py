"""Byte-level BPE over a corpus: each distinct word is encoded once.

Texts are split into words and packed into blocks: a list of the block's distinct
words, and each text as positions in that list. Only the word lists travel: they
are shuffled by word, each word is encoded once, and the ids go back to their
block. The packed texts are stored in buckets by block, so they are not shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid

import numpy as np
import pandas as pd
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir

#: Split pattern of the rank files; white space as Unicode defines it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(
    r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
#: Characters of text after which a block is closed.
BLOCK_CHARS = 32_000_000
#: Words of text put together at a time.
CHUNK_WORDS = 1_000_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a rank file; by default the one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}


def pack(codes: np.ndarray) -> bytes:
    """Word positions compressed byte plane by byte plane, which suits small numbers."""
    return zstandard.compress(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _blocks(batches):
    """Pack documents into blocks; a block's words are listed from the most frequent down."""
    part, block = None, 0
    size, ids, counts, seen, codes = 0, [], [], {}, []

    def packed():
        flat = np.concatenate(codes)
        order = np.argsort(-np.bincount(flat, minlength=len(seen)), kind="stable")
        place = np.empty(len(seen), np.uint32)
        place[order] = np.arange(len(seen), dtype=np.uint32)
        found = list(seen)
        return pd.DataFrame({"block": [part << 32 | block], "doc_ids": [[i or 0 for i in ids]],
                             "named": [[i is not None for i in ids]], "counts": [counts],
                             "codes": [pack(place[flat])], "words": [[found[i] for i in order]]})

    for pdf in batches:
        for doc, text, part in zip(pdf["doc_id"], pdf["text"], pdf["part"]):
            found = PIECES.findall(text or "")
            ids.append(None if doc is None else int(doc))
            counts.append(len(found))
            codes.append(np.fromiter((seen.setdefault(w, len(seen)) for w in found), np.uint32, len(found)))
            size += len(text or "")
            if size >= BLOCK_CHARS:
                yield packed()
                block, size, ids, counts, seen, codes = block + 1, 0, [], [], {}, []
    if ids:
        yield packed()


def bucketed(df: DataFrame, key: str) -> DataFrame:
    """``df`` stored in the shared folder in buckets by ``key``: later joins on it move only the other side.

    The table's name is given up at once; its files stay, as those of a checkpoint do.
    """
    spark = df.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.bucketBy(buckets, key).option("compression", "zstd")
     .option("path", new_run_dir(spark, name)).saveAsTable(name))
    table = spark.table(name)
    table.schema  # resolves the files before the name goes
    spark.sql(f"DROP TABLE {name}")
    return table


def encode_words(uses: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(block, at, sizes, ids) for (block, at, word): equal words meet in one task and are encoded once.

    Each row packs the places of some of a block's words, how many ids each has, and these ids.
    """
    box = uses.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary

    def packed(held):
        block, at, sizes, ids = (np.concatenate(part) for part in zip(*held))
        order = np.argsort(block, kind="stable")
        starts, found = np.cumsum(sizes) - sizes, {"block": [], "at": [], "sizes": [], "ids": []}
        for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            values = block[rows[0]], pack(at[rows]), pack(sizes[rows]), pack(gather(ids, starts[rows], sizes[rows]))
            for column, value in zip(found.values(), values):
                column.append(value)
        return pd.DataFrame(found)

    def run(batches):
        bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=box.value, special_tokens={})
        last, ids, held = None, [], []
        for pdf in batches:
            sizes, flat = np.empty(len(pdf), np.int64), []
            for i, word in enumerate(pdf["word"]):
                if word != last:
                    last, ids = word, bpe.encode_ordinary(word)
                sizes[i] = len(ids)
                flat += ids
            held.append((pdf["block"].to_numpy(), pdf["at"].to_numpy(), sizes, np.array(flat, np.int64)))
            if sum(len(h[0]) for h in held) >= CHUNK_WORDS:
                yield packed(held)
                held = []
        if sum(len(h[0]) for h in held):
            yield packed(held)

    return (uses.repartition("word").sortWithinPartitions("word")
            .mapInPandas(run, "block long, at binary, sizes binary, ids binary"))


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs values[start:start + size], one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + sizes, sizes)]


def _runs(pieces: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    return b"".join(pieces), np.cumsum(sizes) - sizes, sizes


def _texts(batches, tokens):
    """(doc_ids, ids, decoded) of some documents at a time, from blocks with their words' ids."""
    token_bytes, token_at, token_size = tokens
    token_bytes = np.frombuffer(token_bytes, np.uint8)
    for pdf in batches:
        for r in pdf.itertuples():
            places, sizes, word_ids = (
                np.concatenate([np.empty(0, np.uint32), *(unpack(f[name]) for f in (() if r.found is None else r.found))])
                for name in ("at", "sizes", "ids"))
            at, size = np.empty(len(places), np.int64), np.empty(len(places), np.int64)
            size[places] = sizes
            at[places] = np.cumsum(sizes, dtype=np.int64) - sizes
            codes, ends = unpack(r.codes), np.cumsum(r.counts, dtype=np.int64)
            docs = pd.array(r.doc_ids, "Int64")
            docs[~np.asarray(r.named, bool)] = pd.NA
            first = 0
            while first < len(ends):
                done = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + CHUNK_WORDS, "right")))
                ids, decoded = [], []
                for i in range(first, last):
                    c = codes[ends[i] - r.counts[i]:ends[i]]
                    ids.append(gather(word_ids, at[c], size[c]))
                    decoded.append(gather(token_bytes, token_at[ids[-1]], token_size[ids[-1]]).tobytes())
                yield docs[first:last], [t.astype("<u4").tobytes() for t in ids], decoded
                first = last


def _whole(doc_ids, ids, decoded) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": doc_ids, "ids": ids, "decoded": decoded})


def encode_documents(docs: DataFrame, ranks_path: str | None = None, output=_whole,
                     schema: str = "doc_id long, ids binary, decoded binary") -> DataFrame:
    """Token ids (little-endian unsigned 32-bit) and the bytes they decode to, per row.

    The ids of a text are those of its words in order; its bytes are looked up
    id by id in the table of token bytes, which every task holds. Null and empty
    texts have no ids; columns but doc_id and text are ignored.
    """
    ranks = read_ranks(ranks_path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    tokens = docs.sparkSession.sparkContext.broadcast(_runs(table))
    blocks = bucketed(docs.select(F.col("doc_id").cast("string"), "text", F.spark_partition_id().cast("long").alias("part"))
                      .mapInPandas(_blocks, "block long, doc_ids array<long>, named array<boolean>, "
                                   "counts array<int>, codes binary, words array<string>"), "block")
    uses = blocks.select("block", F.posexplode("words").alias("at", "word"))
    lists = encode_words(uses, ranks).groupBy("block").agg(
        F.collect_list(F.struct("at", "sizes", "ids")).alias("found"))

    def run(batches):
        for part in _texts(batches, tokens.value):
            yield output(*part)

    return (blocks.drop("words").join(lists.hint("shuffle_merge"), "block", "left")
            .mapInPandas(run, schema))


def _digests(doc_ids, ids, decoded) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": doc_ids, "n_tokens": [len(x) // 4 for x in ids],
                         "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                         "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in decoded]})


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded bytes, per row of ``docs``."""
    return encode_documents(docs, ranks_path, _digests,
                            "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
