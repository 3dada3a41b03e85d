"""Toxicity of texts, read through leetspeak, spacing and repeated letters."""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import let, words
from ledgerline.llm.labelled import SAMPLE_ROWS, held_out, training_labels

#: Letters that a symbol may stand for.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
#: Letters of the model that restores disguised words.
LETTER = "a-zß-öø-ÿ"
#: Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
#: Accents and vowel signs that follow a letter.
MARKS = "".join(c for c in map(chr, range(0x300, 0x10000)) if unicodedata.category(c)[0] == "M")
#: Words with symbols among letters, with a letter three times in a row, and letters set apart.
ODD = re.compile(rf"(?<![\w@$])(?:[{LETTER}](?:[ ._*-][{LETTER}0134578@$!]){{2,}}(?![\w@$])"
                 rf"|(?>[{LETTER}0134578@$!]*(?:[{LETTER}][0134578@$!]+[{LETTER}]|([{LETTER}])\1\1)"
                 rf"[{LETTER}0134578@$!]*)(?![^\W\d_]))")
#: Runs of letters of any other script, and of those without spaces.
WORD = re.compile(rf"[^\W\d_{UNSPACED}]+(?:[{MARKS}]+[^\W\d_{UNSPACED}]*)*")
RUN = re.compile(rf"[{UNSPACED}]+")
PREFIXES = (4, 5, 6)
#: Hash values of word traits.
TRAITS = 1 << 22


def letter_counts(docs: DataFrame) -> dict[str, int]:
    """How many distinct words of all texts hold each run of three letters, with ^ and $ at the ends.

    Only Latin letters count, so the table is bounded by the alphabet.
    """
    tokens = (docs.select(F.explode(words(F.lower("text"))).alias("w")).distinct()
              .where(F.col("w").rlike(rf"^[{LETTER}]+$")))
    # Letters are taken apart once, so that a word of any length costs no more per letter.
    letters = F.split(F.concat(F.lit("^^"), "w", F.lit("$")), "(?!^)(?!$)")
    runs = tokens.select(F.explode(let(letters, lambda c: F.transform(
        F.slice(c, 3, F.size(c)), lambda last, i: F.concat(F.get(c, i), F.get(c, i + 1), last)))).alias("g"))
    return {r.g: r.n for r in runs.groupBy("g").agg(F.count("*").alias("n")).collect()}


def reader(counts: dict[str, int]) -> Callable[[str], str]:
    """A function that gives the likeliest plain reading of an odd span."""
    context: dict[str, int] = {}
    for g, n in counts.items():
        context[g[:2]] = context.get(g[:2], 0) + n

    def cost(a: str, c: str) -> float:
        return -math.log((counts.get(a + c, 0) + 0.1) / (context.get(a, 0) + 5))

    def read(span: str) -> str:
        apart = len(span) > 2 and all(c in " ._*-" for c in span[1::2])
        symbols = span[::2] if apart else span
        runs = [m[0] for m in re.finditer(r"(.)\1*", symbols, re.S)]
        paths = {"^^": (0.0, "")}
        for run in runs:
            step: dict[str, tuple[float, str]] = {}
            for state, (so_far, out) in paths.items():
                for letter in LEET.get(run[0], run[0]):
                    for times in (1, 2)[:len(run)]:
                        s, total = state, so_far + 0.5 * (len(run) != times)
                        for _ in range(times):
                            total, s = total + cost(s, letter), s[1] + letter
                        if total < step.get(s, (math.inf,))[0]:
                            step[s] = (total, out + letter * times)
            paths = step
        best, text = min((t + cost(s, "$"), out) for s, (t, out) in paths.items())
        if apart:  # or each letter is a word of its own
            single = sum(cost("^^", c) + cost("^" + c, "$") for c in symbols)
            return span if single < best else text
        return text

    return read


def restored_words(text: str | None, read: Callable[[str], str]) -> set[str]:
    """Distinct words of the restored text; a null text has none.

    Scripts without spaces give each pair of neighbouring characters, and the last one.
    """
    plain = ODD.sub(lambda m: f" {read(m[0])} ", (text or "").lower())
    found = set(WORD.findall(plain))
    if not plain.isascii():
        found.update(run[i:i + 2] for run in RUN.findall(plain) for i in range(len(run)))
    return found


def traits(word: str) -> list[int]:
    """Hashes of the word and of its first letters; -1 where the word is too short."""
    parts = [word + "$", *(word[:n] if len(word) >= n else "" for n in PREFIXES)]
    return [zlib.crc32(t.encode()) % TRAITS if t else -1 for t in parts]


def word_weights(found: set[str], weights: dict[int, float], known: dict[str, float]) -> list[float]:
    """The weight of each word, that of its strongest trait; ``known`` keeps them between texts."""
    out = []
    for w in found:
        v = known.get(w)
        if v is None:
            v = max((weights.get(t, 0.0) for t in traits(w)), default=0.0)
            if len(known) < 1_000_000:
                known[w] = v
        out.append(v)
    return out


def figures(of_words: list[float]) -> list[float]:
    """What the weights of a text's distinct words come to: sum, most, mean and size."""
    n, total = len(of_words), float(sum(of_words))
    return [total, float(max(of_words, default=0.0)), total / math.sqrt(n + 1), math.log1p(n), 1.0]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1])
        w += np.linalg.solve(h, x.T @ (y - p) - 0.01 * w)
    return w


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> dict:
    """Letter counts of all texts, word weights and calibration from at most ``rows`` labelled texts."""
    counts = letter_counts(docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(training_labels(labels, "toxic", rows)), "doc_id")

    def run(batches):
        read = reader(counts)
        for pdf in batches:
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "y": pdf["y"],
                                "traits": [np.array([t for w in sorted(restored_words(x, read)) for t in traits(w)],
                                                    np.int32).tobytes() for x in pdf["text"]]})

    got = sample.mapInPandas(run, "doc_id long, y int, traits binary").orderBy("doc_id").toPandas()
    y = got["y"].to_numpy(int)
    fold = np.arange(len(got)) % 4

    def weigh(use: np.ndarray) -> np.ndarray:
        seen = np.zeros((2, TRAITS + 1), np.float32)
        for t, label in zip(got["traits"][use], y[use]):
            seen[label, np.unique(np.frombuffer(t, np.int32))] += 1
        bad, good = max(1, int(y[use].sum())), max(1, int((1 - y[use]).sum()))
        odds = np.log((seen[1] + 0.1) / bad) - np.log((seen[0] + 1) / good)
        odds[(seen[1] < 4) | (odds <= 1.5)] = 0
        odds[-1] = 0  # what is too short
        return odds

    if len(set(y)) < 2:
        return {"counts": counts, "weights": {}, "by": [0, 0, 0, 0, -5.0 if not y.sum() else 5.0]}
    # Each quarter is measured with weights from the others, as unseen texts will be.
    x = np.zeros((len(got), 5))
    for k in range(4):
        weights = weigh(fold != k)
        for i in np.flatnonzero(fold == k):
            own = np.frombuffer(got["traits"].iloc[i], np.int32).reshape(-1, 1 + len(PREFIXES))
            x[i] = figures(weights[own].max(axis=1).tolist())
    weights = weigh(fold >= 0)
    return {"counts": counts, "weights": {int(t): float(weights[t]) for t in np.flatnonzero(weights)},
            "by": _logistic(x, y).tolist()}


def toxic_score(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS):
    """A function from a text column to its toxicity from 0 to 1."""
    box = docs.sparkSession.sparkContext.broadcast(train(docs, labels, rows))

    def run(batches):
        model, known = box.value, {}
        read, by = reader(model["counts"]), np.array(model["by"])
        for texts in batches:
            x = np.array([figures(word_weights(restored_words(t, read), model["weights"], known)) for t in texts]).reshape(-1, 5)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ by, -30, 30))))

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "double")


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, held_out, score and predicted (score of 0.7 or more) of every row of (doc_id, text).

    Null and empty texts get the score of a text without words. Other columns are ignored.
    """
    score = toxic_score(docs, labels, rows)
    return (docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
