"""Language shares of a text by expectation-maximisation over n-gram likelihoods.

Every language is a distribution over hashed four-byte sequences.  A text is a
mixture of languages; expectation-maximisation finds the shares that explain its
sequences best.  More languages always explain a little more, so a language is
only admitted if the likelihood rises by more than a penalty for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 16
SMOOTHING = 0.5
ROUNDS = 25
#: Neighbouring sequences overlap in three bytes of four, which counts evidence about this often.
OVERLAP = 4.0
UNDETERMINED = "und"

RESULT = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("share", T.DoubleType()),
    T.StructField("languages", T.ArrayType(T.StructType([T.StructField("language", T.StringType()), T.StructField("share", T.DoubleType())]))),
])


def sequence_buckets(text: str) -> np.ndarray:
    """The bucket of every four-byte sequence of a text, in lower case, with spaces around it."""
    raw = np.frombuffer(b"  " + text.lower().encode("utf-8", "replace") + b"  ", np.uint8).astype(np.uint32)
    code = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def train_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Log-probabilities of all sequence buckets per language, from ``text, lang``.

    Rows without a text or language teach nothing.  All rows are counted, in
    the tasks that read them; what reaches the driver are ``BUCKETS`` sums per
    language, however many rows there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                found = sequence_buckets(text)
                if len(found) > BUCKETS // 8:
                    totals[lang] += np.bincount(found, minlength=BUCKETS)
                else:
                    np.add.at(totals[lang], found, 1)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(total[seen])], names=["lang", "bucket", "n"])

    rows = labelled.where("text is not null and lang is not null").select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
    sums = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    langs, buckets, counts = (sums.column(c).to_numpy() for c in ("lang", "bucket", "n"))
    model = {}
    for lang in sorted(set(langs)):
        total = np.full(BUCKETS, SMOOTHING)
        total[buckets[langs == lang]] += counts[langs == lang]
        model[str(lang)] = total / total.sum()
    return model


def mixture(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the rows of ``likelihood`` that fit the counted sequences best, and the fit."""
    shares = np.full(len(likelihood), 1 / len(likelihood))
    if len(likelihood) > 1:
        for _ in range(ROUNDS):
            shares = shares * (likelihood @ (counts / (shares @ likelihood))) / counts.sum()
    return shares, float(counts @ np.log(shares @ likelihood))


def best_mixture(likelihood: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shares over all languages; languages that explain too little have none."""
    order = np.argsort(-(np.log(likelihood) @ counts), kind="stable")
    chosen = [int(order[0])]
    shares, fit = mixture(likelihood[chosen], counts)
    overall, _ = mixture(likelihood, counts)
    for language in np.argsort(-overall, kind="stable"):
        if language in chosen:
            continue
        more, better = mixture(likelihood[[*chosen, language]], counts)
        if (better - fit) / OVERLAP <= np.log(counts.sum()):
            break
        chosen, shares, fit = [*chosen, int(language)], more, better
    out = np.zeros(len(likelihood))
    out[chosen] = shares
    return out


def language_of(text: Column, model: dict[str, np.ndarray]) -> Column:
    """A struct: the main ``language``, its ``share`` of the text, and all ``languages``.

    A null text, a text without any letter, and any text under an empty model are
    ``und`` with share 0.  Of equal shares the language first by name counts.
    """
    names = list(model)
    table = np.array([model[name] for name in names], np.float64)

    @F.arrow_udf(RESULT)
    def detect(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            if not names or text is None or not any(map(str.isalpha, text)):
                out.append({"language": UNDETERMINED, "share": 0.0, "languages": []})
                continue
            buckets, counts = np.unique(sequence_buckets(text), return_counts=True)
            shares = best_mixture(table[:, buckets], counts.astype(np.float64))
            found = [{"language": names[k], "share": float(min(1.0, shares[k]))} for k in np.argsort(-shares, kind="stable") if shares[k] > 0]
            out.append({**found[0], "languages": found})
        return pa.array(out, RESULT_ARROW)

    return detect(text)


RESULT_ARROW = pa.struct([
    ("language", pa.string()), ("share", pa.float64()),
    ("languages", pa.list_(pa.struct([("language", pa.string()), ("share", pa.float64())]))),
])
