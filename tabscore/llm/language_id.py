"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (three- and four-byte
pieces of its words), and a linear softmax over that average names the language.
Both layers are trained by stochastic gradient descent in NumPy on a bounded sample of
labelled texts, whose subword counts the executors take from the whole texts. One task
trains on them and hands back the model, in which the two layers have collapsed into one
table of scores per subword.

Scores are calibrated on texts kept out of the training, by a temperature that makes them
probabilities. They only weigh the languages against each other, so a text in none of them
can score high. Each language therefore also knows how common its subwords are, and a text
is rejected if its score, or how familiar its subwords are to its language, lies below
what all but a small share of right answers of its length reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.session import read_table

#: Training and calibration texts taken of each language.
SAMPLE_PER_LANGUAGE = 500
#: Share of rightly labelled texts that each rejection threshold may cost.
REJECTED_SHARE = 0.001
UNDETERMINED = "und"

_BUCKET_BITS = 16
_DIMENSIONS = 16
_EPOCHS = 8
_RATE = 8.0
_BLOCK = 1 << 20
#: Lengths in characters of the excerpts that calibrate short texts.
_EXCERPTS = (8, 32, 128, 512)
_LETTER = regex.compile(r"\p{L}")
#: Bytes below 128 that are no letters end a word.
_WORDS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's subwords, in blocks of bounded size."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass").translate(_WORDS) + b"  ", np.uint8)
    for at in range(0, len(data) - 3, _BLOCK):
        x = data[at:at + _BLOCK + 3].astype(np.uint32)
        inner = (x[1:-2] != 32)
        three = x[:-3] | x[1:-2] << 8 | x[2:-1] << 16
        four = (three | x[3:] << 24)[inner & (x[2:-1] != 32)]
        for piece, factor in ((three[inner], 2654435761), (four, 2246822519)):
            yield (piece * np.uint32(factor)) >> np.uint32(32 - _BUCKET_BITS)


def excerpts(text: str) -> list[np.ndarray]:
    """Buckets of short pieces from three places of the text, cut between words if it has
    spaces there."""
    found = []
    for length in _EXCERPTS:
        for quarter in (1, 2, 3) if len(text) > 4 * length else ():
            start = len(text) * quarter // 4
            start = text.find(" ", start, start + 64) + 1 or start
            end = text.find(" ", start + length, start + length + 64)
            buckets = np.concatenate([*subwords(text[start:end if end > 0 else start + length]), np.zeros(0, np.uint32)])
            if len(buckets):
                found.append(buckets)
    return found


@dataclass(frozen=True)
class Limits:
    """The least ``score`` and ``familiarity`` of texts from each number of subwords on."""

    subwords: np.ndarray
    score: np.ndarray
    familiarity: np.ndarray

    def reject(self, n: int, score: float, familiarity: float) -> bool:
        i = max(0, int(np.searchsorted(self.subwords, n, "right")) - 1)
        return bool(score < self.score[i] or familiarity < self.familiarity[i])


@dataclass(frozen=True)
class LanguageModel:
    """Scores and familiarity per subword bucket and language, with the calibration."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    familiar: np.ndarray
    temperature: float = 1.0
    limits: Limits | None = None

    @cached_property
    def columns(self) -> list[np.ndarray]:
        return [np.ascontiguousarray(column) for column in np.concatenate([self.table, self.familiar], 1).T]

    def measures(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Probability of each language, familiarity to each, and the number of subwords."""
        total, n = np.zeros(2 * len(self.languages)), 0
        for found in subwords(text):
            found = found.astype(np.intp)
            total += [column.take(found).sum(dtype=np.float64) for column in self.columns]
            n += len(found)
        scores, familiarity = np.split(total / max(n, 1), 2)
        return _softmax((scores + self.bias) / self.temperature), familiarity, n

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability and whether to reject the text. A NULL text
        and one without any letter are undetermined, with score 0, and rejected. A model
        that knows no language finds all texts undetermined and rejects no others."""
        lettered = text is not None and _LETTER.search(text) is not None
        if not lettered or not self.languages:
            return UNDETERMINED, 0.0, not lettered
        p, familiarity, n = self.measures(text)
        best = int(p.argmax())
        rejected = self.limits is not None and self.limits.reject(n, p[best], familiarity[best])
        return self.languages[best], float(p[best]), rejected


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


#: Language number, buckets and their counts of a text, and the buckets of its excerpts.
Sample = tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]


def train(used: list[Sample], held: list[Sample], languages: list[str], seed: int = 7) -> LanguageModel:
    """Fit to ``used`` by stochastic gradient descent and calibrate on ``held``. Equal
    samples in equal order give equal models."""
    rng = np.random.default_rng(seed)
    k = len(languages)
    embeddings = rng.normal(0, 0.1, (1 << _BUCKET_BITS, _DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (_DIMENSIONS, k)).astype(np.float32)
    bias = np.zeros(k, np.float32)
    steps, step = _EPOCHS * max(1, len(used)), 0
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(used)):
            label, buckets, counts, _ = used[i]
            if not len(buckets):
                continue
            rate = np.float32(_RATE * (1 - step / steps))
            share = (counts / counts.sum()).astype(np.float32)
            hidden = share @ embeddings[buckets]
            error = _softmax(hidden @ weights + bias)
            error[label] -= 1
            back = weights @ error
            weights -= rate * 0.1 * np.outer(hidden, error)
            bias -= rate * np.float32(0.01) * error
            embeddings[buckets] -= rate * share[:, None] * back
            step += 1
    common = np.full((1 << _BUCKET_BITS, k), 0.5)
    for label, buckets, counts, _ in used:
        common[buckets, label] += counts
    familiar = np.log(common / common.sum(0)).astype(np.float32)
    return _calibrated(LanguageModel(languages, embeddings @ weights, bias, familiar), held)


def _calibrated(model: LanguageModel, held: list[Sample]) -> LanguageModel:
    held = [s for s in held if len(s[1])]
    if not held:
        return model
    label = np.array([s[0] for s in held])
    logits = np.array([(c / c.sum()) @ model.table[b] + model.bias for _, b, c, _ in held], np.float64)
    at = np.arange(len(label))
    choices = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[at, label] + 1e-12).mean() for t in choices]
    temperature = float(choices[int(np.argmin(loss))])
    # Languages differ in how varied their subwords are: each is measured from its usual
    # familiarity. One without texts here has no usual one, and all texts are familiar to it.
    own = np.array([(c / c.sum()) @ model.familiar[b, k] for k, b, c, _ in held])
    usual = np.array([np.median(own[label == k]) if (label == k).any() else model.familiar[:, k].min() for k in range(len(model.languages))])
    familiar = (model.familiar - usual).astype(np.float32)
    pieces = [(k, int(c.sum()), (c / c.sum()) @ model.table[b], (c / c.sum()) @ familiar[b, k]) for k, b, c, _ in held]
    pieces += [(k, len(b), model.table[b].mean(0), familiar[b, k].mean()) for k, _, _, short in held for b in short]
    p = _softmax((np.array([x[2] for x in pieces], np.float64) + model.bias) / temperature)
    right = np.flatnonzero(p.argmax(1) == [x[0] for x in pieces])
    limits = _limits(np.array([pieces[i][1] for i in right]), p[right].max(1), np.array([pieces[i][3] for i in right])) if len(right) else None
    return LanguageModel(model.languages, model.table, model.bias, familiar, temperature, limits)


def _limits(n: np.ndarray, score: np.ndarray, familiarity: np.ndarray) -> Limits:
    """Thresholds for texts of each length from the right answers next shorter than they,
    as many as it takes to tell the allowed share."""
    order = np.argsort(n, kind="stable")
    n, score, familiarity = n[order], score[order], familiarity[order]
    least = int(1 / REJECTED_SHARE)
    ends = [*range(min(least, len(n)), len(n), least // 4), len(n)]
    low = [[np.quantile(x[max(0, end - least):end], REJECTED_SHARE, method="lower") for end in ends] for x in (score, familiarity)]
    return Limits(n[np.array(ends) - 1], *map(np.array, low))


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, text in enumerate(batch.column("text").to_pylist()):
            counts = sum((np.bincount(b, minlength=1 << _BUCKET_BITS) for b in subwords(text or "")),
                         np.zeros(1 << _BUCKET_BITS, np.int64))
            buckets = np.flatnonzero(counts)
            held = batch.column("held")[i].as_py()
            short = [b.astype(np.int32) for b in excerpts(text or "")] if held else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").slice(i, 1), pa.array([held]), pa.array([buckets.astype(np.int32)]), pa.array([counts[buckets].astype(np.int64)]),
                 pa.array([short], pa.list_(pa.list_(pa.int32())))], ["lang", "held", "buckets", "counts", "excerpts"])


def _samples(batches: Iterator[pa.RecordBatch], languages: list[str]) -> tuple[list[Sample], list[Sample]]:
    """The texts to train on and those to calibrate with, in an order of their own."""
    found = ([], [])
    for batch in batches:
        for lang, held, buckets, counts, short in zip(*batch.columns, strict=True):
            found[held.as_py()].append((languages.index(lang.as_py()), buckets.values.to_numpy(), counts.values.to_numpy(),
                                        [b.values.to_numpy() for b in short]))
    for samples in found:
        samples.sort(key=lambda s: (len(s[1]), s[0], int(s[2].sum()), int(s[1].sum(dtype=np.int64))))
    return found


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language, chosen by the hash of the id
    (of the text where there is none); a fifth of them calibrates the scores.

    Rows with a NULL language are left out, and NULL texts add nothing. The task that
    trains holds the sample's subword counts, at most 2^16 pairs a text; only the model
    reaches Spark's driver. Without labelled rows the model knows no language."""
    rows = labelled.select(F.col(f"`{id_col}`").cast("string").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"),
                           F.col(f"`{lang_col}`").cast("string").alias("lang")).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        nothing = np.zeros((1 << _BUCKET_BITS, 0), np.float32)
        return LanguageModel([], nothing, np.zeros(0, np.float32), nothing)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, per_language / sizes[name]))])
    place = F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text")))
    chosen = rows.where(F.pmod(place, F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = train(*_samples(batches, languages), languages)
        limits = [model.limits.subwords, model.limits.score, model.limits.familiarity] if model.limits else []
        yield pa.RecordBatch.from_arrays(
            [pa.array([np.stack([model.table, model.familiar]).astype("<f4").tobytes()]), pa.array([model.bias.tolist()], pa.list_(pa.float32())), pa.array([model.temperature]),
             pa.array([[x.tolist() for x in limits]], pa.list_(pa.list_(pa.float64())))], ["tables", "bias", "temperature", "limits"])

    counted = chosen.select("lang", "text", (F.pmod(F.shiftright(place, 32), F.lit(5)) == 0).alias("held")).mapInArrow(
        _count_subwords, "lang string, held boolean, buckets array<int>, counts array<long>, excerpts array<array<int>>")
    fitted = counted.repartition(1).mapInArrow(fit, "tables binary, bias array<float>, temperature double, limits array<array<double>>").first()
    table, familiar = np.frombuffer(fitted["tables"], "<f4").reshape(2, -1, len(languages))
    limits = Limits(*map(np.array, fitted["limits"])) if fitted["limits"] else None
    return LanguageModel(languages, table, np.array(fitted["bias"], np.float32), familiar, fitted["temperature"], limits)


def identified(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for a text column."""

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "rejected"])

    return predicted(text.cast("string"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document serves only to measure the predictions, a fifth of all."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with a model that has seen none of the
    held-out documents' labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), identified(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                    F.col("found.rejected").alias("rejected")))
