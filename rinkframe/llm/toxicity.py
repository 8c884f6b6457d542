"""Toxic documents by a subsequence string kernel and a support vector machine.

Two words are alike in the measure in which they share subsequences of three to five
characters, with one gap allowed at half the weight (their beginnings and ends count as
characters).  So ``id.iot`` or ``idiiot`` stay close to ``idiot``.  A sentence is as
toxic as its most toxic word, and a document as its most toxic sentence.  Single
characters in a row (``i d i o t``) are read as one word as well.

Labels say which documents are toxic, not by which words.  So each toxic
sentence is trained on through its witness: at first the word that tells toxic documents
from clean ones best, in further rounds the one that the machine scores highest.  Clean
sentences give words of all kinds, and in each round those that wrongly score high.  Nystroem landmarks make the
kernel machine linear, and its weights are folded back into one weight for each subsequence,
a table of fixed size that goes to the workers.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkframe.llm.workers import tidy

# Positions of three to five characters in a row or with one other between them.
DECAY = 0.5
PATTERNS = [(tuple(range(n)), 1.0) for n in (3, 4, 5)] + [
    (tuple(i + (i >= gap) for i in range(n)), DECAY) for n in (3, 4, 5) for gap in range(1, n)]
SLOTS = 1 << 20
SPACED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of words of one length: their indices, the slots of their
    subsequences, and the weights, scaled so that each word's vector has length 1."""
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word), []).append(i)
    for length, own in by_length.items():
        step = max(1, 2_000_000 // (length + 2))
        for at in range(0, len(own), step):
            index = own[at:at + step]
            text = "".join(f"\x02{words[i]}\x03" for i in index)
            codes = np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(index), length + 2).astype(np.uint64)
            slots, weights = [], []
            for places, weight in PATTERNS:
                n = codes.shape[1] - places[-1]
                if n > 0:
                    key = np.full((len(index), n), len(places), np.uint64)
                    for place in places:
                        key = (key + codes[:, place:place + n]) * np.uint64(0x9E3779B97F4A7C15)
                        key ^= key >> np.uint64(29)
                    slots.append((key >> np.uint64(44)).astype(np.int32))
                    weights.append(np.full(n, weight, np.float32))
            if not slots:
                continue
            slot = np.concatenate(slots, 1)
            weight = np.broadcast_to(np.concatenate(weights), slot.shape)
            # Equal subsequences of a word add up before its length is taken.
            order = np.argsort(slot, 1)
            slot = np.take_along_axis(slot, order, 1)
            weight = np.take_along_axis(weight, order, 1)
            new = np.ones(slot.shape, bool)
            new[:, 1:] = slot[:, 1:] != slot[:, :-1]
            sums = np.add.reduceat(weight.ravel(), np.flatnonzero(new.ravel()))
            merged = np.zeros(slot.shape, np.float32)
            merged[new] = sums
            yield np.array(index), slot, merged / np.sqrt((merged ** 2).sum(1, keepdims=True))


def word_scores(words: list[str], table: np.ndarray) -> np.ndarray:
    """The machine's value for each word; words of no letters score lowest."""
    out = np.full(len(words), -1.0, np.float32)
    for index, slot, weight in subsequences(words):
        out[index] = (table[slot] * weight).sum(1)
    return out


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Similarity of each word to each landmark."""
    parts = [(index, slot, weight) for index, slot, weight in subsequences(landmarks)]
    used = np.unique(np.concatenate([slot.ravel() for _, slot, _ in parts]))
    row = np.zeros(SLOTS, np.int32)
    row[used] = np.arange(1, len(used) + 1)
    columns = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    for index, slot, weight in parts:
        np.add.at(columns, (row[slot], index[:, None]), weight)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for index, slot, weight in subsequences(words):
        for at in range(0, len(index), 200):
            part = slice(at, at + 200)
            out[index[part]] = np.einsum("wf,wfl->wl", weight[part], columns[row[slot[part]]])
    return out


def _fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps;
    both classes weigh the same.  The last weight is the offset."""
    x = np.hstack([features, np.ones((len(features), 1))])
    share = np.where(labels > 0, 0.5 / max(1, (labels > 0).sum()), 0.5 / max(1, (labels < 0).sum()))
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-8
    for _ in range(50):
        near = labels * (x @ w) < 1
        own = x[near] * share[near, None]
        new = np.linalg.solve(own.T @ x[near] + ridge, own.T @ labels[near])
        if np.abs(new - w).max() < 1e-7:
            break
        w = new
    return w


def words_of(text: str) -> set[str]:
    """Distinct words in lower case, and runs of single characters as words."""
    low = text.lower()
    words = set(low.split())
    words.update(run.replace(" ", "") for run in SPACED.findall(low))
    return words


def letters(word: str) -> str:
    """The letters and digits of a word."""
    return word if word.isalnum() else "".join(filter(str.isalnum, word))


class ToxicWords:
    """The trained weights, one for each slot of subsequences, and the slope and offset that turn a
    document's highest value into a probability."""

    def __init__(self, table: np.ndarray, slope: float, offset: float):
        self.table, self.slope, self.offset = table, slope, offset
        self._known: dict[str, float] = {}

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if len(self._known) > 1_000_000:
            self._known.clear()
        known = self._known
        words = [words_of(text or "") for text in texts]
        new = list(set().union(*words).difference(known)) if words else []
        known.update(zip(new, word_scores([letters(word) for word in new], self.table).tolist()))
        highest = np.array([max(map(known.__getitem__, own), default=-1.0) for own in words])
        return 1 / (1 + np.exp(-np.clip(self.slope * highest + self.offset, -50, 50)))


def first_copies(words: list[set[str]]) -> list[bool]:
    """False for documents that look like copies of earlier ones: any word of a
    copied text would seem to tell toxic documents from clean ones.  Two
    documents count as copies if they agree in a pair of minimum hashes."""
    seen: set[tuple] = set()
    out = []
    for own in words:
        codes = np.array([zlib.crc32(word.encode()) for word in own] or [0], np.uint64)
        least = [int(((codes * np.uint64(2 * k + 0x9E3779B1)) & np.uint64(0xFFFFFFFF)).min()) for k in range(1, 9)]
        pairs = [(k, least[k], least[k + 1]) for k in range(0, 8, 2)]
        out.append(not any(pair in seen for pair in pairs))
        seen.update(pairs)
    return out


def train(texts: list[str], toxic: list[bool], landmarks: int = 200, rounds: int = 4, seed: int = 7) -> ToxicWords:
    """Fit on whole labelled texts.  With one class only, every score is that class's share."""
    labels = np.array(toxic, bool)
    if not labels.any() or labels.all():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return ToxicWords(np.zeros(SLOTS, np.float32), 0.0, float(np.log(share / (1 - share))))
    words = [{w for word in words_of(text) if len(w := letters(word)) > 1} for text in texts]
    bad, good = Counter(), Counter()
    single = first_copies(words)
    for own, is_toxic, counts in zip(words, labels, single):
        if counts or not is_toxic:
            (bad if is_toxic else good).update(own)
    rate = labels.sum() / (~labels).sum()
    odds = {w: np.log((n + 0.05) / (good[w] * rate + 1)) for w, n in bad.items()}
    suspects = [[w for w in own if not good[w]] or list(own)
                for own, is_toxic, counts in zip(words, labels, single)
                if is_toxic and own and counts]
    witnesses = sorted({max(own, key=lambda w: (odds[w], w)) for own in suspects})
    # Words of a single toxic document say little until others have shown what to look for.
    witnesses = [w for w in witnesses if bad[w] > 1] or witnesses
    rng = np.random.default_rng(seed)
    clean = sorted(good)
    clean = [clean[i] for i in rng.permutation(len(clean))]
    against = clean[:2000] + [w for w, _ in good.most_common(500)]
    table = np.zeros(SLOTS, np.float32)
    for _ in range(rounds):
        half = landmarks // 2
        chosen = [w for w, _ in Counter({w: bad[w] for w in witnesses}).most_common(half)] + against[-half:]
        chosen = list(dict.fromkeys(chosen))
        values, vectors = np.linalg.eigh(_kernel(chosen, chosen).astype(float))
        keep = values > 1e-4
        root = vectors[:, keep] / np.sqrt(values[keep])
        both = witnesses + against
        weights = _fit(_kernel(both, chosen) @ root, np.where(np.arange(len(both)) < len(witnesses), 1.0, -1.0))
        back = root @ weights[:-1]
        table[:] = 0
        for index, slot, weight in subsequences(chosen):
            np.add.at(table, slot.ravel(), (weight * back[index][:, None]).ravel().astype(np.float32))
        value = dict(zip(every := list(bad), word_scores(every, table).tolist()))
        witnesses = sorted({max(own, key=lambda w: (value[w], w)) for own in suspects})
        found = word_scores(clean, table)
        against = list(dict.fromkeys(against + [clean[i] for i in np.argsort(-found)[:300]]))
    # A document's probability from its highest word, by logistic regression.
    known = dict(zip(every := list(set().union(*words)), word_scores(every, table).tolist()))
    highest = np.array([max((known[w] for w in own), default=-1.0) for own in words])
    x, y = np.stack([highest, np.ones(len(highest))], 1), labels.astype(float)
    line = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (y - p) - 1e-2 * line)
        line = line + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return ToxicWords(table, float(line[0]), float(line[1]))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_labelled: int = 2_000,
    doc_id: str = "doc_id", text: str = "text",
) -> ToxicWords:
    """Train on up to ``max_labelled`` toxic and as many clean rows of ``labels``
    (``doc_id, toxic``), chosen by a hash of the id among those that ``usable`` (a condition on
    ``doc_id``) admits.  Their whole texts come to the driver, so that number bounds the memory."""
    rows = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    rows = rows if usable is None else rows.where(usable)
    rows = rows.groupBy(F.col("doc_id").alias(doc_id)).agg(F.max("toxic").alias("toxic"))
    order = (F.xxhash64(doc_id), doc_id)
    chosen = rows.where("toxic = 1").orderBy(*order).limit(max_labelled).unionByName(
        rows.where("toxic = 0").orderBy(*order).limit(max_labelled))
    # Two bounded sets of ids, hence safe to broadcast.
    found = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).select(text, "toxic", doc_id)
    known = sorted((row[2], row[0] or "", row[1] == 1) for row in found.toLocalIterator())
    return train([text for _, text, _ in known], [toxic for _, _, toxic in known])


def score_toxicity(docs: DataFrame, model: ToxicWords, text: str = "text", keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """The columns ``keep`` of each row of ``docs`` as the struct ``row``, with ``score``
    from 0 to 1.

    Whole texts are scored where they are read; a null text counts as empty."""
    whole = docs.select(F.struct(*keep).alias("row"))
    fields = whole.schema["row"].dataType.names
    within = fields.index(text) if fields.count(text) == 1 else None
    if within is None:
        whole = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((model.table, model.slope, model.offset))
    schema = whole.select("row").schema.add("score", "double")

    @tidy
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicWords(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(1) if within is None else part.column(0).field(within)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(own.scores(texts.to_pylist()), pa.float64())], schema.names)

    return whole.mapInArrow(score, schema)
