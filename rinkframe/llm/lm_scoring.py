"""Language-model scores by deleted interpolation.

The model predicts each word of a text from up to two words before it.  For each
order the maximum-likelihood estimate of the counts is mixed with the estimate of the next lower
order; the weight depends on how often the context was seen.  Weights are learned by
expectation-maximisation on counts of held-out texts, a slice of the training
texts that was left out of the counts.

Each n-gram of the corpus has a count of its own, so what is counted grows with the corpus and is
never sent whole.  Documents are cut into pieces of bounded size.  A piece sends the sorted names
(hashes) of its distinct n-grams, stored as differences, one row for each range of names.  Each range
is summed up on its own, and every piece gets back the counts of the others in the order in which it
asked, without the names.  Words are named by 64 bits; longer n-grams by as many bits as let one
in 65,000 share its name, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkframe.llm.workers import hash_words, tidy
from rinkframe.operators.graph import materialize
from rinkframe.session import new_work_dir

ORDER = 3
BUCKETS = 24
RATIOS = 400
CHUNK_BYTES = 12_000_000
RANGE_BYTES = 8_000_000
SPARE_BITS = 16


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngrams(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order the n-gram that ends at each token, and each token's place in its text.
    A text is a start (place 0), its words in lower case and an end; n-grams don't reach before the start."""
    start = np.ones(1, np.uint64)
    parts = [np.concatenate([start, hash_words([*text.lower().split(), b""])]) for text in texts]
    sizes = np.array([len(part) for part in parts])
    tokens = np.concatenate(parts)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = [_mix(tokens + np.uint64(1))]
    for order in range(2, ORDER + 1):
        before = np.concatenate([grams[-1][:1], grams[-1][:-1]])
        grams.append(_mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens + np.uint64(order)))
    return grams, place


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: high bytes are mostly zero."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, codec="zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


class Piece:
    """The distinct n-grams of some texts: words, then longer ones, each sorted by name.

    ``own`` counts them in the texts that are ``learned``."""

    def __init__(self, texts: list[bytes], learned: np.ndarray, bits: int):
        grams, self.place = ngrams(texts)
        self.starts = np.flatnonzero(self.place == 0)
        weight = np.repeat(learned, np.diff(np.append(self.starts, len(self.place)))).astype(np.float64)
        self.inside = [self.place >= order - 1 for order in range(1, ORDER + 1)]
        longer = np.concatenate([gram[inside] for gram, inside in zip(grams[1:], self.inside[1:])]) >> np.uint64(64 - bits)
        self.names, self.at, self.own = [], [], []
        for found, weights in ((grams[0], weight), (longer, np.concatenate([weight[inside] for inside in self.inside[1:]]))):
            names, at = np.unique(found, return_inverse=True)
            self.names.append(names)
            self.at.append(at)
            self.own.append(np.bincount(at, weights, len(names)).astype(np.int64))

    def counts(self, totals: list[np.ndarray], tokens: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each order the counts of the context and of the n-gram at each token, from those of the distinct ones."""
        longer = np.split(totals[1][self.at[1]], np.cumsum([inside.sum() for inside in self.inside[1:]])[:-1])
        out, context = [], np.full(len(self.place), tokens)
        for inside, found in zip(self.inside, [totals[0][self.at[0]], *longer]):
            count = np.zeros(len(self.place), np.int64)
            count[inside] = found
            out.append((np.where(inside, context, 0), count))
            context = np.concatenate([[0], count[:-1]])
        return out


def answered(texts: pa.Table, answers: pa.Table, bits: int, column: str) -> Iterator[tuple[pa.Table, Piece, list[np.ndarray]]]:
    """The pieces of a chunk of documents, each with the counts in ``column`` of its distinct n-grams."""
    texts, answers = texts.sort_by("row"), answers.sort_by([("start", "ascending"), ("range", "ascending")])
    rows, start = texts.column("row").to_numpy(), answers.column("start").to_numpy()
    for first, end in zip(pieces := np.unique(start), np.append(pieces[1:], rows[-1] + 1 if len(rows) else 0)):
        own = texts.slice(low := int(np.searchsorted(rows, first)), int(np.searchsorted(rows, end)) - low)
        piece = Piece(own.column("text").to_pylist(), own.column("learn").to_numpy(), bits)
        parts: list[list[np.ndarray]] = [[np.empty(0, np.uint64)], [np.empty(0, np.uint64)]]
        for row in answers.filter(pa.array(start == first)).select(["range", "size", column]).to_pylist():
            parts[row["range"] % 2].append(unpack(row[column], row["size"]))
        yield own, piece, [np.concatenate(part).astype(np.int64) for part in parts]


def _bucket(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(counts + 1.0), BUCKETS - 1).astype(np.int64)


def chances(counts: list[tuple[np.ndarray, np.ndarray]], weights: list[np.ndarray], words: int) -> np.ndarray | float:
    """The probability of each token; all words that were never learned share one place beside the ``words`` known."""
    chance = 1 / (words + 1)
    for weight, (context, gram) in zip(weights, counts):
        mix = weight[_bucket(context)]
        chance = mix * gram / np.maximum(context, 1) + (1 - mix) * chance
    return chance


def learn_weight(histogram: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights by bucket from ``ratio_counts`` by expectation-maximisation."""
    ratio = np.exp((np.arange(RATIOS) + 0.5 - RATIOS / 2) / 8)
    ratio[0] = 0
    weight = np.full(BUCKETS, 0.5)
    for _ in range(rounds):
        share = weight[:, None] * ratio / (weight[:, None] * ratio + 1 - weight[:, None])
        weight = np.clip(((histogram * share).sum(1) + 0.5) / (histogram.sum(1) + 1), 1e-4, 1 - 1e-4)
    weight[0] = 0  # a context that was never seen says nothing
    return weight


def fit_weights(held_out: DataFrame, words: int) -> list[np.ndarray]:
    """Weights by order and bucket from ``estimates`` of held-out tokens: the columns
    ``context_1, gram_1, context_2, ...``."""
    weights: list[np.ndarray] = []
    for order in range(ORDER):
        def compare(batches: Iterator[pa.RecordBatch], known: tuple = tuple(weights), order: int = order) -> Iterator[pa.RecordBatch]:
            total = np.zeros(BUCKETS * RATIOS, np.int64)
            for batch in batches:
                columns = [column.to_numpy() for column in batch.columns]
                counts = list(zip(columns[::2], columns[1::2]))
                context, gram = counts[order]
                ratio = gram / np.maximum(context, 1) / chances(counts, known, words)
                with np.errstate(divide="ignore"):
                    step = np.clip(np.log(ratio) * 8 + RATIOS / 2, 0, RATIOS - 1).astype(np.int64)
                total += np.bincount(_bucket(context) * RATIOS + step, minlength=len(total))
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"cell": pa.array(cells, pa.int32()), "n": pa.array(total[cells], pa.int64())})

        histogram = np.zeros(BUCKETS * RATIOS)
        for cell, n in held_out.mapInArrow(compare, "cell int, n bigint").groupBy("cell").agg(F.sum("n")).collect():
            histogram[cell] = n
        weights.append(learn_weight(histogram.reshape(BUCKETS, RATIOS)))
    return weights


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_tokens, n_known, train_tokens,
    base_score, score``.

    Only rows for which ``learn`` (a condition on columns of ``docs``) holds are learned from; a
    tenth of them, by a hash of their text, is held out for the weights.  Tokens of both
    models are words in lower case (A-Z) and one end for each text; a null text is
    empty.  ``score`` is the interpolated model's log10 probability of the whole text and its end."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lm")
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    learned = F.coalesce(learn, F.lit(False))
    id_type = docs.schema[doc_id].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = size = 0
        for batch in batches:
            ends = size + np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
            if len(ends):
                chunk = (batch.column(4).to_numpy().astype(np.int64) << 32) + ends // CHUNK_BYTES
                held = batch.column(3).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:4], pa.array(2 * chunk + held), pa.array(np.arange(row, row + len(ends)))],
                    ["doc_id", "text", "learn", "held", "chunk", "row"])
                row, size = row + len(ends), int(ends[-1])

    # Texts held out for the weights form chunks of their own.
    chunked = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), content.alias("text"), learned.alias("learn"),
        (learned & (F.pmod(F.xxhash64(content), F.lit(10)) == 0)).alias("held"), F.spark_partition_id().alias("part"),
    ).mapInArrow(number, f"doc_id {id_type}, text binary, learn boolean, held boolean, chunk bigint, row bigint"), f"{folder}/chunks")
    size = chunked.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    # A text has fewer n-grams of two and three words than bytes.
    bits = min(64, int(size).bit_length() + SPARE_BITS)
    range_bits = max(1, (int(size) // RANGE_BYTES).bit_length())

    @tidy
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task may read a part of a chunk only; the part's first row tells it apart.
        open_pieces: dict[bool, tuple[int, int, list[bytes], list[bool]]] = {}

        def rows(held: bool) -> Iterator[pa.RecordBatch]:
            chunk, start, texts, learned = open_pieces.pop(held)
            piece = Piece(texts, np.array(learned), bits)
            for longer, (names, own) in enumerate(zip(piece.names, piece.own)):
                ranges = names >> np.uint64((bits if longer else 64) - range_bits)
                cuts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])) if len(names) else []
                for low, high in zip(cuts, np.append(cuts[1:], len(names)).astype(np.int64)):
                    yield pa.RecordBatch.from_pylist([{
                        "chunk": chunk, "start": start, "held": held, "range": 2 * int(ranges[low]) + longer, "size": int(high - low),
                        "names": pack(np.diff(names[low:high], prepend=np.uint64(0))), "own": pack(own[low:high]),
                    }], asked)

        for batch in batches:
            for chunk, row, held, learned, text in zip(*(column.to_pylist() for column in batch.columns)):
                if held in open_pieces and open_pieces[held][0] != chunk:
                    yield from rows(held)
                piece = open_pieces.setdefault(held, (chunk, row, [], []))
                piece[2].append(text)
                piece[3].append(learned)
        for held in list(open_pieces):
            yield from rows(held)

    asked = pa.schema([("chunk", pa.int64()), ("start", pa.int64()), ("held", pa.bool_()), ("range", pa.int64()), ("size", pa.int64()),
                       ("names", pa.binary()), ("own", pa.binary())])
    text_start = _mix(np.array([2], np.uint64))[0]

    def answer(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_pylist()
        cuts = np.cumsum(sizes)[:-1]
        distinct, at = np.unique(np.concatenate([
            np.cumsum(unpack(names, n), dtype=np.uint64) for names, n in zip(table.column("names").to_pylist(), sizes)]), return_inverse=True)
        own = np.concatenate([unpack(own, n) for own, n in zip(table.column("own").to_pylist(), sizes)]).astype(np.int64)
        held = table.column("held").to_numpy()
        total = np.bincount(at, own, len(distinct)).astype(np.int64)
        fitted = np.bincount(at, np.where(np.repeat(held, sizes), 0, own), len(distinct)).astype(np.int64)
        # The start of a text is a context, but no word.
        words = total[distinct != text_start] if table.column("range")[0].as_py() % 2 == 0 else total[:0]
        rest = [0] * (len(sizes) - 1)
        return pa.table({
            **{name: table.column(name) for name in ("chunk", "start", "range", "size")},
            "others": pa.array([pack(part) for part in np.split(total[at] - own, cuts)], pa.binary()),
            "fitted": pa.array([pack(part) if asks else None for part, asks in zip(np.split(fitted[at], cuts), held)], pa.binary()),
            "words": pa.array([int((words > 0).sum()), *rest], pa.int64()), "tokens": pa.array([int(words.sum()), *rest], pa.int64()),
        })

    answers = materialize(chunked.select("chunk", "row", "held", "learn", "text").mapInArrow(
        ask, "chunk bigint, start bigint, held boolean, range bigint, size bigint, names binary, own binary",
    ).groupBy("range").applyInArrow(
        answer, "chunk bigint, start bigint, range bigint, size bigint, others binary, fitted binary, words bigint, tokens bigint"), f"{folder}/counts")
    words, tokens = answers.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    names = [f"{kind}_{order}" for order in range(1, ORDER + 1) for kind in ("context", "gram")]
    numbers = pa.schema([(name, pa.int64()) for name in names])

    def compare(texts: pa.Table, known: pa.Table) -> pa.Table:
        tables = []
        for _, piece, fitted in answered(texts, known, bits, "fitted"):
            columns = [column for pair in piece.counts(fitted, tokens) for column in pair]
            tables.append(pa.table([pa.array(column[piece.place > 0]) for column in columns], schema=numbers))
        return pa.concat_tables(tables) if tables else numbers.empty_table()

    held_out = materialize(chunked.where("held").select("chunk", "row", "learn", "text").groupBy("chunk").cogroup(
        answers.where("fitted IS NOT NULL").select("chunk", "start", "range", "size", "fitted").groupBy("chunk")).applyInArrow(
        compare, ", ".join(f"{name} bigint" for name in names)), f"{folder}/held-out")
    # Held-out tokens are no part of the counts that they are compared with.
    weights = fit_weights(held_out.withColumn("context_1", F.col("context_1") - held_out.count()), words)
    rest = float(np.log10(tokens + words + 1))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        tables = []
        for own, piece, others in answered(texts, known, bits, "others"):
            counts = piece.counts([a + b for a, b in zip(others, piece.own)], tokens)
            is_token, seen = piece.place > 0, counts[0][1]

            def by_text(values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(np.where(is_token, values, 0), piece.starts)

            n_tokens = by_text(np.ones(len(seen), np.int64))
            tables.append(pa.table({
                "doc_id": own.column("doc_id"), "n_tokens": n_tokens, "n_known": by_text((seen > 0).astype(np.int64)),
                "train_tokens": np.full(len(n_tokens), tokens, np.int64), "base_score": by_text(np.log10(seen + 1.0)) - n_tokens * rest,
                "score": by_text(np.log10(np.where(is_token, chances(counts, weights, words), 1))),
            }))
        return pa.concat_tables(tables)

    return chunked.select("chunk", "row", "learn", "text", "doc_id").groupBy("chunk").cogroup(
        answers.select("chunk", "start", "range", "size", "others").groupBy("chunk")).applyInArrow(
        score, f"doc_id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
