"""Hierarchical packing of documents into training sequences.

Full windows are cut off long documents first.  What remains is routed by its
length to the shortest window (tier) that holds it.  The longest tier is
packed first: each of its pieces opens a sequence, and the gap is filled with
the longest pieces of shorter tiers that fit, the last one cut to close it.
Then the next tier is packed in the same way with what is left.  So all
sequences but the last of a chunk are exactly full.

Chunks are packed where their documents are read: nothing is shuffled, and a
task holds one chunk at a time.  Sequences of one window are dealt into step
groups with equal numbers of tokens and nearly equal attention cost (the sum
of squared piece lengths).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.llm.tokens import TokenEncoder, read_definition

# Ids of sequences and step groups: the task's partition above this many bits.
TASK_BITS = 36


class _Pieces:
    """Pieces (document, start, length) by length; a bit mask says which
    lengths there are."""

    def __init__(self):
        self.by_length: dict[int, list[tuple[int, int]]] = {}
        self.mask = 0

    def add(self, doc: int, start: int, length: int) -> None:
        if length:
            self.by_length.setdefault(length, []).append((doc, start))
            self.mask |= 1 << length

    def take(self, length: int) -> tuple[int, int, int]:
        stack = self.by_length[length]
        doc, start = stack.pop()
        if not stack:
            self.mask &= ~(1 << length)
        return doc, start, length

    def longest(self, limit: int) -> int:
        """The greatest length up to ``limit``, 0 if there is none."""
        return max(0, (self.mask & ((2 << limit) - 1)).bit_length() - 1)

    def shortest_over(self, limit: int) -> int:
        over = self.mask >> (limit + 1)
        return limit + 1 + (over & -over).bit_length() - 1 if over else 0


def pack_lengths(lengths: Sequence[int], windows: Sequence[int]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences as (window, [(document index, start, length), ...])."""
    windows = sorted(windows, reverse=True)
    top = windows[0]
    pieces = _Pieces()
    out = []
    for doc, n in enumerate(lengths):
        whole = n - n % top
        out += [(top, [(doc, start, top)]) for start in range(0, whole, top)]
        pieces.add(doc, whole, n - whole)
    for window, shorter in zip(windows, [*windows[1:], 0]):
        while (first := pieces.longest(window)) > shorter:
            sequence = [pieces.take(first)]
            room = window - first
            while room and pieces.mask:
                if fits := pieces.longest(room):
                    piece = pieces.take(fits)
                else:
                    doc, start, length = pieces.take(pieces.shortest_over(room))
                    piece = (doc, start, room)
                    pieces.add(doc, start + room, length - room)
                sequence.append(piece)
                room -= piece[2]
            out.append((window, sequence))
    return out


def step_groups(packed: list[tuple[int, list[tuple[int, int, int]]]], step_tokens: int) -> list[int]:
    """A group for each sequence.  Sequences of a window, by falling cost, are
    dealt forth and back over the groups."""
    groups = [0] * len(packed)
    first = 0
    for window in sorted({w for w, _ in packed}, reverse=True):
        own = [i for i, (w, _) in enumerate(packed) if w == window]
        own.sort(key=lambda i: -sum(length * length for _, _, length in packed[i][1]))
        n = -(-len(own) * window // step_tokens)
        for k, i in enumerate(own):
            turn, at = divmod(k, n)
            groups[i] = first + (n - 1 - at if turn % 2 else at)
        first += n
    return groups


def pack_documents(
    docs: DataFrame, tokenizer_file: str, windows: Sequence[int] = (1024, 512, 256), end_id: int = 0,
    step_tokens: int = 65_536, chunk_tokens: int = 4_000_000, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens, sequence_id, offset, window,
    step_group``.

    Each document is its ids and ``end_id``; a null or empty text is the end
    id alone.  Rows with a null or repeated id are documents of their own.
    Other columns of ``docs`` are not read.  No documents, no pieces."""
    definition = read_definition(tokenizer_file)
    end = int(end_id).to_bytes(4, "little")
    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = (f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint, window int, step_group bigint")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.of_worker(definition)
        base = TaskContext.get().partitionId() << TASK_BITS
        sequences = groups = 0
        names, ids, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequences, groups
            found = pack_lengths([len(x) // 4 for x in ids], windows)
            dealt = step_groups(found, step_tokens)
            rows = []
            for k, (window, sequence) in enumerate(found):
                offset = 0
                for doc, start, length in sequence:
                    rows.append((doc, start, length, base + sequences + k, offset, window, base + groups + dealt[k]))
                    offset += length
            sequences += len(found)
            groups += max(dealt, default=-1) + 1
            all_names = pa.concat_arrays(names)
            for at in range(0, len(rows), 4096):
                doc, start, length, sequence_id, offsets, window, group = zip(*rows[at:at + 4096])
                yield pa.RecordBatch.from_arrays([
                    all_names.take(pa.array(doc, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary()),
                    pa.array([len(ids[d]) // 4 for d in doc], pa.int64()), pa.array(sequence_id, pa.int64()),
                    pa.array(offsets, pa.int64()), pa.array(window, pa.int32()), pa.array(group, pa.int64()),
                ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_group"])

        for batch in batches:
            for part, found in encoder.encode_parts(batch):
                new = [x + end for x in found]
                names.append(part)
                ids += new
                held += sum(map(len, new)) // 4
                if held >= chunk_tokens:
                    yield from packed()
                    names, ids, held = [], [], 0
        if ids:
            yield from packed()

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(pack, schema)
