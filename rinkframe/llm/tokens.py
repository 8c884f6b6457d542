"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library.

The tokenizer splits text at white space before it merges characters, so the
ids of a text are those of its space-separated pieces in a row.  Texts are cut and
put together again as Arrow columns, many at a time; Python sees each distinct piece of
them once.  The ids of recent pieces are kept per worker process, and only new pieces
go through the tokenizer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rinkframe.llm.workers import batch_parts, return_free_memory, worker_state

CACHED_PIECES = 300_000
TEXTS_AT_ONCE = 64
# About so many bytes of text are encoded at once: the more, the fewer pieces come up again.
PART_BYTES = 8_000_000
_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


class TokenEncoder:
    """Texts to ids as little-endian unsigned 32-bit integers.

    ``definition`` is the content of the tokenizer's JSON file, so that
    workers need no access to the file itself."""

    def __init__(self, definition: str, cached_pieces: int = CACHED_PIECES):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._limit = cached_pieces
        self._newline = self._encode(["\n"])[0]
        self._mark, self._mark_id = self._find_mark()
        split = self._tokenizer.pre_tokenizer
        # Signs that the tokenizer always parts from a letter before them.
        self._signs = {sign: self._encode([sign])[0] for sign in ".,;:!?" if split and len(split.pre_tokenize_str(f"a{sign}")) == 2}
        # Pieces met lately, and those met before them.
        self._known: dict[str, bytes | None] = {}
        self._older: dict[str, bytes | None] = {}

    @classmethod
    def of_worker(cls, definition: str) -> TokenEncoder:
        return worker_state(f"encoder_{zlib.crc32(definition.encode())}", lambda: cls(definition))

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _encode(self, texts: list[str]) -> list[bytes]:
        # The tokenizer's own results take many times the room of the ids, so few are held at a time.
        return [np.array(x.ids, "<u4").tobytes() for at in range(0, len(texts), TEXTS_AT_ONCE)
                for x in self._tokenizer.encode_batch_fast(texts[at:at + TEXTS_AT_ONCE], add_special_tokens=False)]

    def _find_mark(self) -> tuple[str, int]:
        """A string that stands between pieces as one token of its own."""
        letter = self._tokenizer.encode("a", add_special_tokens=False).ids
        for mark in ("\n", " | "):
            ids = self._tokenizer.encode(f"a{mark}a", add_special_tokens=False).ids
            if len(ids) == 2 * len(letter) + 1 and ids[:len(letter)] == ids[-len(letter):] == letter:
                return mark, ids[len(letter)]
        return "", -1

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces without white space inside.  Many go through the tokenizer as one
        text, which takes a fraction of the time, and are told apart by the mark."""
        if not self._mark:
            return self._encode(pieces)
        out: list[bytes] = []
        parts = [pieces[at:at + 100] for at in range(0, len(pieces), 100)]
        for part, data in zip(parts, self._encode([self._mark.join(part) for part in parts])):
            marks = np.flatnonzero(np.frombuffer(data, "<u4") == self._mark_id)
            if len(marks) == len(part) - 1:
                ends = (4 * marks).tolist()
                out += [data[a:b] for a, b in zip([0, *(end + 4 for end in ends)], [*ends, len(data)])]
            else:
                # One of them holds the mark itself.
                out += self._encode(part)
        return out

    def _learn(self, pieces: list[str]) -> None:
        """Add the ids of pieces to the known ones.  None stands for a piece that can't be encoded on its own, since
        it lies next to more white space than the one before it."""
        known, older, signs = self._known, self._older, self._signs
        words, ended = [], []
        for piece in pieces:
            if piece in older:
                known[piece] = older[piece]
            elif not 0 < len(piece.strip()) == len(piece) - (piece[0] == " "):
                known[piece] = self._newline if piece == "\n" else None
            elif piece[-1] in signs and piece[-2:-1] in _LETTERS:
                ended.append(piece)
            else:
                words.append(piece)
        known.update(zip(words, self._encode_pieces(words)))
        bare = {piece[:-1] for piece in ended}.difference(known)
        words = [word for word in bare if word not in older]
        found = dict(zip(words, self._encode_pieces(words)))
        for piece in ended:
            word = piece[:-1]
            known[piece] = (known.get(word) or older.get(word) or found[word]) + signs[piece[-1]]

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        """Ids of each text; a null text has none."""
        column = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()), "")
        # Cut before each space and around each newline.
        marked = pc.replace_substring(pc.replace_substring(column, " ", "\0 "), "\n", "\0\n\0")
        split = pc.split_pattern(marked, "\0")
        coded = split.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > self._limit // 2:
            self._known, self._older = {}, self._known
        self._learn([piece for piece in pieces if piece not in self._known])
        ids = pa.array(list(map(self._known.__getitem__, pieces)), pa.large_binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        first = split.offsets.to_numpy()
        ends = np.frombuffer(ends, "<i8")[first].tolist()
        data = memoryview(data or b"")
        out = [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]
        # Texts with white space that pieces can't show, or with the character that parts them here.
        whole = pc.match_substring(column, "\0").to_numpy(zero_copy_only=False)
        if ids.null_count:
            whole = whole | np.logical_or.reduceat(ids.is_null().to_numpy(zero_copy_only=False), first[:-1])
        at = np.flatnonzero(whole).tolist()
        for i, own in zip(at, self._encode([column[i].as_py() for i in at])):
            out[i] = own
        return out

    def encode_parts(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[bytes]]]:
        """The first column of a batch with the ids of the texts in its second one, some rows at a time.
        What a part needed is given back to the system before the next one."""
        for part in batch_parts(batch, PART_BYTES):
            # A copy, since a slice would keep the texts of its whole batch in memory.
            yield part.column(0).take(pa.array(range(part.num_rows))), self.encode(part.column(1))
            return_free_memory()


def read_definition(path: str) -> str:
    """The content of a tokenizer's JSON file on the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()
