"""Byte-level BPE: texts to token ids and back, by the last tokens of a trie.

The encoding of a string is known from its last token alone: what comes before is the
encoding of the rest.  So each node of a trie of words needs one state, the last token of the
string that leads to it, and it follows from the states of nodes above: it is the one
token that ends there and that no merge would join with the token before it.  Words
with a common beginning share its nodes, which are worked out once.

Sorted words are a trie in depth-first order: what a word shares with the one before it is the
path that both have in common.  Only the states of one path are kept.

Each task inserts the distinct words that it hasn't met yet; nothing is shuffled.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.llm.workers import batch_parts, worker_state

# White space as the tokenizer's split pattern sees it (the Unicode property White_Space).
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No word of the tokenizer reaches beyond one of these pieces.
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
# Pieces that are a single word: Latin letters after a space or none.
_LETTERS = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
CACHE_BYTES = 64_000_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: a printable Latin-1 character for
    itself, and the others, in order, for the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def token_table(definition: dict) -> dict[int, bytes]:
    """The bytes of each token id, from the content of a tokenizer's JSON file."""
    letters = byte_letters()
    table = {number: bytes(map(letters.__getitem__, token)) for token, number in definition["model"]["vocab"].items()}
    return table | {token["id"]: token["content"].encode() for token in definition["added_tokens"]}


class TrieEncoder:
    """Texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        from tokenizers import Tokenizer

        content = json.loads(definition)
        split, model, added = content["pre_tokenizer"] or {}, content["model"], content["added_tokens"]
        if (model["type"], content["normalizer"], split.get("type"), split.get("add_prefix_space"), split.get("use_regex")) != (
                "BPE", None, "ByteLevel", False, True) or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("not a plain byte-level BPE tokenizer")
        self._split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self._added = {token["content"]: token["id"] for token in added}
        self._added_pattern = re.compile(f"({'|'.join(map(re.escape, self._added))})") if added else None
        letters, vocabulary = byte_letters(), model["vocab"]
        self._ids = {bytes(map(letters.__getitem__, token)): number for token, number in vocabulary.items() if token not in self._added}
        self._length = {number: len(token) for token, number in self._ids.items()}
        self._ranks: dict[tuple[int, int], int] = {}
        self._made_of: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self._ranks[pair] = rank
            self._made_of[vocabulary[left + right]] = *pair, rank
        if len(self._made_of) < len(self._ranks):
            raise ValueError("a token can be merged in two ways")
        # How long the tokens are that can end where a string with these last three bytes does, longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in self._ids:
            if len(token) > 2:
                lengths.setdefault(token[-3:], set()).add(len(token))
        self._lengths = {tail: sorted(found, reverse=True) for tail, found in lengths.items()}
        self._apart: dict[int, bool] = {}
        self._whole: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}
        self._limit, self._used = cache_bytes, 0

    @classmethod
    def of_worker(cls, definition: str) -> TrieEncoder:
        return worker_state(f"trie_{zlib.crc32(definition.encode())}", lambda: cls(definition))

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The first (0) or last (1) parts that a token had while it was merged, each with the rank at which it was used up."""
        until = math.inf
        while True:
            yield token, until
            if token not in self._made_of:
                return
            until, token = self._made_of[token][2], self._made_of[token][side]

    def _merged_across(self, left: int, right: int) -> Iterator[tuple[int, int]]:
        """Pairs of parts that a merge joins before either is used up.  Of equal pairs in a row the left one is merged first."""
        for a, until in self._edge(left, 1):
            for b, other in self._edge(right, 0):
                rank = self._ranks.get((a, b), math.inf)
                if rank < until and rank <= other and rank < math.inf:
                    yield a, b

    def _is_whole(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this token."""
        if token not in self._whole:
            left, right, _ = self._made_of.get(token, (None, None, None))
            self._whole[token] = left is None or (
                self._is_whole(left) and self._is_whole(right) and set(self._merged_across(left, right)) == {(left, right)})
        return self._whole[token]

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` can stand after ``before`` (-1: at the beginning)."""
        found = self._is_whole(token) and (before < 0 or next(self._merged_across(before, token), None) is None)
        self._apart[before << 32 | token] = found
        return found

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct words."""
        if len(self._apart) > 400_000:
            self._apart.clear()
        ids, lengths, apart = self._ids, self._lengths, self._apart
        out = {}
        path, before = [-1], b""  # the last token after each byte of the word before
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for length in (*lengths.get(word[end - 3:end], ()), 2, 1) if end > 2 else range(end, 0, -1):
                    if length <= end and (token := ids.get(word[end - length:end])) is not None:
                        follows = apart.get(path[end - length] << 32 | token)
                        if follows or follows is None and self._follows(path[end - length], token):
                            path.append(token)
                            break
                else:
                    raise ValueError(f"no token ends at byte {end} of {word[:80]!r}")
            own, at = [], len(word)
            while at:
                own.append(path[at])
                at -= self._length[path[at]]
            own.reverse()
            out[word] = array("I", own).tobytes()
            before = word
        return out

    @staticmethod
    def _size(known: dict[str, bytes]) -> int:
        """About how many bytes of memory the pieces take."""
        return 200 * len(known) + 2 * sum(map(len, known)) + sum(map(len, known.values()))

    def _learn(self, pieces: set[str]) -> None:
        single = {piece: piece.encode() for piece in pieces if _LETTERS.fullmatch(piece)}
        split = {piece: [piece[a:b].encode() for _, (a, b) in self._split(piece)] for piece in pieces if piece not in single}
        ids = self.encode_words({*single.values(), *(word for own in split.values() for word in own)})
        found = {piece: ids[word] for piece, word in single.items()}
        found.update((piece, b"".join(map(ids.__getitem__, own))) for piece, own in split.items())
        self._known.update(found)
        self._used += self._size(found)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none.  Special tokens are found in texts as well."""
        split: list[list[str]] = []
        for text in texts:
            if self._added_pattern and text and any(token in text for token in self._added):
                parts = self._added_pattern.split(text)
                split.append([piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else _PIECES.findall(part))])
            else:
                split.append(_PIECES.findall(text or ""))
        pieces = set().union(*split)
        if self._used > self._limit:
            # What comes back now is worth keeping.
            self._known = {piece: ids for piece in pieces if (ids := self._known.get(piece)) is not None}
            self._used = self._size(self._known)
        new = pieces.difference(self._known)
        for token in new.intersection(self._added):
            self._known[token] = array("I", [self._added[token]]).tobytes()
        self._learn(new.difference(self._added))
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in split]


def encode_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids`` for each row of ``docs``: the ids of its whole text as little-endian
    unsigned 32-bit integers.

    A null or empty text has no ids.  Rows with null or repeated ids are documents of their own;
    other columns are not read.  ``tokenizer_file`` is read on Spark's driver."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TrieEncoder.of_worker(definition)
        for batch in batches:
            for part in batch_parts(batch):
                ids = encoder.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(encode, f"doc_id {id_type}, n_tokens bigint, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the text of its column ``ids`` in place of it, as ``text``; bytes that
    are no UTF-8 become replacement characters, and null stays null."""
    with open(tokenizer_file, encoding="utf-8") as file:
        found = token_table(json.load(file))
    table = [found.get(number, b"") for number in range(max(found) + 1)]
    others = [column for column in encoded.columns if column != ids]
    schema = encoded.select(*others).schema.add("text", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_parts(batch):
                texts = [None if data is None else b"".join(map(table.__getitem__, np.frombuffer(data, "<u4").tolist())).decode(errors="replace")
                         for data in part.column(part.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], schema.names)

    return encoded.select(*others, ids).mapInArrow(decode, schema)
