"""Trie-based BPE against the tokenizers library, and back to the text."""

import json
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from rinkframe.llm import bpe_trie

# Made-up texts: nulls, odd white space, special tokens, long words, repeated rows.
TEXTS = [
    None, "", " ", "Don't  stop\n\nnow. ", "x\ty\r\n z", "été\x85\x1c　  日本 😀", "a<|endoftext|>b <|endoftext", "\x00",
    "x" * 5000, "ab" * 3000, "-" * 3000, "word " * 3000, "same", "same",
]


@pytest.fixture(scope="module")
def file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def numbers(ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def test_ids_are_those_of_the_library(file):
    rng = random.Random(5)
    parts = ["a", "e", "er", "in", " the", " ", "  ", "\n", "--", "'s", "'", "é", "日", "xx", "12", "　", "\x1c", "ing", "ß", "😀"]
    texts = TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randrange(200))) for _ in range(1500)]
    library = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as content:
        encoder = bpe_trie.TrieEncoder(content.read(), cache_bytes=50_000)  # so small that it overflows
    for at in range(0, len(texts), 100):
        for text, ids in zip(texts[at:at + 100], encoder.encode(texts[at:at + 100])):
            assert numbers(ids) == library.encode(text or "", add_special_tokens=False).ids, repr(text)[:60]


def test_documents_round_trip(spark, file):
    rows = [(i // 2, text, b"other", 7) for i, text in enumerate(TEXTS)] + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids binary, n_tokens int").repartition(3)
    decoded = bpe_trie.decode_documents(bpe_trie.encode_documents(docs, file), file).collect()
    assert sorted(((r.doc_id, r.text) for r in decoded), key=repr) == sorted(((i, text or "") for i, text, *_ in rows), key=repr)
    assert bpe_trie.encode_documents(docs.limit(0), file).count() == 0


def test_bytes_that_are_no_text_are_replaced(spark, file):
    first_byte = Tokenizer.from_file(file).encode("é", add_special_tokens=False).ids[:1]
    with open(file, encoding="utf-8") as content:
        half = next(number for number, token in bpe_trie.token_table(json.load(content)).items() if token == b"\xe6")
    encoded = spark.createDataFrame([(struct.pack("<2I", half, *first_byte),), (None,)], "ids binary")
    assert [row.text for row in bpe_trie.decode_documents(encoded, file).collect()] == ["�é", None]
