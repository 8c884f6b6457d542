"""Token ids, packing and token files against the tokenizer applied to whole texts."""

import os
import struct

import pytest
from tokenizers import Tokenizer

from rinkframe.llm import packing, token_files
from rinkframe.llm.tokens import TokenEncoder, read_definition

# Made-up texts with white space of all kinds where pieces might be cut wrongly.
TEXTS = [
    None, "", " ", "\n", "a", "Don't  stop\n\nnow. ", " x\ty\r\n z", "a\nb", "a \nb", "a\n b c\n", "été été   　x",
    "1234 $%& --- 'll we'll\nthey're", "word " * 3000, "x" * 5000, "\x1c a \x1f", "Same text", "Same text",
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    encoder = TokenEncoder(read_definition(tokenizer_file(name)))
    for _ in range(2):  # the second time from the cache
        for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
            assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == whole(name, text), repr(text)[:60]


def test_few_texts_are_in_the_tokenizer_at_once():
    """Its results hold far more than ids, so those of many texts would fill a worker's memory."""
    encoder = TokenEncoder(read_definition(tokenizer_file("byte_bpe_50k.json")))
    real, sizes = encoder._tokenizer, []

    class Noted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return real.encode_batch_fast(texts, **options)

    encoder._tokenizer = Noted()
    texts = [f"{n}  two spaces" for n in range(1000)]
    assert encoder.encode(texts)[999] == struct.pack(f"<{len(whole('byte_bpe_50k.json', texts[999]))}I", *whole("byte_bpe_50k.json", texts[999]))
    assert max(sizes) <= 64 and sum(sizes) >= 1000


def test_words_before_a_sign_and_frequent_words_are_encoded_once():
    encoder = TokenEncoder(read_definition(tokenizer_file("byte_bpe_50k.json")), cached_pieces=200)
    real, sent = encoder._tokenizer, []

    class Noted:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return real.encode_batch_fast(texts, **options)

    encoder._tokenizer = Noted()
    for n in range(20):  # made-up words, so many that not all are kept
        text = f"the river, the river. {' '.join(f'w{n}x{k}' for k in range(60))}"
        assert encoder.encode([text])[0] == struct.pack(f"<{len(whole('byte_bpe_50k.json', text))}I", *whole("byte_bpe_50k.json", text))
    assert sum(text.count("river") for text in sent) == 1
    assert len(encoder._known) + len(encoder._older) < 400


def test_packed_pieces_restore_every_document(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string")
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    found = {}
    for piece in sorted(pieces, key=lambda p: p.start):
        assert piece.start == len(found.get(piece.doc_id, b"")) // 4
        assert piece.length == len(piece.ids) // 4 > 0
        found[piece.doc_id] = found.get(piece.doc_id, b"") + piece.ids
    for doc_id, text, _ in rows:
        ids = whole("byte_bpe_50k.json", text) + [0]
        assert found[doc_id] == struct.pack(f"<{len(ids)}I", *ids)
    sequences = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert max(sequences.values()) <= 1024
    assert packing.pack_documents(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_lengths_fill_all_sequences_but_the_last():
    lengths = [1, 5000, 700, 300, 256, 255, 1024, 0, 90, 513]
    packed = packing.pack_lengths(lengths, (1024, 512, 256))
    unfilled = [window for window, pieces in packed if sum(n for _, _, n in pieces) < window]
    assert len(unfilled) <= 1
    assert sum(n for _, pieces in packed for _, _, n in pieces) == sum(lengths)
    groups = packing.step_groups(packed, 2048)
    for group in set(groups):
        assert sum(w for (w, _), g in zip(packed, groups) if g == group) <= 2048


def test_token_files_round_trip(spark, tmp_path):
    rows = [(len(TEXTS) - i, text) for i, text in enumerate(TEXTS)] + [(None, "last")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), str(tmp_path / "files"), end_id=2)
    found = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is None, r[0])), strict=True):
        ids = whole("word_bpe_49k.json", text) + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids == struct.pack(f"<{len(ids)}I", *ids)
        start += len(ids)
