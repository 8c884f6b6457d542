"""Periodic runs against a search of all periods."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkframe.llm import word_runs


def all_runs(words: list, min_words: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(min_words, min_repeats * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_text(rng: random.Random) -> list[str]:
    """Repeated passages of few or many different words, with other words between them."""
    words = []
    for _ in range(rng.randrange(1, 7)):
        kinds = rng.choice([1, 2, 3, 50])
        passage = [f"w{rng.randrange(kinds)}" for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 40]))]
        words += (passage * rng.randrange(1, 30))[:rng.randrange(1, 300)] + [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(20))]
    return words


@pytest.mark.parametrize("min_words, min_repeats, strip_words", [(24, 3, 65_536), (24, 3, 16), (10, 2, 100), (40, 4, 50)])
def test_runs_and_collapsed_texts(spark, monkeypatch, min_words, min_repeats, strip_words):
    monkeypatch.setattr(word_runs, "STRIP_WORDS", strip_words)
    rng = random.Random(min_words + strip_words)
    texts = [" \n ".join(made_up_text(rng)) for _ in range(150)] + [None, "", " \t ", "one", "same " * 20_000, "same " * 20_000]
    rows = [(i if i % 7 else None, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)
    found = word_runs.collapse_runs(docs, min_words=min_words, min_repeats=min_repeats).collect()
    assert sorted((row.row for row in found), key=repr) == sorted(docs.collect(), key=repr)
    for row in found:
        words = (row.row.text or "").split()
        if len(words) == 20_000:
            assert [tuple(run) for run in row.runs] == [(0, 20_000, 1)] and row.collapsed == "same"
            continue
        runs = all_runs(words, min_words, min_repeats)
        assert row.n_words == len(words) and [tuple(run) for run in row.runs] == runs
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period:start + length] = True
        assert row.collapsed == " ".join(word for word, gone in zip(words, dropped) if not gone)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert word_runs.collapse_runs(docs).where(F.size("runs") > 0).count() == word_runs.collapse_runs(docs).count() == 0
