"""All stages of the corpus pipeline on a small table with repeated and missing ids."""

import numpy as np

import corpus_pipeline


def test_every_stage_runs_and_keeps_clean_documents(spark, tmp_path):
    # Made-up documents; every fourth one of the first 80 carries an invented insult.
    letters = np.random.default_rng(3).choice(list("aeiorstn"), (120, 60, 6))
    texts = [" ".join("".join(word) for word in own) for own in letters]
    rows = [(i, text + (" dumbhead" if i % 4 == 0 and i < 80 else ""), "en", "ab"[i % 2]) for i, text in enumerate(texts)]
    clean = [row for row in rows if "dumbhead" not in row[1]]
    copies = [(200, clean[0][1], "en", "a"), (201, clean[1][1] + " more", "en", None), (None, "no id", None, None), (clean[2][0], "same id", None, "b"), (202, None, None, None)]
    spark.createDataFrame(rows + copies, "doc_id bigint, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int("dumbhead" in text)) for i, text, *_ in rows], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        kept.append({(row.doc_id, row.text) for row in docs.collect()})
    wanted = {row[:2] for row in clean} | {(None, "no id"), (clean[2][0], "same id"), (202, None)}
    assert wanted <= kept[0] and not any("dumbhead" in (text or "") for _, text in kept[0])
    assert kept[1] == wanted | {(201, copies[1][1])}
    assert kept[2] == wanted
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} <= {doc_id for doc_id, _ in wanted}
    assert sum(piece.length for piece in pieces if piece.start == 0) > 0


def test_near_duplicates_with_repeated_ids(spark):
    # Made-up rows: two clean texts share an id with a near copy, and one row has no id.
    text = " ".join(f"w{i}" for i in range(200))
    other = " ".join(f"v{i}" for i in range(200))
    rows = [(1, text), (2, text + " more"), (2, other), (2, None), (None, text + " again"), (3, "short")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(row) for row in kept.collect()} == {(1, text), (2, other), (2, None), (3, "short")}
