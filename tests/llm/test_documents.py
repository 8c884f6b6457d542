"""Operators on small tables of documents, with odd rows, against plain Python."""

import hashlib
import re
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkframe.llm import exact_dedup, html_text, line_dedup, lm_scoring, ngram_join, quality_rules, source_mixing, toxicity, workers

BASE = [f"w{i % 97}x{i}" for i in range(120)]
# Made-up documents: copies, near copies, odd white space, nulls, one word, a very long text.
ROWS = [
    (1, " ".join(BASE), "a"), (2, " ".join(BASE[:60] + ["changed"] + BASE[61:]), "a"), (3, "\t" + "  ".join(BASE), None),
    (4, None, "b"), (5, "", "b"), (6, " \n ", None), (7, "one", "b"), (8, "ONE", "c"), (9, "one", "c"),
    (10, "the same line of six words\nthe same line of seven words\n\nthe same line of six words", "c"),
    (11, "the same line of six words", "c"), (12, "word " * 20_000, "c"), (None, "one", "c"), (7, "one", "b"),
]
COLUMNS = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    # Names that the operators use themselves must do no harm.
    return spark.createDataFrame(ROWS, COLUMNS).selectExpr("*", "1 AS class", "'x' AS keep_id", "2 AS size", "3 AS score").repartition(3)


@pytest.mark.parametrize("table_bytes", [64_000_000, 500])
def test_exact_duplicates(docs, table_bytes):
    groups = {}
    for doc_id, text, _ in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    found = exact_dedup.exact_duplicates(docs, table_bytes=table_bytes).select("row.*", *[
        F.col(c).alias(f"_{c}") for c in ("text_sha256", "keep_id", "group_size", "kept")]).collect()
    assert len(found) == len(ROWS) and sum(row._kept for row in found) == len(groups)
    for row in found:
        text = re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")
        assert row._text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row._group_size == len(groups[text])
        assert row._keep_id == min((i for i in groups[text] if i is not None), default=None)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates(docs):
    found = {(row.doc_id, row.n_shingles): row.component_id for row in ngram_join.near_duplicates(docs).collect()}
    assert found[1, 117] == found[2, 117] == found[3, 117] == 1
    assert found[4, 0] == 4 and found[5, 0] == 5 and found[6, 0] == 6
    assert found[7, 1] == found[8, 1] == found[9, 1] == found[None, 1] == 7
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most_bits", [1 << 27, 64])
def test_possible_rows_hold_all_wanted(spark, most_bits):
    rows = spark.range(5000).select("id", F.xxhash64("id").alias("key"))
    wanted = rows.where("id % 50 = 0").select("key")
    found = {row.id for row in ngram_join.possible_rows(rows, wanted, "key", most_bits).collect()}
    assert found >= set(range(0, 5000, 50)) and (len(found) < 600 or most_bits == 64)
    assert ngram_join.possible_rows(rows, wanted.limit(0), "key").count() == 0


def test_near_duplicates_equal_brute_force(spark):
    # Made-up texts near the threshold: each changes some words of one of a few originals.
    rng = np.random.default_rng(11)
    originals = [[f"w{int(x)}" for x in rng.integers(0, 3000, 150)] for _ in range(12)]
    texts = []
    for _ in range(240):
        words = list(originals[rng.integers(12)])
        for at in rng.choice(150, rng.integers(0, 7), replace=False):
            words[at] = f"x{int(rng.integers(10**9))}"
        texts.append(words)
    sets = [{tuple(words[i:i + 4]) for i in range(147)} for words in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if own == high else own for own in label]
    assert 12 < len(set(label)) < len(texts)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id bigint, text string").repartition(4)
    assert {row.doc_id: row.component_id for row in ngram_join.near_duplicates(docs).collect()} == dict(enumerate(label))


def test_near_duplicates_are_the_same_with_texts_fetched_by_a_shuffle(docs, monkeypatch):
    expected = sorted(map(str, ngram_join.near_duplicates(docs).collect()))
    monkeypatch.setattr(ngram_join, "BROADCAST_ROWS", -1)
    assert sorted(map(str, ngram_join.near_duplicates(docs).collect())) == expected


def test_hashed_words_are_not_kept():
    workers.release_worker_state()
    ngram_join.shingles(b"one two three four five", 4)
    lm_scoring.ngrams([b"one two three"])
    line_dedup._sums([b"one", b"two"])
    assert not [name for name in vars(sys.modules[workers._HOLDER]) if not name.startswith("__")]


def test_linked_groups_equal_brute_force():
    rng = np.random.default_rng(1)
    sets = []
    for size in (5, 20, 60, 200):
        base = rng.integers(0, 2**60, size, np.uint64)
        for _ in range(40):
            own = np.where(rng.random(size) < rng.choice([0.02, 0.1]), rng.integers(0, 2**60, size, np.uint64), base)
            sets.append(np.unique(own[:size - rng.integers(0, 3)]))
    group = ngram_join.linked_groups(sets, 85)
    label = list(range(len(sets)))
    for _ in sets:
        before = list(label)
        for i, a in enumerate(sets):
            for j in range(i):
                common = len(np.intersect1d(a, sets[j]))
                if label[i] != label[j] and 100 * common >= 85 * (len(a) + len(sets[j]) - common):
                    label[i] = label[j] = min(label[i], label[j])
        if label == before:
            break
    assert len(set(zip(group.tolist(), label))) == len(set(label)) == len(set(group.tolist()))


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_just_below_the_similarity_stay_apart(percent):
    # Copies leave the index early, so all but the first of them search an index that holds only the others.
    rng = np.random.default_rng(2)
    size = 1000
    common = next(k for k in range(size, 0, -1) if 100 * k < percent * (2 * size - k))
    for _ in range(10):
        base = rng.integers(0, 2**60, size, np.uint64)
        copies = [np.unique(np.append(base[1:], rng.integers(0, 2**60, 1, np.uint64))) for _ in range(6)]
        for kept, groups in ((common, 2), (common + 1, 1)):
            partner = np.unique(np.append(base[-kept:], rng.integers(0, 2**60, size - kept, np.uint64)))
            assert len(set(ngram_join.linked_groups([*copies, partner], percent).tolist())) == groups


def test_repeated_lines(docs):
    found = {(row.doc_id, row.line): row for row in line_dedup.repeated_lines(docs.where("doc_id >= 10")).collect()}
    assert found[10, 0].kept and not found[10, 1].kept and not found[10, 3].kept and not found[11, 0].kept
    assert (found[11, 0].first_doc_id, found[11, 0].first_line) == (10, 0)
    assert line_dedup.within_one_word([b"a", b"b"], [b"a"]) and line_dedup.within_one_word([b"a"], [b"a"])
    assert not line_dedup.within_one_word([b"a", b"b"], [b"b", b"a"])


def test_rule_measures(docs):
    for row in quality_rules.rule_measures(docs).select("row.text", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            covered |= {i, i + 1, i + 2} if count[window] > 1 else set()
        lines = [line for line in (row.text or "").split("\n") if line.strip()]
        assert row[1:] == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_quality_model_learns_from_every_trusted_document(spark):
    # Made-up texts.  If all documents are trusted, no n-gram is likelier in trusted ones.
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 60), i -> concat('w', id * i))) AS text")
    found = quality_rules.quality_verdicts(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert found.where("abs(score) > 1e-9 OR kept = base_failed").count() == 0


def test_quality_threshold_passes_the_given_share(spark):
    scores = spark.range(4321).selectExpr("sin(id) AS score")
    for passing in (0.999, 0.5, 1.0):
        assert quality_rules.score_threshold(scores, passing) == scores.select(F.percentile("score", F.lit(1 - passing))).first()[0]
    assert quality_rules.score_threshold(scores.limit(0), 0.999) is None


def test_mix_reaches_targets(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, NULL, CONCAT('s', id % 3)) AS source", "id % 7 AS size")
    mixed = source_mixing.mix_sources(docs, F.col("size"), F.lit(1.0), (3, 1, 2), 1.5, docs_per_bin=200)
    rows = mixed.groupBy("row.source").agg(F.sum("size"), F.first("source_size"), F.first("target"), F.sum("taken"), F.max(F.col("taken") - 2 * F.col("size"))).collect()
    assert sum(row[3] for row in rows) == pytest.approx(1.5 * sum(row[1] for row in rows))
    for _, size, source_size, target, taken, over in rows:
        assert size == source_size and abs(taken - target) <= 6 and over <= 0


def test_language_model(docs):
    found = {row.doc_id: row for row in lm_scoring.score_texts(docs.where("doc_id <> 7"), F.col("doc_id") % 2 == 1).collect()}
    assert found[4].n_tokens == 1 and found[4].n_known == 1 and found[1].n_known == 121
    assert all(row.score < 0 and row.base_score < 0 for row in found.values())
    assert found[1].score > found[1].base_score


def test_language_model_counts_each_ngram_exactly(spark, monkeypatch):
    # Made-up texts of random words, most of them rare, in several chunks.
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(lm_scoring, "RANGE_BYTES", 1000)
    weights = [np.append(0, np.full(lm_scoring.BUCKETS - 1, weight)) for weight in (0.9, 0.6, 0.5)]
    monkeypatch.setattr(lm_scoring, "fit_weights", lambda held_out, words: weights)
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.3, 30) % 5000) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    tokens = [["<s>", *text.split(), "</s>"] for text in texts]
    seen = Counter(tuple(own[i - n + 1:i + 1]) for own in tokens[::2] for n in (1, 2, 3) for i in range(n - 1, len(own)))
    total = sum(len(own) - 1 for own in tokens[::2])
    words = len({word for own in tokens[::2] for word in own[1:]})
    for row in lm_scoring.score_texts(docs, F.col("doc_id") % 2 == 0).collect():
        own, expected = tokens[row.doc_id], 0.0
        for i in range(1, len(own)):
            chance = 1 / (words + 1)
            for n, weight in zip((1, 2, 3), (0.9, 0.6, 0.5)):
                context = total if n == 1 else seen[tuple(own[i - n + 1:i])] if i >= n - 1 else 0
                if context:
                    chance = weight * seen[tuple(own[i - n + 1:i + 1])] / context + (1 - weight) * chance
            expected += np.log10(chance)
        assert row.score == pytest.approx(expected)
        assert row.n_known == sum((word,) in seen for word in own[1:]) and row.train_tokens == total
        assert row.base_score == pytest.approx(sum(np.log10((seen[(word,)] + 1) / (total + words + 1)) for word in own[1:]))


def test_language_model_of_empty_table_and_long_text(spark):
    docs = spark.createDataFrame([(1, "a b " * 300_000), (None, "a b"), (None, "a b"), (2, None)], "doc_id bigint, text string")
    assert lm_scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0
    found = sorted(row.n_tokens for row in lm_scoring.score_texts(docs, F.lit(True)).collect())
    assert found == [1, 3, 3, 600_001]
    # Nothing to learn from.
    assert {row.n_known for row in lm_scoring.score_texts(docs, F.lit(False)).collect()} == {0}


def test_toxic_words_with_inserted_characters():
    # Made-up insults for the test: one word marks the toxic texts, the others are random letters.
    letters = np.random.default_rng(3).choice(list("aeiorstn"), (80, 12, 6))
    texts = [" ".join("".join(word) for word in letters[i]) + (" dumbhead" if i % 4 == 0 else "") for i in range(80)]
    model = toxicity.train(texts, [i % 4 == 0 for i in range(80)])
    scores = model.scores(["you dumbhead", "dumb.head", "d u m b h e a d", "sorten tinaro", "", None])
    assert scores[:3].min() > 0.5 > scores[3:].max()


def test_page_text():
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='cookie notice'>accept</div><article><h1>Head &amp; more</h1>"
            "<p>First  <b>bold</b>\ntext.<p>Second<script>x</script></article><div id=comments>Nice!</div><footer>end</footer>")
    costs = html_text.tag_costs([page])
    assert html_text.main_text(page, costs) == "Head & more\nFirst bold text.\nSecond"
    assert html_text.main_text(None, costs) == html_text.main_text("<p></p>", {}) == ""


def words_of(page):
    return " ".join("".join(text or " " for _, text in html_text.page_tokens(page)).split())


def test_article_sections_stay_whatever_their_ids():
    sections = ("<section id='social-history'>one</section><h2 id=related-work>two</h2><div id='search-algorithms'>three</div>"
                "<p id='notice-period' class='no-sidebar' data-id='ad'>four</p>")
    assert words_of(f"<article>{sections}<p class='wide ad'>buy</p><div role=search>find</div></article>") == "one two three four"
    assert words_of("<div id=content><h2 id=related-work>two</h2></div><div id='cookie-notice'>accept</div><div class='left-sidebar'>x</div>") == "two"


@pytest.mark.parametrize("page, words", [
    ("<article><p>a<p class=ad>x<b>x</b><p>b</p><p>c</p></article>d", "a b c d"),
    ("<article><div><p class=ad>x</div>b</article>", "b"),
    ("<article><ul><li>a<li class=ad>x<ul><li>x</ul><li>b</ul>c</article>", "a b c"),
    ("<article><ul><li class=ad>x</ul>c</article>", "c"),
    ("<article>a<div class=ad>x<div>x</div></article><p>b</p>", "a b"),
    ("<article><table><tr class=ad><td>x<tr><td>a</table>b</article>", "a b"),
    ("<article>a <div class=ad>x</b></p><div>x</div>x</div>b</article>", "a b"),
    ("<form><h1>a</h1><article><p>b</p></article></form><form>x</form>c", "a b c"),
    ("<nav>x<article>b</article>", "b"),
])
def test_dropped_parts_end_where_html_ends_them(page, words):
    assert words_of(page) == words


def made_up_words(n, kind="w"):
    return " ".join(f"{kind}{i}" for i in range(n))


def test_text_stays_in_elements_named_like_the_page_around_it():
    page = (f"<body><div class='content has-sidebar'><div class='page-header'><h1 class=header>Title</h1></div><p>{made_up_words(50)}</p>"
            f"<div class=sidebar>{made_up_words(9, 's')}</div></div><div class='left-sidebar'>{made_up_words(9, 't')}</div></body>")
    assert words_of(page) == "Title " + made_up_words(50)


def test_a_rare_tag_does_not_cut_an_article():
    # Made-up sample in which div stands only outside articles.
    sample = [f"<body><div>menu</div><div>more</div><article><h1>Head</h1><p>{made_up_words(30)}</p></article><div>end</div></body>"] * 200
    page = f"<body><div>menu</div><article><h1 class=header>Title</h1><p>{made_up_words(60)}</p><div>middle</div><p>{made_up_words(80)}</p></article><div>{made_up_words(20, 'f')}</div></body>"
    found = html_text.main_text(page, html_text.tag_costs(sample)).split("\n")
    assert found == ["Title", made_up_words(60), "middle", made_up_words(80)]


def test_pages_as_a_table(spark):
    pages = spark.createDataFrame([(1, "u", "<article><p>a b</p></article>"), (1, "u", "<article><p>a b</p></article>"), (None, None, None)], "page_id int, url string, html string")
    assert sorted(row.text for row in html_text.extract_text(pages).collect()) == ["", "a b", "a b"]
    assert html_text.extract_text(pages.limit(0)).count() == 0
