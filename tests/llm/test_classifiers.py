import numpy as np

from tests.llm.corpora import ODD_TEXTS, documents, prose
from velotrace.llm.language_id import identify_languages, train_text_model
from velotrace.llm.quality import FEATURES, add_features, fit_ranking, train_ranking


def junk(seed):
    """Text made up to be poor: shouted, repeated, or full of signs."""
    text = prose(seed, 120)
    return [text.upper().replace(" ", "!! "), " ".join([text.split()[0]] * 90), text.replace(" ", "%%% ")][seed // 12 % 3]


def test_held_out_quality(spark):
    texts = [junk(i) if i % 4 == 0 else prose(i, 30 + i) for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400) if i % 3] + [(None, 1), (1, None)], "doc_id long, quality int")
    features = add_features(docs)
    ranking = train_ranking(features, labels)
    rows = features.select("doc_id", ranking.score().alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    held_out = [(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in rows if r.doc_id % 3 == 0]
    assert sum(held_out) / len(held_out) > 0.97


def test_ranking_is_learnt_from_all_labels_and_all_pairs(spark):
    """The features are made-up numbers."""
    table = spark.range(30_000).selectExpr(
        "id as doc_id", f"transform(sequence(1, {FEATURES}), i -> pmod(xxhash64(id, i), 1000) / 1000D) as features")
    labelled = table.selectExpr("*", "int(features[0] + features[1] + features[2] > 0.9) as quality")
    ranking = train_ranking(table, labelled.select("doc_id", "quality"))
    rows = labelled.toPandas()
    x, good = np.array(rows["features"].tolist()), rows["quality"].to_numpy() == 1
    whole = fit_ranking(x, good)
    assert np.allclose(ranking.weights, whole.weights) and np.isclose(ranking.threshold, whole.threshold)
    few = fit_ranking(x[:600], good[:600])
    better, worse = x[:600][good[:600]], x[:600][~good[:600]]
    apart = (better[:, None] - worse).reshape(-1, FEATURES)
    slope = apart.T @ (1 / (1 + np.exp(apart @ few.weights))) / len(apart)
    assert np.abs(slope - 1e-3 * few.weights * x[:600].var(axis=0)).max() < 1e-4


def test_odd_texts_have_finite_features(spark):
    rows = add_features(documents(spark, ODD_TEXTS)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(len(r.features) == FEATURES and np.isfinite(r.features).all() for r in rows)
    assert add_features(documents(spark, [])).count() == 0
    assert fit_ranking(np.ones((3, FEATURES)), np.array([True] * 3)).threshold == 0


def page(key, url, text, declared=None):
    return key, url, f'<!DOCTYPE html><html{f" lang={declared!r}" if declared else ""}><script>var x;</script><p>{text}</p></html>'


def test_languages_from_text_markup_and_host(spark):
    """The languages are made up: each has letters of its own."""
    aa, bb = [" ".join(w.translate(str.maketrans("aeiou", v * 5)) for w in prose(7, 400).split()) for v in "ao"]
    docs = spark.createDataFrame([("aa", aa), ("bb", bb), (None, aa), ("bb", None)], "lang string, text string")
    pages = [page(i, f"https://one.example.xx/{i}", aa[i * 9 : i * 9 + 200]) for i in range(40)]
    pages += [page(i, "http://two.example.yy", bb[i : i + 200]) for i in range(40, 80)]
    pages += [page(100, "https://one.example.xx/", ""), page(101, "http://new.example.yy:80/a", ""), page(102, None, "", "bb-x"),
              page(103, "https://one.example.xx/", bb[:300]), (104, None, None), (None, "", ""), page(106, "http://two.example.yy", "1 2", "aa")]
    model = train_text_model(docs)
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as lang")
    rows = {r.page_id: r for r in identify_languages(table, model).collect()}
    assert len(rows) == len(pages)
    assert all(rows[i].lang == ("aa" if i < 40 else "bb") for i in range(80))
    assert [rows[i].lang for i in (100, 101, 102, 103)] == ["aa", "bb", "bb", "bb"]
    assert all(0.5 <= r.probability <= 1 for r in rows.values())
    assert identify_languages(table.limit(0), model).count() == 0
    nothing = identify_languages(table, train_text_model(docs.limit(0))).collect()
    assert len(nothing) == len(pages) and nothing[0].lang is None


def test_rare_languages_are_learnt_from_all_their_texts(spark):
    """The languages are made up."""
    rows = [("aa", prose(i, 12)) for i in range(3000)] + [("bb", prose(5000 + i, 12)) for i in range(3)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = train_text_model(docs, sample=20)
    assert model.languages == ("aa", "bb")
    alone = train_text_model(docs.where("lang = 'bb'"))
    assert np.allclose(model.weights[1], alone.weights[0])
