import random
import re

from tests.llm.corpora import ODD_TEXTS, SCHEMA, documents, edited, prose
from velotrace.llm.jaccard_join import keep_one_of_each, link_documents


def brute_force(texts):
    """(number of shingles, component) of each text, from all pairs."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def corpus():
    draw = random.Random(3)
    texts = list(ODD_TEXTS)
    for seed in range(60):  # near copies of all lengths, around the limit
        n = draw.choice([5, 7, 8, 9, 11, 12, 15, 20, 34, 60, 150, 400])
        base = prose(seed, n)
        texts.append(base)
        for copy in range(draw.randint(0, 5)):
            texts.append(edited(base, copy, draw.randint(0, max(1, n // 45))) if copy % 2 else " ".join(
                base.split(" ")[draw.randint(0, max(1, n // 9)) :]))
    shared = prose(1000, 120)
    texts += [shared + " " + prose(2000 + i, draw.choice([10, 20, 30, 40, 120])) for i in range(80)]  # a common passage
    texts += [edited(prose(5000, 300), i, 3) for i in range(80)]  # a large group of near copies
    texts += [edited(prose(5001, 700), i, 18) for i in range(60)]  # alike, but mostly less than a link takes
    texts += [edited(prose(5002, 2000), i, 40 + i) for i in range(25)]  # long ones around the limit
    return texts


def test_components_equal_all_pairs(spark):
    texts = corpus()
    expected = brute_force(texts)
    for often in (8, 10_000):
        rows = link_documents(documents(spark, texts).repartition(5), often=often).collect()
        assert len(rows) == len(texts)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == dict(enumerate(expected))


def test_one_of_each_group_stays(spark):
    base = prose(1, 200)
    docs = documents(spark, [base, prose(2, 90), edited(base, 1, 1), base, None, "", None])
    extra = spark.createDataFrame([(None, prose(9, 50), "en", "x", 1)], SCHEMA)
    kept = keep_one_of_each(docs.union(extra))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, -1, 1, 4, 5, 6]


def test_empty_table(spark):
    assert link_documents(documents(spark, [])).count() == 0
