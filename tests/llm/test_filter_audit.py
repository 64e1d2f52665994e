from collections import Counter
from itertools import permutations

from tests.llm.corpora import ODD_TEXTS, edited, prose
from velotrace.llm import filter_audit

TEXTS = [*ODD_TEXTS, prose(1, 150), prose(1, 150), prose(2, 150).upper(), "a b " * 80, "$ " + prose(3, 150), prose(4, 99), prose(4, 99),
         edited(prose(5, 150), 1, 3), "$ A A" * 60, "Ä " * 30, "A" * 11 + "b" * 89, "A" * 10 + "b" * 90]


def rows():
    """Every text in two languages, one id repeated and one missing."""
    out = [(i, t, "en" if i % 3 else None) for i, t in enumerate(TEXTS)] + [(100 + i, t, "de") for i, t in enumerate(TEXTS[5:])]
    return [*out, (3, TEXTS[3], None), (None, TEXTS[3], "en"), (3, "another text", "")]


def failures(rows):
    import re

    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield i, lang or "", {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                              "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                              "E": i is not None and i > first[text]}


def test_every_order_equals_applying_the_filters(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, lang string").repartition(3)
    labels = spark.createDataFrame([(i, i % 2, i % 5 // 4) for i in range(0, 120, 1)] + [(4, 1, None), (6, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = {i for i in range(120) if i % 2} | {4}, {i for i in range(120) if i % 5 == 4} | {6}
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_corpus(docs, labels).collect()}
    found, removed_by = list(failures(rows())), Counter()
    parts = {lang for _, lang, _ in found}
    assert len(got) == len(parts) * 120 * 5 and parts == {"", "en", "de"}
    for part in parts:
        own = [(i, fails) for i, lang, fails in found if lang == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if x[1][letter]]
                left = [x for x in left if not x[1][letter]]
                r = got[part, "".join(order), step]
                removed_by[part, letter] += len(gone)
                assert (r.kept, r.removed, r.good_lost, r.toxic_lost) == (
                    len(left), len(gone), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
                assert r.redundant == sum(f[letter] for _, f in own) - len(gone)
                assert r.unique_fails == sum(f[letter] and sum(f.values()) == 1 for _, f in own)
    assert all(r.shapley == removed_by[part, order[step - 1]] for (part, order, step), r in got.items())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_corpus(docs, labels).count() == 0
