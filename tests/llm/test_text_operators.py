import hashlib
import re

import numpy as np
import pytest

from tests.llm.corpora import ODD_TEXTS, SCHEMA, documents, edited, prose, words
from velotrace.llm import decontamination
from velotrace.llm.decontamination import decontaminate, find_overlaps
from velotrace.llm.fingerprints import add_fingerprints, edit_sensitivity, likeness
from velotrace.llm.hashing import Bitmap
from velotrace.llm.licenses import Template, scan_licenses
from velotrace.llm.substring_dedup import remove_repeated_passages, sentences


def licensed(spark, texts, **options):
    return {r.doc_id: r for r in scan_licenses(documents(spark, texts), **options).collect()}


def test_base_phrases_equal_brute_force(spark):
    texts = ODD_TEXTS + ["CC-BY cc by, cc  by", "All rights reserved all RIGHTS\nreserved", "ccby cc", "GNU General Public License 3",
                         "é all rights reservedé", "general public license cc by all rights reserved"]
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    rows = licensed(spark, texts)
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((k, label) for p, label in phrases.items() for k in range(len(w)) if w[k : k + len(p.split())] == p.split())
        r = rows[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(w), len(places), ",".join(sorted({x for _, x in places})))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""}


@pytest.mark.parametrize("text, found", [
    ("Copyright 2020 Some Body", False), ("copyright (c) by Ann and Bo, all kept", True), ("copyright all kept", True),
    ("copyright by a b c d all kept", False), ("copyright c all but kept", False), ("my copyright c x all kept now", True)])
def test_optional_and_replaceable_regions(spark, text, found):
    template = Template("t", "copyright <<optional>>c<<end>> <<any:4>> all kept")
    assert (licensed(spark, [text], templates=(template,))[0].labels == "t") is found


def test_shared_passages_go_but_their_first_place_stays(spark):
    passage = prose(1, 60)
    own = [prose(10 + i, 80) for i in range(4)]
    texts = [own[0], f"{own[1]}\n{passage}\n{prose(20, 40)}", f"{passage}\n{own[2]}", f"{own[3]}\n{passage.upper()}", passage,
             None, "", f"{prose(30, 30)}\n{passage}\n{prose(31, 9)}\n{passage}"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert [rows[i].text for i in (0, 1, 5, 6)] == [texts[0], texts[1], None, ""]
    assert (rows[2].text, rows[3].text, rows[4].text) == (own[2], own[3] + "\n", "")
    assert rows[7].text == f"{prose(30, 30)}\n{prose(31, 9)}\n"
    assert rows[4].n_removed == len(sentences(passage)) and rows[0].n_removed == 0


def test_repeats_within_a_text_and_odd_rows(spark):
    passage = prose(2, 60)
    docs = documents(spark, [*ODD_TEXTS, f"{passage}\n{prose(3, 50)}\n{passage}"]).union(
        spark.createDataFrame([(None, prose(4, 70), None, None, None)] * 2, SCHEMA)).selectExpr("*", "1 as n_removed", "2 as run")
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == len(ODD_TEXTS) + 3
    texts = {r.doc_id: r.text for r in rows}
    assert texts[len(ODD_TEXTS)] == f"{passage}\n{prose(3, 50)}\n"
    assert texts[None] == prose(4, 70)
    assert [texts[i] for i in range(8)] == ODD_TEXTS[:8]
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_long_sentences_are_cut_wherever_they_stand(spark):
    passage = " ".join(words(5, 60))
    wrapped = re.sub(r"((?:\S+ ){9})", r"\1\n", passage)
    unspaced = "".join(chr(0x4E00 + ord(c) * 37 + i * 11) for i, c in enumerate(prose(6, 20)))
    own = [" ".join(words(40 + i, 30)) for i in range(8)]
    texts = [f"{own[0]} {passage} {own[1]}", passage, f"{own[2]} {passage} {own[3]}", f"{own[4]} {wrapped} {own[5]}", unspaced, f"{own[6]}\n{unspaced}"]
    rows = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert (rows[0], rows[4], rows[5]) == (texts[0], unspaced, own[6] + "\n")
    for i in (1, 2, 3):
        left = [w for w in rows[i].split() if w in set(passage.split())]
        assert len(left) < 50
    assert all(rows[i].startswith(own[i * 2 - 2]) and rows[i].endswith(own[i * 2 - 1]) for i in (2, 3))


def test_every_shared_stretch_of_twice_the_run_is_cut(spark):
    passages = [" ".join((prose(i, 90) if i % 2 else " ".join(words(i, 90))).split()[i % 30 : i % 30 + 51]) for i in range(100, 300)]
    texts = [f"{prose(1000 + i, 17 + i % 9)[:-1]} {p} {prose(2000 + i, 21)}" for i, p in enumerate(passages * 2)]
    rows = remove_repeated_passages(documents(spark, texts)).collect()
    assert all((r.text == texts[r.doc_id]) == (r.doc_id < len(passages)) for r in rows)


def test_benchmark_text_is_found_with_changed_words(spark):
    items = [prose(100 + i, 40) for i in range(6)]
    bench = spark.createDataFrame([*enumerate(items), (7, items[0]), (8, None), (None, "x y"), (9, "")], "item_id long, text string")
    texts = [prose(1, 200), f"{prose(2, 90)} {items[0]} {prose(3, 50)}", edited(items[1], 1, 3), items[2].upper().replace(" ", "\n"),
             " ".join(items[3].split()[5:25]), " ".join(items[4].split()[:8]), None, "", items[5] + " " + items[0]]
    docs = documents(spark, texts)
    found = {(r._1, r._2) for r in find_overlaps(docs, bench).select("_key", "item_id").toDF("_1", "_2").collect()}
    assert found == {(1, 0), (2, 1), (3, 2), (4, 3), (8, 5), (8, 0)}
    clean = decontaminate(docs, bench)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [0, 5, 6, 7]
    assert decontaminate(documents(spark, ODD_TEXTS), bench).count() == len(ODD_TEXTS)
    assert find_overlaps(documents(spark, []), bench).count() == 0
    assert find_overlaps(docs, bench.limit(0)).count() == 0
    plan = find_overlaps(docs, bench)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan  # one Python worker a task, for the comparison


def test_chance_hits_displace_no_overlap(spark, monkeypatch):
    """With a bitmap that lets every place pass, lone overlaps with two changed words are still found."""
    monkeypatch.setattr(decontamination, "bitmap_of", lambda *_: Bitmap(np.full(1, 2**64 - 1, np.uint64)))
    items = [words(100 + i, 13) for i in range(40)]
    texts = [" ".join([*words(300 + i, 20 + i % 7), *x[:3], "changed", *x[4:12], "changed", *words(400 + i, 30)]) for i, x in enumerate(items)]
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = find_overlaps(documents(spark, texts), bench).collect()
    assert {(r["_key"], r.item_id, r.agreeing) for r in found} == {(i, i, 11) for i in range(40)}


def similarity(a, b):
    a, b = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in ((a or "").lower().split(), (b or "").lower().split()))
    return len(a & b) / len(a | b)


def test_likeness_estimates_the_similarity(spark):
    pairs = [(prose(i, n), edited(prose(i, n), i, c)) for i, (n, c) in enumerate([(8, 0), (30, 1), (60, 3), (200, 0), (300, 5), (900, 9), (900, 60)] * 6)]
    rows = add_fingerprints(add_fingerprints(spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y")
    errors = [r.s - similarity(r.a, r.b) for r in rows.withColumn("s", likeness(rows.x, rows.y)).collect()]
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / len(errors)) < 0.02


def test_edited_copies(spark):
    texts = [*ODD_TEXTS, prose(1, 300), prose(1, 300), prose(2, 100)]
    rows = {r.doc_id: r for r in edit_sensitivity(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, other = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - cut] + other[:cut]).encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1
    n = len(ODD_TEXTS)
    assert rows[n].fingerprint == rows[n + 1].fingerprint and rows[n].near_next == 1 and rows[n + 1].near_next < 0.1
    assert edit_sensitivity(documents(spark, [])).count() == 0
