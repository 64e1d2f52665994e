import os
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import ODD_TEXTS, documents, prose
from velotrace.llm import alignment

TEXTS = [*ODD_TEXTS, "<|endoftext|> a </s>", "It's  a\t b \n c!? İß 's x", " ", "end  ", " lead", "1234567 + 89", "a ▁ b", "日本 語 x",
         prose(1, 300), prose(1, 300), prose(2, 900).replace(" ", "\n ")]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(files):
    """Groups of each whole text, found by walking both token lists side by side."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from velotrace.llm.bpe import Vocabulary

    one, two, vocabulary = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), Vocabulary(files[0])
    one.encode_special_tokens = True
    out = []
    for text in TEXTS:
        spaced = f" {text or ''}"
        a, b = one.encode(spaced, add_special_tokens=False).ids, two.encode(text or "")
        spelled = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, two.id_to_piece(b))]
        if not text or b"".join(spelled) != spaced.encode():
            out.append([])
            continue
        groups, x, y, i, j, from_a, from_b = [], 0, 0, 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if x <= y and i < len(a):
                x, i = x + vocabulary.sizes[a[i]], i + 1
            else:
                y, j = y + len(spelled[j]), j + 1
            if x == y:
                groups.append((a[from_a:i], b[from_b:j]))
                from_a, from_b = i, j
        out.append(groups)
    return out


def test_alignment_equals_walking_whole_texts(spark, files):
    docs = documents(spark, TEXTS).withColumnRenamed("source", "groups").repartition(4)
    aligned = alignment.align_documents(docs, *files)
    rows = {r.doc_id: r for r in aligned.collect()}
    want = expected(files)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in want]
    documents_of = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (x, _), n in documents_of.items():
        most[x] = max(most[x], n)
    assert sum(map(bool, want)) >= len(TEXTS) - 4
    for i, groups in enumerate(want):
        r = rows[i]
        assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert dict(zip(r.pairs, r.links)) == {x << 32 | y: n for (x, y), n in links[i].items()}
    for frequent in (3, 1 << 18):  # nearly all counts by the join, or nearly all sent to the tasks
        weighed = {r.doc_id: r for r in alignment.weigh_links(aligned, frequent).collect()}
        for i, found in enumerate(links):
            assert weighed[i].count_sum == sum(n * documents_of[p] for p, n in found.items())
            assert weighed[i].n_best == sum(n for p, n in found.items() if documents_of[p] == most[p[0]])


def test_no_documents(spark, files):
    assert alignment.weigh_links(alignment.align_documents(documents(spark, []), *files)).count() == 0
