import os
import random

import numpy as np
import pytest

from tests.llm.corpora import ODD_TEXTS, documents, prose
from velotrace.llm import bpe

PARTS = ["a", "b", " ", "  ", "\n", "'s", "é", "日", "<|endoftext|>", "ing", "the", "1", "23", "!", "\t", "aaaa", "er", "---", "="]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def random_texts(n):
    draw = random.Random(5)
    return ["".join(draw.choices(PARTS, k=draw.randint(1, 40))) for _ in range(n)]


def test_ids_and_text_equal_the_library(spark, path, library):
    texts = [*ODD_TEXTS, *random_texts(3000), prose(3, 2000), "=" * 30_001, "xyz" * 9000]
    docs = documents(spark, texts).withColumnRenamed("lang", "ids")  # a clashing name that isn't kept
    rows = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(docs.repartition(3), path), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_special_strings_can_be_plain_text(path, library):
    library.encode_special_tokens = True
    encoder = bpe.BytePairEncoder(bpe.Vocabulary(path), special=False)
    for text in random_texts(2000):
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
    library.encode_special_tokens = False


def test_ids_that_spell_no_text(spark, path, library):
    broken = [[447], [447, 0, 10**6, -1], None, []]  # 447 begins a character that never ends
    rows = spark.createDataFrame([(i, x, "old") for i, x in enumerate(broken)], "doc_id long, ids array<int>, decoded string")
    got = {r.doc_id: r.decoded for r in bpe.decode_ids(rows, path).collect()}
    assert got == {0: library.decode([447]), 1: library.decode([447, 0]), 2: "", 3: ""}


def test_no_documents(spark, path):
    assert bpe.decode_ids(bpe.encode_texts(documents(spark, []), path), path).count() == 0


def test_tokens_out_of_reach_are_left_out(tmp_path):
    """"abc" can't arise from "ab" + "c" when "bc" merges first; a made-up vocabulary."""
    import json

    from tokenizers import Tokenizer

    letters = bpe.byte_letters()
    vocab = {c: i for i, c in enumerate(letters)} | {"bc": 256, "ab": 257, "abc": 258, "aa": 259}
    file = tmp_path / "small.json"
    file.write_text(json.dumps({
        "version": "1.0", "added_tokens": [], "normalizer": None, "post_processor": None,
        "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
        "decoder": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
        "model": {"type": "BPE", "vocab": vocab, "merges": [["b", "c"], ["a", "b"], ["ab", "c"], ["a", "a"]]}}))
    library, encoder = Tokenizer.from_file(str(file)), bpe.BytePairEncoder(bpe.Vocabulary(str(file)))
    draw = random.Random(2)
    for text in ["abc", *("".join(draw.choices("abc", k=draw.randint(1, 12))) for _ in range(500))]:
        assert encoder.merged(text) == library.encode(text).ids
