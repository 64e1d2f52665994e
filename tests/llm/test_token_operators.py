import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpora import ODD_TEXTS, documents, prose
from velotrace.llm import elias_fano
from velotrace.llm.packing import pack_documents, plan_sequences
from velotrace.llm.token_counts import count_tokens
from velotrace.llm.token_files import read_token_files, write_token_files
from velotrace.session import fresh_dir

TEXTS = [*ODD_TEXTS, "<|endoftext|> a <|endoftext|>\n b", "It's  a\t b \n c!? İß 's x", " ", "end  ", prose(1, 900), prose(2, 4000).replace(" ", "\n ")]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(name, texts):
    from tokenizers import Tokenizer

    return [x.ids for x in Tokenizer.from_file(path(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_encoding_texts_whole(spark, name):
    rows = {r.doc_id: r for r in count_tokens(documents(spark, TEXTS), path(name), limit=7).collect()}
    for i, ids in enumerate(whole(name, TEXTS)):
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((TEXTS[i] or "").encode()), len(ids), len(ids) > 7)


def test_token_files_give_back_every_id(spark):
    folder = fresh_dir(spark, "test-tokens")
    docs = documents(spark, TEXTS, first=-3).repartition(4)
    write_token_files(docs.union(docs.limit(1).selectExpr("cast(null as long)", "'no id'", "lang", "source", "n_chars")), path("byte_bpe_50k.json"), folder)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(-3, len(TEXTS) - 3)]
    start = 0
    for r, ids in zip(rows, whole("byte_bpe_50k.json", ["no id", *TEXTS]), strict=True):
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids) + 1, [*ids, 0])
        start += len(ids) + 1
    empty = fresh_dir(spark, "test-tokens")
    write_token_files(documents(spark, []), path("byte_bpe_50k.json"), empty)
    assert read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("values", [[], [0], [7, 7, 7], list(range(300)), [0, 5, 5, 2**62], sorted(x * x * 977 for x in range(500))])
def test_elias_fano_round_trip(values):
    coded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert coded.values().tolist() == values == [coded[i] for i in range(len(coded))]


def test_plan_is_exact_where_lengths_allow():
    counts = np.zeros(101, np.int64)
    counts[[100, 70, 30, 50, 20, 10, 60]] = 3, 10, 10, 7, 9, 9, 5
    plan = plan_sequences(counts, 100)
    used = defaultdict(int)
    for lengths, times in plan:
        assert sum(lengths) <= 100
        for x in lengths:
            used[x] += times
    assert used == {i: n for i, n in enumerate(counts.tolist()) if n}
    assert sum(times for _, times in plan) <= -(-int(counts @ np.arange(101)) // 100) + 1


def test_packed_pieces_fill_sequences_without_gaps(spark):
    texts = TEXTS + [prose(50 + i, 20 + 7 * i) for i in range(150)]
    rows = pack_documents(documents(spark, texts).repartition(5), path("word_bpe_49k.json"), capacity=512).collect()
    ids = [x + [0] for x in whole("word_bpe_49k.json", texts)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == 512 * r.piece and np.frombuffer(r.ids, "<u4").tolist() == own and r.ids_crc32 == crc(own)
        pieces[r.doc_id].append(r.length)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {k: sum(v) for k, v in pieces.items()} == {i: len(x) for i, x in enumerate(ids)}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= 1.05 * sum(map(len, ids)) / 512 + 1
    assert pack_documents(documents(spark, []), path("word_bpe_49k.json")).count() == 0
