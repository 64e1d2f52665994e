import corpus_pipeline
from tests.llm.corpora import ODD_TEXTS, documents, edited, prose
from velotrace.llm.storage import stored


def write_tables(spark, folder, texts, labelled, items):
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labelled, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    good = [prose(i, 150) for i in range(40)]
    junk = [" ".join(["$$ BUY | NOW #"] * (20 + i)) for i in range(40)]  # made-up junk
    passage, item = prose(900, 80), prose(901, 30)
    texts = [*good, *junk, edited(good[0], 1, 1), f"{prose(902, 90)} {passage}", f"{prose(903, 90)} {passage}",
             f"{prose(904, 90)} {item} {prose(905, 60)}", *ODD_TEXTS]
    labelled = [(i, int(i < 40), 0) for i in range(80)] + [(81, None, None)]
    write_tables(spark, tmp_path, texts, labelled, [(1, item), (2, None), (None, "")])
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert name == "packing" or docs.columns == columns
    assert not kept["quality"].keys() & set(range(40, 80)) and kept["quality"].keys() >= {*range(40), 80, 81, 82, 83}
    assert kept["quality"].keys() - kept["near duplicates"].keys() >= {80} and kept["near duplicates"].keys() >= {*range(40), 81, 82, 83}
    whole, cut = kept["repeated passages"][81], kept["repeated passages"][82]
    assert whole.text == texts[81] and len(cut.text) < len(texts[82]) - len(passage) // 2 and cut.n_chars == len(cut.text)
    assert kept["repeated passages"].keys() - kept["benchmark text"].keys() == {83}
    assert kept["packing"].keys() == kept["benchmark text"].keys()


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
