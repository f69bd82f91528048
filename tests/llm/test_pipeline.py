"""The corpus pipeline keeps clean documents and acts on the others."""

import numpy as np

import corpus_pipeline
from hourvault.llm.byte_pairs import BytePairCodec
from hourvault.llm.jobs import tokenizer_file
from hourvault.session import work_dir


def test_stages_on_small_documents(spark):
    # Made-up documents; the credential is invented too.
    passage = "one two three four five six seven eight nine ten eleven"
    texts = {
        1: "plain first document about rivers and hills",
        2: "plain first document about rivers and hills",
        3: "12345 !!!",
        4: f"intro {passage} outro",
        5: "here is password: hunter2hunter2 for all",
        6: None,
        7: "a wholly different text on boats",
    }
    root = work_dir(spark, "pipeline-test")
    rows = [(n, text, "en", "s", len(text or "")) for n, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(row.doc_id for row in docs.select("doc_id").collect()))
    assert kept == [[1, 2, 4, 5, 7], [1, 4, 5, 7], [1, 5, 7], [1, 5, 7]]
    assert docs.where("doc_id = 5").first().text == "here is ************************ for all"
    texts = {row.doc_id: row.text for row in docs.collect()}
    codec = BytePairCodec(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    rows = corpus_pipeline.run(spark, root).collect()
    assert sorted(row.doc_id for row in rows) == [1, 5, 7]
    for row in rows:
        ids, offsets = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.offsets, "<u4")
        assert len(ids) == row.n_tokens and codec.decode(ids, offsets).decode() == texts[row.doc_id]
