"""Documents followed through all stages of the pipeline. All texts are made up for the test."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from playmart.llm import token_files


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    r = random.Random(8)
    vocabulary = [f"word{i}" for i in range(900)]
    texts = {i: " ".join(r.choices(vocabulary, k=90)) for i in range(80)}
    item = " ".join(r.choices(vocabulary, k=30))
    texts |= {100: "the same line again\n" * 40, 101: "too short", 102: None,
              200: texts[5] + " more", 201: texts[5],
              300: texts[6][:300] + " " + item}
    docs = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.columns == columns
        left.append({x.doc_id for x in docs.collect()})
    good, single, clean, mixed = left
    assert good == set(texts) - {100, 101, 102}
    assert good - single == {200, 201} and single - clean == {300}
    assert mixed <= clean and len(mixed) > 60

    plain = Tokenizer.from_str(token_files.word_tokenizer())
    index = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(x.doc_id for x in index) == sorted(x.doc_id for x in docs.collect())
    assert all(x.n_tokens == len(plain.encode(texts[x.doc_id], add_special_tokens=False).ids) + 1 for x in index)
