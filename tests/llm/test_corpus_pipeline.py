"""The whole pipeline over stored documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from tallyho.llm.common import read_table


def test_stages_keep_clean_documents_and_drop_the_rest(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = read_table(spark, folder, "documents")
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    good = corpus_pipeline.keep_good(spark, docs, folder)
    kept = {r.doc_id for r in good.select("doc_id").collect()}
    long = {r.doc_id for r in docs.collect() if r.text and len(r.text.split()) >= 50}
    assert good.columns == docs.columns
    assert all(d in kept for d, q in labels.items() if q == 1 and d in long)
    assert sum(d in kept for d, q in labels.items() if q == 0) < 0.1 * sum(q == 0 for q in labels.values())
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.select("doc_id").distinct().count() <= len(kept)
    first = tokens.orderBy("start").collect()
    assert all(a.start + a.n_tokens == b.start for a, b in zip(first[:-1], first[1:]))


def test_own_columns_and_odd_rows_pass_through(spark, data_dir, tmp_path):
    """Columns named like those of the stages stay as they are, nulls and repeated rows run through, and so does an empty table."""
    folder = f"{data_dir}/sf0.001"
    docs = read_table(spark, folder, "documents")
    own = {"score": 7.5, "kept": "own", "n_words": -1, "size": 3, "class": "c", "share": None, "document": 1, "place": 2}
    extra = docs.limit(0).union(docs.selectExpr("doc_id", "text", "lang", "source", "n_chars").where("doc_id < 3"))
    odd = docs.union(extra).union(docs.selectExpr("doc_id + 1000000", "null", "null", "null", "null").limit(2))
    odd = odd.withColumns({name: F.lit(v) for name, v in own.items()})
    for number, rows in enumerate([odd, odd.limit(0)]):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            passed = stage(spark, rows, folder)
            assert passed.columns == rows.columns, name
            passed.withColumn("share", F.col("share").cast("int")).write.parquet(f"{tmp_path}/{number}/{name}")
            rows = spark.read.parquet(f"{tmp_path}/{number}/{name}")
            assert {tuple(r) for r in rows.select(*own).collect()} <= {tuple(own.values())}, name
        encoded = corpus_pipeline.write_tokens(spark, rows, folder)
        assert encoded.count() == rows.count()
        assert number or rows.count() > 50
