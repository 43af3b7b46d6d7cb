"""The corpus pipeline on small made-up documents."""

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.cases import documents, odd_texts, prose


def test_stages_hand_on_documents_and_pack_what_is_left(spark, tmp_path):
    header = "This header line stands above many documents"
    texts = [(100 + i, f"{header}\n{prose(i, 90)}") for i in range(120)]
    texts += [(300, prose(7, 90).upper()), (301, prose(8, 90) + " and more"), (400, "### !! " * 80), *odd_texts()]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(100, 200)] + [(400, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = columns = None
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = docs if docs is not None else spark.read.parquet(f"{tmp_path}/documents.parquet")
        columns = columns or docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
        if name == "quality rules":
            kept = {r.doc_id for r in docs.collect()}
            assert not kept & {1, 2, 3, 4, 400} and len(kept & set(range(100, 220))) >= 118
        if name == "line dedup":
            assert docs.where(F.col("text").contains(header)).count() == 1
    assert docs.count() > 50 and docs.where("length > capacity").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()
