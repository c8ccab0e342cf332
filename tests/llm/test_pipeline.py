"""The stages on the small tables: columns, and what each must drop or keep."""

from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("n_removed", "n_words", "score", "sentences", "component_id", "fingerprint", "version", "spans", "id", "own 1")


def test_stages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept = [docs.count()]
    result = corpus_pipeline.run(spark, small)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, small)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > kept[0] / 2
    assert result.count() == kept[-1]


def test_stages_keep_columns_of_any_name_and_odd_rows(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    # Made-up rows: no text, no words, a long clean text, and one without an id.
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n"), (-4, "all is well here. " * 2000), (None, "no id")], "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True)
    wide = docs.select("*", *[F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(name)
                              for name in CLASHING])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, wide, small)
        assert kept.columns == wide.columns
        rows = kept.select("doc_id", *[F.col(f"`{c}`") for c in CLASHING]).collect()
        assert all(r[c] == f"{c} of {'none' if r.doc_id is None else r.doc_id}" for r in rows for c in CLASHING), name
        assert sorted((r.doc_id is None, r.doc_id or 0) for r in rows) == sorted(
            (r.doc_id is None, r.doc_id or 0) for r in stage(spark, docs, small).select("doc_id").collect())
        assert len(rows) > 100
        empty = stage(spark, wide.where("false"), small)
        assert empty.columns == wide.columns and empty.count() == 0
