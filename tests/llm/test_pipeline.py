"""Every pipeline stage on rows with nulls, copies, extra columns and on an empty table."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_stages(spark, scratch_dir, rows):
    item = "one two three four five six seven eight nine ten eleven twelve"
    long = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    texts = [None, "", "42", long, long, f"{long} {item} omega", "a quite different short text", None]
    docs = [(i if i < 7 else None, t, "en" if i % 2 else None, None, 1, 0.5) for i, t in enumerate(texts)]
    spark.createDataFrame(
        docs if rows == "odd" else [], "doc_id long, text string, lang string, source string, n_chars long, score double"
    ).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, scratch_dir)
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert left == ([[3, 4, 5, 6], [3, 5, 6], [3, 6], [3, 6]] if rows == "odd" else [[], [], [], []])
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert sorted({r.doc_id for r in packed.collect()}) == left[-1]


def test_documents_without_any_label_stay(spark, scratch_dir):
    texts = [None, "", "42", "a short text", "Été"]
    for lang in (None, "en"):  # the label of the text without letters
        rows = [(i, t, lang if t == "42" else None) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        kept = corpus_pipeline.keep_known_languages(spark, docs, scratch_dir)
        assert sorted(map(tuple, kept.collect())) == rows[3:]
