"""The whole pipeline over a small data folder, and what its stages drop and keep in order."""

import os

import corpus_pipeline


def test_stages_keep_documents_and_pack_them(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0
    assert packed.join(docs, "doc_id", "left_anti").count() == 0


def kept_share(kept, labels, condition):
    chosen = labels.where(condition).select("doc_id")
    return kept.join(chosen, "doc_id", "left_semi").count() / chosen.count()


def test_filters_drop_what_is_labelled_so(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(docs.select("doc_id"), "doc_id")
    good = corpus_pipeline.drop_poor(spark, docs, folder)
    assert kept_share(good, labels, "quality = 1") > 0.9
    assert kept_share(good, labels, "quality = 0") < 0.5
    civil = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept_share(civil, labels, "toxic = 0") > 0.95
    assert kept_share(civil, labels, "toxic = 1") < 0.1


def test_one_near_copy_stays_and_mixing_drops_nothing(spark, data_root):
    words = [f"w{k}" for k in range(200)]
    texts = {1: words, 2: words, 3: [*words, "more"], 4: words[::-1], 5: ["short"]}
    docs = spark.createDataFrame([(k, " ".join(t), "s") for k, t in texts.items()],
                                 "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, data_root)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5]
    mixed = corpus_pipeline.mix_sources(spark, docs, data_root)
    assert {r["doc_id"] for r in mixed.collect()} == set(texts)


def test_sequences_follow_the_written_order(spark, scratch, data_root):
    # Spark reads larger files first, so files of unequal size come in another order.
    parts = [spark.createDataFrame([(k, "word " * 1800) for k in range(a, b)],
                                   "doc_id long, text string").coalesce(1)
             for a, b in ((0, 3), (3, 30), (30, 40))]
    parts[0].union(parts[1]).union(parts[2]).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    packed = corpus_pipeline.pack_sequences(spark, docs, data_root).orderBy("sequence_id")
    assert [r["doc_id"] for r in packed.collect()] == list(range(40))
