"""The corpus pipeline keeps every document, also where ids are missing or shared."""

import corpus_pipeline
from starweave.session import stored


def test_documents_that_share_an_id_or_have_none_are_kept(spark):
    # made-up texts; the passwords are invented for this test
    texts = [" ".join(f"{w}{i}" for w in ("lake", "stone", "tree", "walk", "cloud", "river")) + f" password: madeup{i}madeup{i}" for i in range(6)]
    ids = [None, None, 7, 7, 8, 9]
    rows = [(d, t, "en", "web") for d, t in zip(ids, texts)]
    docs = stored(spark.createDataFrame([*rows, rows[2], rows[0]], "doc_id long, text string, lang string, source string").repartition(3), "made-up")
    apart = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.text for r in apart.collect()) == texts and apart.columns == docs.columns
    masked = corpus_pipeline.mask_secrets(spark, stored(apart, "apart"), "")
    assert sorted(r.text for r in masked.collect()) == [t[:t.index("madeup")] + "<secret>" for t in texts]
    mixed = corpus_pipeline.mix_sources(spark, stored(masked, "masked"), "").collect()
    assert {r.text for r in mixed} == {r.text for r in masked.collect()} and {r.doc_id for r in mixed} == set(ids)


def test_documents_without_words_stay(spark):
    texts = ["", None, " \n", "some words here", "and some more of them"]
    docs = stored(spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string"), "made-up")
    assert {r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()} == set(range(5))
    assert corpus_pipeline.mix_sources(spark, stored(docs.where("doc_id < 3"), "wordless"), "").count() == 3
