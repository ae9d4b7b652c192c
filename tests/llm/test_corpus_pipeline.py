from corpus_pipeline import drop_contaminated, drop_exact_copies, drop_near_copies, identify_language, run


def test_documents_without_labels_are_kept(spark):
    rows = [(1, "some words", None, "a"), (2, "слова", None, "a"), (3, "12 !", None, "a"), (4, None, None, "a"), (None, "x", None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = identify_language(spark, docs, "").collect()
    assert {(r.doc_id, r.text, r.source, r.lang_pred) for r in found} == {(1, "some words", "a", "und"), (2, "слова", "a", "und"), (None, "x", "b", "und")}


COLUMNS = "doc_id long, text string, source string, lang string, kept_id long, taken long"


def rows_of(spark, texts):
    return spark.createDataFrame([(k, t, f"s{k % 2}", None, 0, 7) for k, t in texts], COLUMNS)


def ids(found):
    return sorted(r.doc_id for r in found.collect())


def test_copies_go_and_other_columns_stay(spark):
    text = "a made-up text of nine words that stands twice"
    docs = rows_of(spark, [(1, text), (2, text.replace(" ", "  ")), (3, "another one"), (4, None), (5, "")])
    found = drop_exact_copies(spark, docs, "")
    assert found.columns == docs.columns and ids(found) == [2, 3, 4]
    long = " ".join(f"word{k}" for k in range(400))
    docs = rows_of(spark, [(1, long), (2, long.upper()), (3, "another one"), (4, long + " end")])
    found = drop_near_copies(spark, docs, "")
    assert found.columns == docs.columns and ids(found) == [1, 3]


def test_contaminated_documents_go(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = rows_of(spark, [(1, f"Before {item} after"), (2, "one two three"), (3, None)])
    found = drop_contaminated(spark, docs, str(tmp_path))
    assert found.columns == docs.columns and ids(found) == [2, 3]


def test_the_pipeline_returns_texts_and_what_the_mix_takes(spark, tmp_path):
    spark.createDataFrame([("i", "x")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = {k: " ".join(f"w{k}x{n}" for n in range(20 + k)) for k in range(12)}
    rows_of(spark, [*texts.items(), (90, texts[3]), (91, "12 3")]).write.parquet(f"{tmp_path}/documents.parquet")
    found = run(spark, str(tmp_path))
    assert set(found.columns) == {*COLUMNS.replace(",", "").split(" ")[::2], "lang_pred", "score"}
    rows = {r.doc_id: r for r in found.collect()}
    assert {k: r.text for k, r in rows.items()} == texts
    sizes = {k: len(t.split()) for k, t in texts.items()}
    assert all(0 <= r.taken <= 2 * sizes[k] for k, r in rows.items())
    assert abs(sum(r.taken for r in rows.values()) - 1.5 * sum(sizes.values())) <= 2
