"""The stages of the corpus pipeline, each on a small table with odd rows and clashing names."""

import pytest

import corpus_pipeline
from tests.llm.texts import ODD, prose

KINDS = "doc_id long, text string, n_chars long, row string, rate string, mark string, stretches string, n_words string, ids string"
CLASH = ("r", "a", "m", "s", "w", "i")


@pytest.fixture
def folder(spark, tmp_path):
    """Labels and benchmark items; the insult is made up for these tests."""
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(77, 40)), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def rows(*pairs):
    return [(i, t, None if t is None else len(t), *CLASH) for i, t in pairs]


def kept(found):
    assert all(tuple(r)[3:] == CLASH for r in found)
    return sorted(((r.doc_id, r.text) for r in found), key=repr)


def test_toxic_documents_go(spark, table, folder):
    docs = rows(*[(i, prose(i, 40) + (" grumblefool" if i % 4 == 0 else "")) for i in range(200)], *[(None, t) for t in ODD])
    found = corpus_pipeline.drop_toxic(spark, table(KINDS, docs), folder).collect()
    assert kept(found) == sorted(((i, t) for i, t, *_ in docs if "grumblefool" not in (t or "")), key=repr)


def test_one_row_of_each_group_stays(spark, table, folder):
    copy, near, other = prose(1, 100), prose(1, 100) + " end", prose(2, 100)
    docs = rows((5, copy), (5, copy), (None, copy), (7, near), (5, other), (None, "one two"), (None, "one two"), (8, None), (9, ""), (9, ""))
    found = corpus_pipeline.drop_near_duplicates(spark, table(KINDS, docs).repartition(3), folder).collect()
    assert kept(found) == sorted([(5, copy), (5, other), (None, "one two"), (8, None), (9, ""), (9, "")], key=repr)


def test_repeated_text_is_cut(spark, table, folder):
    passage = prose(3, 60)
    docs = rows((1, f"{passage} a"), (2, f"b {passage} c"), (3, None), (4, ""))
    found = corpus_pipeline.cut_repeated_text(spark, table(KINDS, docs), folder).collect()
    assert kept(found) == sorted([(1, f"{passage} a"), (2, "b c"), (3, None), (4, "")], key=repr)
    assert {r.doc_id: r.n_chars for r in found} == {1: len(passage) + 2, 2: 3, 3: None, 4: 0}


def test_documents_with_benchmark_items_go(spark, table, folder):
    leak = f"so {prose(77, 40)} it is"
    docs = rows((1, leak), (None, leak), (1, "harmless"), (None, None), (2, prose(5, 50)), (2, prose(5, 50)))
    found = corpus_pipeline.drop_contaminated(spark, table(KINDS, docs), folder).collect()
    assert kept(found) == sorted([(1, "harmless"), (None, None), (2, prose(5, 50)), (2, prose(5, 50))], key=repr)


def test_all_stages_take_an_empty_table(spark, table, folder):
    table(KINDS, []).write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.count() == 0 and found.columns == [*(c for c in table(KINDS, []).columns if c != "ids"), "ids"]


def test_whole_texts_are_not_copied_to_find_groups(spark, table, folder, monkeypatch):
    tables, write = [], corpus_pipeline.written
    monkeypatch.setattr(corpus_pipeline, "written", lambda df, name: tables.append(df.columns) or write(df, name))
    docs = rows((1, prose(1, 60)), (2, prose(1, 60)), (3, prose(2, 60)))
    found = corpus_pipeline.drop_near_duplicates(spark, table(KINDS, docs), folder).collect()
    assert {r.doc_id for r in found} == {1, 3}
    assert tables and all("text" not in columns for columns in tables)
