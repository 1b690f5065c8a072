import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from fieldops.sources.literals import literal_frame
from fieldops.sources.scratch import materialize
from tests.llm.support import edge_case_rows, generate_prose, with_clashing_columns
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = generate_prose("test item", 25)
PASSAGE = generate_prose("passage", 60)

CLEAN_TEXTS = {n: generate_prose(n, 150) for n in range(100, 160)}
# Synthetic text, deliberately corrupted for the test.
JUNK_TEXTS = {
    n: generate_prose(n, 150).upper().replace(" ", "!! ") for n in range(200, 230)
}
INJECTED_TEXTS = {
    300: generate_prose("original", 2000),
    301: generate_prose("original", 2000),
    302: generate_prose("original", 2000) + " more",
    310: f"{generate_prose(310, 200)} first {PASSAGE}",
    311: f"{generate_prose(311, 200)} second {PASSAGE}",
    312: PASSAGE,
    320: f"{generate_prose(320, 200)} {ITEM}",
}
TEXTS = CLEAN_TEXTS | JUNK_TEXTS | INJECTED_TEXTS


def corpus(spark, texts):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    return literal_frame(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS)) for doc_id in CLEAN_TEXTS | JUNK_TEXTS
    ]
    tables = {
        "documents": corpus(spark, TEXTS.items()),
        "labels": literal_frame(spark, labels, "doc_id bigint, quality int"),
        "benchmark": literal_frame(spark, [(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_handles_edge_cases(spark, location):
    docs_df = with_clashing_columns(
        corpus(spark, [*TEXTS.items(), *edge_case_rows()]), "score", "leaks"
    )
    docs_df = materialize(docs_df.withColumn("tags", create_map(lit("kind"), "source")))
    expected_dtypes, remaining_ids, dropped_by_stage = docs_df.dtypes, set(TEXTS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, location))
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        dropped_by_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids &= rows_by_id.keys()
        assert docs_df.dtypes == expected_dtypes

    assert dropped_by_stage == [set(JUNK_TEXTS), {301, 302}, {312}, {320}]
    expected = TEXTS | {311: TEXTS[311].removesuffix(PASSAGE)}
    assert all(
        (rows_by_id[n].text, rows_by_id[n].n_chars) == (expected[n], len(expected[n]))
        for n in remaining_ids
    )


def test_passage_deduplication_leaves_edge_case_rows_unchanged(spark, location):
    docs_df = corpus(spark, edge_case_rows())
    assert_same_rows(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, location), docs_df
    )


def test_pipeline_packs_retained_documents(spark, location):
    pieces = corpus_pipeline.run(spark, location).collect()
    assert {row.doc_id for row in pieces} == {*CLEAN_TEXTS, 300, 310, 311}
    assert all(len(row.token_ids) == 4 * row.length for row in pieces)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, location, name, stage):
    assert stage(spark, corpus(spark, []), location).collect() == []


def test_passage_deduplication_filter_does_not_evaluate_udf_twice(
    spark, location, capsys
):
    corpus_pipeline.cut_repeated_passages(
        spark, corpus(spark, INJECTED_TEXTS.items()), location
    ).explain()
    assert capsys.readouterr().out.count("apply(") == 1
