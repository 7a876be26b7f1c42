import pytest

import corpus_pipeline
from routerisk.llm import queries
from routerisk.llm.__main__ import main
from tests.llm.support import generate_sentence, write_tables
from tests.llm.test_classifiers import generate_toxic_text


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, folder
):
    question = generate_sentence("question", 30)
    clean = [(i, generate_sentence(i, 80)) for i in range(100)]
    toxic = [(i, generate_toxic_text(i, 80)) for i in range(100, 130)]
    duplicates = [(200, clean[0][1]), (201, clean[1][1] + " more"), clean[2]]
    # The password is a dummy value for this test.
    leaks = [
        (300, f"{generate_sentence(300, 50)} {question}"),
        (400, "The password: opensesame is weak"),
    ]
    edge_cases = [
        (500, None),
        (501, ""),
        (None, "no id"),
        (502, generate_sentence(502, 120_000)),
    ]
    labels = [(i, 1, int(i >= 100)) for i in range(125)]
    rows = clean + toxic + duplicates + leaks + edge_cases
    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, question)]
    )

    docs_df = queries.read(spark, data_dir, "documents").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    dropped_ids, (*cleaning_stages, (_, final_stage)) = {}, corpus_pipeline.STAGES
    for name, apply_stage in cleaning_stages:
        cleaned_df = folder.write_table(name, apply_stage(spark, docs_df, data_dir))
        assert cleaned_df.dtypes == docs_df.dtypes
        dropped_ids[name] = {
            row.doc_id
            for row in docs_df.select("doc_id")
            .exceptAll(cleaned_df.select("doc_id"))
            .collect()
        }
        docs_df = cleaned_df
    assert list(dropped_ids.values()) == [
        set(range(100, 130)),
        {2, 200, 201},
        {300},
        set(),
    ]

    texts = dict([*clean, *edge_cases, (400, "The password: <redacted> is weak")])
    expected = {
        doc_id: (text, None if text is None else len(text))
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()
    } == expected
    result_df = final_stage(spark, docs_df, data_dir)
    assert {row.doc_id for row in result_df.collect()} == set(texts)
    assert corpus_pipeline.run(spark, data_dir).exceptAll(result_df).isEmpty()


@pytest.mark.parametrize(
    "query", [*queries.QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_cli_runs_query_and_writes_result(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path, documents=[(7, "So: two plus two?")], benchmark=[(3, "Two plus two")]
    )
    main(
        ["benchmark_overlap", data_dir, "--result-dir", folder.path_of("result")], spark
    )
    assert folder.read_table("result").collect() == [(7, True, 1, "3", 0)]
