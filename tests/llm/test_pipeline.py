"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from tallymart.llm.__main__ import main
from tallymart.session import materialize
from tests.llm.support import generate_text, read_table_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus():
    clean_rows = [
        (n, generate_text(n, 120, language), language)
        for n, language in enumerate(["en", "fr"] * 20)
    ]
    edge_case_rows = [
        (100, generate_text(100, 120, "el"), None),
        (101, None, "en"),
        (102, "", None),
        (103, clean_rows[0][1], "en"),
        (104, clean_rows[1][1] + " ouai", "fr"),
        (105, f"{generate_text(105, 100)}\n{clean_rows[2][1][:400]}", "en"),
        (106, clean_rows[4][1][100:300], "en"),
        (107, generate_text(107, 60_000), None),
        (None, generate_text(108, 50), "en"),
        clean_rows[6],
    ]
    return [
        (*row, None, row[1] and len(row[1]) or 0) for row in clean_rows + edge_case_rows
    ]


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA).coalesce(2)
    docs = with_conflicting_columns(
        docs, "score", "rejected", "class_id", "kept", "shard", "ids"
    )
    docs = docs.selectExpr(
        "*", "map('seen', array(timestamp '2018-01-01')) AS `a.b`", "1.5 AS row"
    )
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused")))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])

    ids = [
        {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")} for df in stage_dfs
    ]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [{100, 101, 102}, {103, 104}, {106}, set()]
    remaining_rows = [tuple(row[:5]) for row in stage_dfs[3].collect()]
    trimmed_text = generate_text(105, 100) + "\n"
    assert set(remaining_rows) - set(corpus) == {
        (105, trimmed_text, "en", None, len(trimmed_text))
    }
    assert len(remaining_rows) == len(set(remaining_rows))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    def run_pipeline(input_dir, **predicates):
        stages = [
            (
                name,
                lambda spark, docs, data_dir, predicate=predicate: docs.filter(
                    predicate
                ),
            )
            for name, predicate in predicates.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_resumable(
            spark, str(input_dir), f"{tmp_path}/stages"
        )

    spark.createDataFrame(corpus[:5], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    failing_predicate = "if(doc_id = 2, raise_error('power cut'), true)"
    with pytest.raises(Exception, match="power cut"):
        run_pipeline(tmp_path, first="doc_id > 0", second=failing_predicate)
    assert collect_sorted_rows(
        run_pipeline(tmp_path, first=failing_predicate, second="doc_id < 3"), "doc_id"
    ) == [(1,), (2,)]
    with pytest.raises(ValueError, match="holds the stages of"):
        run_pipeline(tmp_path / "other")


def test_cli_writes_report(spark, corpus, tmp_path):
    spark.createDataFrame(corpus, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    main(["token_budgets", str(tmp_path), f"{tmp_path}/out"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").filter("over_limit"), "doc_id"
    ) == [(107,)]


def test_deduplicates_sample_data_and_retains_most_documents(spark, sample):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(sample, "documents")}
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, sample), "doc_id"
        )
    }
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.8 * len(texts)
    )
