"""End-to-end tests for the pipeline from documents to token IDs. The email address used here is fictitious."""

import random

from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerhouse import session
from ledgerhouse.llm.tokenizer_files import BYTE_LEVEL_TOKENIZER, read_definition
from ledgerhouse.session import create_literal_df, written_out
from tests.llm.corpus import make_edge_case_documents, random_words


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    story, question, letter = (
        " ".join(random_words(random.Random(seed), 100)) for seed in range(3)
    )
    create_literal_df(
        spark, [(1, question)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    extra_rows = [
        (20, story),
        (21, f"{story} again"),
        (22, f"quiz: {question}"),
        (23, f"{letter} jane [at] example.com"),
    ]
    docs_df = make_edge_case_documents(spark, extra_rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = written_out(stage(spark, docs_df, str(tmp_path)))
        rows_by_stage[name] = docs_df.collect()

    ids = {
        name: sorted(row.doc_id or 0 for row in rows)
        for name, rows in rows_by_stage.items()
    }
    assert ids["language_id"] == [-8, 0, 4, 4, 5, 5, 7, 9, 20, 21, 22, 23]
    assert (
        set(ids["language_id"]) - set(ids["near_duplicates"]) == {21}
        and ids["near_duplicates"].count(4) == 1
    )
    assert set(ids["near_duplicates"]) - set(ids["decontamination"]) == {22}
    assert ids["decontamination"] == ids["pii"] == ids["bpe"]
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["pii"])
    [token_ids] = [row.token_ids for row in rows_by_stage["bpe"] if row.doc_id == 23]
    assert (
        Tokenizer.from_str(read_definition(BYTE_LEVEL_TOKENIZER)).decode(token_ids)
        == f"{letter} [EMAIL]"
    )


def test_empty_input_returns_no_rows_and_intermediate_tables_are_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path / "shared"))
    create_literal_df(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    make_edge_case_documents(spark).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(list(tmp_path.glob("shared/*/_SUCCESS"))) == 1
    assert (tmp_path / "documents.parquet/_SUCCESS").exists()
