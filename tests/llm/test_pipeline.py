import pytest

import corpus_pipeline
from micspark.llm.queries import read_table
from tests.llm.corpus import edge_case_rows, random_text, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, table_dir, rows, labels=(), items=()):
    docs_df = spark.createDataFrame(
        [(*row, None, "web", row[1] and len(row[1]) or None) for row in rows],
        DOCUMENT_SCHEMA,
    )
    with_clashing_columns(docs_df).write.parquet(f"{table_dir}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, toxic int").write.parquet(
        f"{table_dir}/labels.parquet"
    )
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(
        f"{table_dir}/benchmark.parquet"
    )
    return str(table_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    # The insult is synthetic test data.
    toxic_rows = [
        (100 + i, f"{random_text(i, 30)} you worthless clown") for i in range(30)
    ]
    clean_rows = [(200 + i, random_text(-i - 1, 30)) for i in range(60)]
    article = random_text("article", 400)
    benchmark_text = random_text("leak", 20)
    injected_rows = [
        (10, f"{random_text('first', 30)}\nAll rights reserved."),
        (11, f"{random_text('second', 30)}\nall rights reserved"),
        (12, article),
        (13, article.replace(" ", "\n", 200)),
        (14, f"{random_text('host', 40)} {benchmark_text}"),
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in toxic_rows + clean_rows]
    table_dir = write_tables(
        spark,
        tmp_path,
        [*toxic_rows, *clean_rows, *injected_rows, *edge_case_rows()],
        labels,
        [(1, benchmark_text)],
    )

    docs_df, removed_ids_by_stage = read_table(spark, table_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, table_dir).write.parquet(f"{table_dir}/{name}.parquet")
        input_df, docs_df = docs_df, read_table(spark, table_dir, name)
        assert docs_df.dtypes == input_df.dtypes
        removed_ids_by_stage[name] = sorted(
            (
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            ),
            key=str,
        )
    assert removed_ids_by_stage == {
        "toxicity": list(range(100, 130)),
        "line_dedup": [4],
        "simhash_near_dedup": [13, 2, 3, None],
        "benchmark_decontamination": [14],
    }
    deduped_row = docs_df.filter("doc_id = 11").first()
    assert (deduped_row.text, deduped_row.n_chars) == (
        random_text("second", 30),
        len(random_text("second", 30)),
    )
    first_pieces_df = (
        corpus_pipeline.run(spark, table_dir).filter("piece = 0").select("doc_id")
    )
    assert sorted(first_pieces_df.collect(), key=str) == sorted(
        docs_df.select("doc_id").collect(), key=str
    )


@pytest.mark.parametrize("rows, pieces", [([], []), ([(None, None)], [(None, 1, 0)])])
def test_handles_empty_and_all_null_corpora(spark, tmp_path, rows, pieces):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert packed_df.select("doc_id", "length", "offset").collect() == pieces
