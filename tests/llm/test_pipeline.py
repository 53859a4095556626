import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from riskloom.llm.corpus import checkpoint_phase
from tests.llm.builders import (
    PASSTHROUGH_COLUMNS,
    documents,
    replace_random_words,
    collect_sorted_by_doc_id,
    generate_words,
    text,
)


def test_each_stage_processes_previous_stage_output(spark, medium_data):
    # The toxic text and the benchmark contamination are injected for this test.
    benchmark_item = pq.read_table(f"{medium_data}/benchmark.parquet")["text"][
        0
    ].as_py()
    texts = [
        f"{text(1, 200)} you stupid worthless idiot moron",
        text(1, 200),
        " ".join(replace_random_words(generate_words(1, 200), 0, 2)),
        f"{text(2, 90)} {text(1, 60)}",
        text(1, 55),
        f"{text(3, 50)} {benchmark_item}",
        None,
        "",
        text(4, 30_000),
        text(4, 30_000),
        text(5, 20),
    ]
    extra_columns = {
        name: [name] * len(texts)
        for name in (*PASSTHROUGH_COLUMNS, "kept", "is_toxic", "n_words")
    }
    docs_df = documents(spark, texts, [*range(9), 8, None], **extra_columns)
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in STAGES[:-1]:
        docs_df = checkpoint_phase(stage(spark, docs_df, medium_data))
        rows = collect_sorted_by_doc_id(docs_df)
        doc_ids_by_stage.append([row["doc_id"] for row in rows])
        assert docs_df.dtypes == input_dtypes and all(
            row[name] == name for row in rows for name in extra_columns
        )
    assert doc_ids_by_stage == [
        [1, 2, 3, 4, 5, 6, 7, 8, 8, None],
        [1, 3, 4, 5, 6, 7, 8, None],
        [1, 3, 5, 6, 7, 8, None],
        [1, 3, 6, 7, 8, None],
    ]
    assert (rows[1]["text"], rows[1]["n_chars"]) == (
        f"{text(2, 90)} ",
        len(text(2, 90)) + 1,
    )
    encoded_rows = collect_sorted_by_doc_id(STAGES[-1][1](spark, docs_df, medium_data))
    assert [bool(row["token_ids"]) for row in encoded_rows] == [
        True,
        True,
        False,
        False,
        True,
        True,
    ]


def test_empty_input_returns_empty_result(spark, small_data, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{small_data}/{name}")[:0], tmp_path / name)
    encoded_df = run(spark, str(tmp_path))
    assert encoded_df.isEmpty() and "token_ids" in encoded_df.columns
