import pytest

from riskloom.llm.__main__ import main
from riskloom.llm.queries import LOSSLESS_TOKENIZER
from tests.llm.builders import documents, text

# Command line -> (expected row count for three input documents, an expected output column).
COMMANDS = {
    "drop-toxic --labels {table} --threshold 0.99": (3, "text"),
    "judge-quality --trusted {table} --kept-share 0.5": (3, "kept"),
    "drop-near-duplicates --percent 80": (2, "text"),
    "drop-repeated-words --window 20": (2, "text"),
    "mark-repeated-bytes --match-bytes 50": (3, "removed_spans"),
    "drop-contaminated --benchmark {table}": (0, "text"),
    "fingerprint": (3, "fingerprint"),
    f"encode --tokenizer {LOSSLESS_TOKENIZER}": (3, "token_ids"),
    f"pack --tokenizer {LOSSLESS_TOKENIZER} --sequence-length 1024": (1, "input_ids"),
    "shard --shards 2 --seed 5": (3, "slot"),
}


@pytest.mark.parametrize("line", COMMANDS, ids=lambda line: line.split()[0])
def test_command_writes_expected_output(spark, tmp_path, output, line):
    input_path = str(tmp_path / "table")
    input_df = documents(spark, [text(1, 30), text(2, 30), text(1, 30)])
    input_df.selectExpr(
        "*", "'en' AS lang", "doc_id AS item_id", "0 AS toxic"
    ).write.parquet(input_path)
    main(
        [
            *line.format(table=input_path).split(),
            "--documents",
            input_path,
            "--output",
            output,
        ]
    )
    output_df, (expected_count, expected_column) = (
        spark.read.parquet(output),
        COMMANDS[line],
    )
    assert output_df.count() == expected_count and expected_column in output_df.columns


def test_batches_are_indexed_incrementally_and_require_unique_ids(
    spark, tmp_path, output
):
    def index_batch(batch_dir: str, ids: list[int]) -> None:
        documents(spark, [text(1, 60)] * len(ids), ids).write.parquet(
            f"{tmp_path}/{batch_dir}"
        )
        main(
            f"index-batch --documents {tmp_path}/{batch_dir} {index_option} --sections 2".split()
        )

    index_option = f"--index {tmp_path}/index"
    index_batch("day1", [1])
    index_batch("day2", [2])
    with pytest.raises(ValueError, match="each needs its own"):
        index_batch("repeated", [3, 3])
    main(
        f"list-indexed-repeats --documents {tmp_path}/day* {index_option} --output {output}".split()
    )
    assert {row.doc_id for row in spark.read.parquet(output).collect()} == {1, 2}
