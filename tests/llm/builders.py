"""Test document builders. All texts and the edits applied to them are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that collide with the operators' intermediate columns or need escaping.
PASSTHROUGH_COLUMNS = (
    "key",
    "Bucket",
    "computed",
    "spans",
    "node",
    "size",
    "count",
    "_column0",
    "a.b`c",
)


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate a sequence of synthetic words, some accented, that is specific to the seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pé ra si tü vo xa".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy with ``num_edits`` random words replaced by unique ones."""
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"x{seed}y{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def documents(
    spark: SparkSession,
    texts: list[str | None],
    ids: list | None = None,
    **extra_columns: list,
) -> DataFrame:
    """Build a DataFrame from texts and extra string columns. IDs default to a range from 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        **{
            name: pa.array(values, pa.string())
            for name, values in {"text": texts, **extra_columns}.items()
        },
    }
    return spark.createDataFrame(pa.table(columns))


# In document order: a null text, blank texts, a very long text, a duplicate row and a null ID.
EDGE_CASE_IDS = [-5, 1, 2, 3, 4, 4, 2**62, None]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    text(1, 60_000),
    text(2, 80),
    text(2, 80),
    "é",
    text(2, 80),
]


def make_edge_case_documents(
    spark: SparkSession, *conflicting_columns: str
) -> DataFrame:
    """Build the edge-case rows with passthrough columns and ones that collide with output names."""
    column_names = (
        *PASSTHROUGH_COLUMNS,
        *(name.upper() for name in conflicting_columns),
    )
    extra_columns = {name: [name] * len(EDGE_CASE_IDS) for name in column_names}
    return documents(
        spark, EDGE_CASE_TEXTS, EDGE_CASE_IDS, lang=["en", None] * 4, **extra_columns
    )


def collect_sorted_by_doc_id(result_df: DataFrame, *tie_breakers: str) -> list[dict]:
    rows = result_df.toArrow().to_pylist()
    return sorted(
        rows,
        key=lambda row: (
            row["doc_id"] is None,
            row["doc_id"],
            *map(row.get, tie_breakers),
        ),
    )


def check_passthrough_and_collect(
    result_df: DataFrame, *tie_breakers: str
) -> list[dict]:
    """Assert that the edge-case IDs and passthrough columns are intact; return the sorted rows."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    rows = collect_sorted_by_doc_id(result_df, *tie_breakers)
    assert [row["doc_id"] for row in rows] == EDGE_CASE_IDS
    assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)
    return rows
