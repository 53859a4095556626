"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing ``documents``,
``labels`` and ``benchmark``. Its result is checkpointed to Parquet and read back as the next
stage's ``docs``, so losing an executor recomputes at most one stage. All stages except the last
preserve their input columns, regardless of column names.

Null text is treated as empty, and no stage drops a document for being empty. Each row is a separate
document, so repeated rows are duplicates; null ids sort last. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.corpus import checkpoint_phase
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.queries import (
    WORD_TOKENIZER,
    read_documents,
    read_table,
    toxicity_model,
)
from riskloom.llm.substring_dedup import drop_repeated_words
from riskloom.llm.tokenization import encode_and_decode, load_tokenizer
from riskloom.llm.toxicity import drop_toxic
from riskloom.session import build_session

# Removing shorter matches would break up sentences that only share a common phrase. This is roughly
# the 50 tokens of Lee et al., "Deduplicating training data makes language models better", 2022.
PASSAGE_LENGTH_WORDS = 40


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents this leaves empty."""
    return drop_repeated_words(docs, PASSAGE_LENGTH_WORDS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its token ids and their decoded text."""
    encoded_df = encode_and_decode(docs, load_tokenizer(spark, WORD_TOKENIZER))
    return encoded_df.drop("text", "token_bytes")


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_phase(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
