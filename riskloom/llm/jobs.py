"""Job entry points for the operators. Each reads Parquet documents and writes a new Parquet directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import (
    decontamination,
    fingerprints,
    near_dedup,
    packing,
    quality,
    sharding,
    substring_dedup,
    suffix_dedup,
    tokenization,
    toxicity,
)
from riskloom.llm.chosen_path import ChosenPath
from riskloom.llm.corpus import Corpus
from riskloom.llm.kneser_ney import KneserNeyModel
from riskloom.llm.suffix_index import MATCH_BYTES, SuffixIndex
from riskloom.sources.files import SharedPath


def drop_toxic(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    threshold: float = toxicity.THRESHOLD,
) -> None:
    """Train the toxicity classifier on the labelled documents and drop every document it flags."""
    documents_df = spark.read.parquet(documents)
    model = toxicity.train_toxicity(documents_df, spark.read.parquet(labels))
    toxicity.drop_toxic(documents_df, model, threshold).write.parquet(output)


def judge_quality(
    spark: SparkSession,
    documents: str,
    trusted: str,
    output: str,
    kept_share: float = quality.KEEP_FRACTION,
) -> None:
    """Add each document's perplexity under a model trained on trusted text, and a keep flag."""
    model = KneserNeyModel.train(spark.read.parquet(trusted))
    quality.judge_quality(
        spark.read.parquet(documents), model, kept_share
    ).write.parquet(output)


def drop_near_duplicates(
    spark: SparkSession, documents: str, output: str, percent: int = ChosenPath.percent
) -> None:
    """Keep the first document in each cluster of exact and near duplicates."""
    config = ChosenPath(percent=percent)
    near_dedup.drop_near_duplicates(
        spark.read.parquet(documents), config
    ).write.parquet(output)


def drop_repeated_words(
    spark: SparkSession,
    documents: str,
    output: str,
    window: int = substring_dedup.WINDOW_WORDS,
) -> None:
    """Remove word sequences that already appear in an earlier document."""
    substring_dedup.drop_repeated_words(
        spark.read.parquet(documents), window
    ).write.parquet(output)


def mark_repeated_bytes(
    spark: SparkSession, documents: str, output: str, match_bytes: int = MATCH_BYTES
) -> None:
    """Add the spans of all long duplicated byte strings, and the text with those spans removed."""
    documents_df = spark.read.parquet(documents)
    suffix_dedup.remove_repeated_bytes(documents_df, match_bytes).write.parquet(output)


def _read_texts_by_id(spark: SparkSession, documents: str) -> DataFrame:
    corpus = Corpus(spark.read.parquet(documents))
    if not corpus.has_unique_ids:
        raise ValueError("a lasting index knows documents by id, so each needs its own")
    return corpus.texts


def index_batch(
    spark: SparkSession, documents: str, index: str, sections: int = 256
) -> None:
    """Add a batch of new documents to a persistent suffix index, creating the index if needed."""
    if not SharedPath(spark, index).exists():
        SuffixIndex.create(spark, index, sections)
    SuffixIndex(spark, index).add(_read_texts_by_id(spark, documents))


def list_indexed_repeats(
    spark: SparkSession, documents: str, index: str, output: str
) -> None:
    """Write byte spans covering the long duplicated substrings across all indexed documents."""
    texts = _read_texts_by_id(spark, documents)
    spans = suffix_dedup.find_repeated_byte_spans(SuffixIndex(spark, index), texts)
    spans.withColumnRenamed("key", "doc_id").write.parquet(output)


def drop_contaminated(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Drop the documents that overlap a benchmark item."""
    documents_df = spark.read.parquet(documents)
    benchmark_df = spark.read.parquet(benchmark)
    decontamination.drop_contaminated(documents_df, benchmark_df).write.parquet(output)


def fingerprint(spark: SparkSession, documents: str, output: str) -> None:
    """Add each document's Order MinHash fingerprint."""
    fingerprints.fingerprint(spark.read.parquet(documents)).write.parquet(output)


def encode(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    tokenizer_dir: str | None = None,
) -> None:
    """Tokenize each document and add its token ids."""
    loaded_tokenizer = tokenization.load_tokenizer(spark, tokenizer, tokenizer_dir)
    tokenization.encode(spark.read.parquet(documents), loaded_tokenizer).write.parquet(
        output
    )


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    tokenizer_dir: str | None = None,
    sequence_length: int = packing.SEQUENCE_LENGTH,
) -> None:
    """Tokenize the documents and pack them into fixed-length training sequences."""
    loaded_tokenizer = tokenization.load_tokenizer(spark, tokenizer, tokenizer_dir)
    sequences = packing.pack_sequences(
        spark.read.parquet(documents), loaded_tokenizer, sequence_length
    )
    packing.write_sequences(sequences, output)


def shard(
    spark: SparkSession, documents: str, output: str, shards: int, seed: int = 0
) -> None:
    """Shuffle the documents uniformly into shards with equal row counts."""
    sharding.write_shards(spark.read.parquet(documents), output, shards, seed)
