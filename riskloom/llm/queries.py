"""Named queries that run each operator with default settings on all documents in a data directory.

Queries return digests instead of long texts so that runs are cheap to compare. Where a result can
be expressed in DuckDB SQL, the equivalent statement is a ``*_SQL`` constant next to the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from riskloom.llm.bloom import filter_documents_by_id
from riskloom.llm.decontamination import flag_contamination
from riskloom.llm.kneser_ney import KneserNeyModel
from riskloom.llm.near_dedup import find_near_duplicates
from riskloom.llm.packing import pack_sequences, write_sequences
from riskloom.llm.quality import judge_quality
from riskloom.llm.sharding import write_shards
from riskloom.llm.substring_dedup import remove_repeated_words
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from riskloom.llm.tokenization import encode_and_decode, load_tokenizer
from riskloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from riskloom.session import create_scratch_dir
from riskloom.sources.inputs import repartition_small_input

SHARDS = 8
WORD_TOKENIZER = "word_bpe_49k.json"
LOSSLESS_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards of equal row count and return their assignments."""
    output_path = f"{create_scratch_dir(spark)}/shards"
    return write_shards(
        read_table(spark, data_dir, "documents"), output_path, SHARDS
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document and return counts and text digests."""
    normalized_text = trim(regexp_replace(coalesce("text", lit("")), r"[ \t-\r]+", " "))
    return remove_repeated_words(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


WORDS_WITHOUT_REPEATS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS sequence
    FROM places
), repeats AS (
    SELECT *, len(sequence) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY sequence) AS repeated
    FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that overlap a benchmark item and count the overlapping tokens."""
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = flag_contamination(read_documents(spark, data_dir), benchmark)
    return flagged.select("doc_id", "contaminated", "overlap_tokens", "first_item")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, write them and read them back."""
    tokenizer = load_tokenizer(spark, LOSSLESS_TOKENIZER)
    sequences = pack_sequences(read_table(spark, data_dir, "documents"), tokenizer)
    return write_sequences(sequences, f"{create_scratch_dir(spark)}/sequences")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    clustered = find_near_duplicates(read_documents(spark, data_dir))
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reached
GROUP BY doc_id
"""


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings repeated anywhere in the corpus and return counts and digests."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents labelled high quality, then score and flag all by perplexity."""
    documents = read_table(spark, data_dir, "documents")
    high_quality_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    model = KneserNeyModel.train(filter_documents_by_id(documents, high_quality_labels))
    scored = judge_quality(documents, model)
    return scored.select("doc_id", "lang", "perplexity", "threshold", "kept")


def _is_held_out() -> Column:
    """Return a predicate for the third of ids held out to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    return score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-level BPE token count and digests of its ids and decoded text."""
    tokenizer = load_tokenizer(spark, WORD_TOKENIZER)
    return encode_and_decode(read_documents(spark, data_dir), tokenizer).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
