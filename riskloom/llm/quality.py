"""Perplexity-based quality filtering, using a language model trained on trusted text.

Some languages are harder to predict than others, so the threshold is computed per language as a
quantile of its documents' perplexities.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, exp, expr, log

from riskloom.llm.corpus import Corpus, checkpoint_phase
from riskloom.llm.kneser_ney import BLOCK_BYTES, KneserNeyModel
from riskloom.operators.skew import lookup

KEEP_FRACTION = 0.9

# Perplexities are binned in relative steps of 0.01%. An exact per-language quantile then needs
# only one counter per bin, regardless of the number of documents.
STEPS_PER_NAT = 10_000


def judge_quality(
    documents: DataFrame,
    model: KneserNeyModel,
    keep_fraction: float = KEEP_FRACTION,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the full-text ``perplexity``, the per-``lang`` ``threshold`` and a ``kept`` flag.

    The threshold is the lowest bin that retains at least ``keep_fraction`` of a language's
    documents. All documents tied at the threshold are kept.

    Every row is returned and counted, including rows with null or duplicate ids. A null text is
    treated as empty and scored by the probability of an immediate end of text. A null ``lang`` is
    treated as a separate language. Empty input returns no rows. Other columns pass through unless
    their name collides with a result column.
    """
    if not 0 < keep_fraction <= 1:
        raise ValueError("the kept share must be above 0 and at most 1")
    corpus = Corpus(documents, using=("lang",))
    # Wrap the language in a struct to make the join key null-safe.
    languages = corpus.keyed.selectExpr(
        "key", "struct(string(lang) AS lang) AS language"
    )
    scores = languages.join(model.perplexities(corpus, block_bytes), "key")
    scores = checkpoint_phase(
        scores.withColumn("step", ceil(log("perplexity") * STEPS_PER_NAT))
    )
    threshold_bin = expr(
        f"percentile_disc({keep_fraction}D) WITHIN GROUP (ORDER BY step) AS last_step"
    )
    with_thresholds = lookup(
        scores, scores.groupBy("language").agg(threshold_bin), "language", "key"
    )
    return corpus.result(
        corpus.keyed.join(with_thresholds, "key"),
        perplexity="perplexity",
        threshold=exp(col("last_step") / STEPS_PER_NAT),
        kept=col("step") <= col("last_step"),
    )
