"""Convert raw documents to training sequences in five stages, materializing after each one.

Each stage takes the session, the previous stage's output, and the data directory. All but the
last preserve the input columns. Null text is treated as empty and stays null, extra columns pass
through, and empty input gives empty output. The second stage drops rows with a null id and
duplicate rows, and also deduplicates all texts without words to a single document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from filmloom.llm.corpus import read_corpus_table
from filmloom.llm.decontamination import drop_contaminated
from filmloom.llm.pii import redact_personal_data
from filmloom.llm.queries import train_toxicity_model, build_training_sequences
from filmloom.llm.simhash import drop_near_duplicates
from filmloom.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a model trained on the labelled documents in ``sf_dir``."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document of each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` from the redacted text."""
    return redact_personal_data(docs).withColumn(
        "n_chars", coalesce(length("text"), "n_chars")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences of token ids whose lengths are powers of two."""
    return build_training_sequences(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
