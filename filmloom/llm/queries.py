"""Queries that run each operator on a data directory with production settings.

The directory holds ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality,
toxic)``, ``benchmark (item_id, text)`` and ``pages (page_id, url)``. Long outputs are reported as
checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count_distinct,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
    when,
)

from filmloom.frames import create_literal_frame
from filmloom.llm.corpus import filter_with_doc_id, read_corpus_table
from filmloom.llm.decontamination import find_leaks
from filmloom.llm.packing import pack_documents
from filmloom.llm.pii import KINDS, find_personal_data
from filmloom.llm.quality import score_quality
from filmloom.llm.repetition import evaluate_repetition
from filmloom.llm.simhash import group_near_duplicates
from filmloom.llm.substrings import remove_repeated_passages
from filmloom.llm.token_files import read_token_files, write_token_files
from filmloom.llm.tokens import resolve_tokenizer_path
from filmloom.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from filmloom.llm.url_filter import (
    SITE_PRIORITY,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from filmloom.scratch import scratch_folder

SITES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _is_held_out() -> Column:
    """Flag documents in the 25% holdout split, whose labels must not be used for training."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out()).select(
        "doc_id", col(label_col).alias("label")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled training split in ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 2,048 token ``ids``, with provenance and checksums."""
    sequences = pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=1
    )
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "batch",
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by co-training, and flag scores of 0.5 or more as ``kept``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_quality(docs, _read_training_labels(spark, data_dir, "quality"))
    meets_threshold = (col("score") >= 0.5).alias("kept")
    return scores.select(
        "doc_id",
        "score",
        meets_threshold,
        "content_score",
        "metadata_score",
        _is_held_out(),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first, and report word counts and a checksum."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity."""
    docs = filter_with_doc_id(read_corpus_table(spark, data_dir, "documents"))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    scores = train_toxicity_model(spark, data_dir).score(docs)
    return scores.select("doc_id", _is_held_out(), "score", predicted)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII by kind, and list all spans, obfuscated or not."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter("plain", lambda span: span.kind == kind)).cast("long")

    detections = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return detections.withColumn(
        "plain", F.filter("spans", lambda span: ~span.disguised)
    ).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination flag, matched item count and closest match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    leak_summary = leaks.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min(struct("edits", "item_id")).alias("closest"),
    )
    return (
        filter_with_doc_id(docs)
        .select("doc_id")
        .join(leak_summary, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.item_id",
            "closest.edits",
        )
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the filter."""
    return evaluate_repetition(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest matching site ``rule``, else by a blocklist ``pattern``."""
    pages = read_corpus_table(spark, data_dir, "pages")
    site_rules = build_site_rules(
        create_literal_frame(spark, ["host", "path", "verdict"], SITES)
    )
    is_site_rule = col("priority") == SITE_PRIORITY
    return classify_urls(
        pages, site_rules.unionByName(build_pattern_rules(spark))
    ).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences whose lengths are powers of two."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_training_sequences(docs, tokenizer_dir).drop("ids")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to ``output_dir``, then read them back and summarize each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = output_dir or scratch_folder(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
