"""Small test corpora and shared reference implementations. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

# Extra columns whose names collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = """
    score label features fingerprint component_id spans matches start length ids part row copy
    shared repeats content metadata measures lines token host path rule verdict _salt count
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two words\n",
    "no\u00a0break em\u2003space next\u0085line unit\x1fseparator nul\x00byte",
    "Ünïcode ÉTÉ e\u0301 Straße Привет 😀 𝒳 漢字",
    "x" * 70_000,
    "again " * 3_000,
]

SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(random_words(rng, word_count))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def documents(
    spark: SparkSession, input_rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition documents DataFrame with clashing columns from ``(doc_id, text)``."""
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in input_rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_clashing_columns(frame(spark, schema, rows).repartition(3))
