"""Build the inverted index used for search.

A *posting* records a term's frequency (``tf``) in a unit of text, and that unit's length in
terms (``dl``).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, posexplode

from filmloom.catalogue import Catalogue
from filmloom.functions import bm25
from filmloom.functions.analysis import Tokenizer, raw_tokens
from filmloom.operators.skew import HOT_KEY_THRESHOLD, split_skewed_credits
from filmloom.operators.units import (
    UNIT_KEY,
    Fields,
    extract_catalogue_strings,
    extract_catalogue_units,
    filter_fields,
    is_from_credits,
)
from filmloom.schemas import TEXT_FIELDS
from filmloom.scratch import materialize

FIELD_KEY = ["index_name", "field"]
TERM_KEY = [*FIELD_KEY, "term"]


def postings(
    texts: DataFrame, analyzer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Explode ``text_col`` into one row per distinct ``term``, with ``tf`` and ``dl``.

    ``leads`` flags the first posting of each text, so texts can be counted without a distinct.
    """
    other_cols = [name for name in texts.columns if name != text_col]
    exploded = texts.select("*", posexplode(analyzer.term_counts(text_col)))
    return exploded.selectExpr(*other_cols, "col.*", "pos = 0 AS leads")


def build_catalogue_postings(
    catalogue: Catalogue,
    analyzer: Tokenizer,
    fields: Fields = TEXT_FIELDS,
    limit: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Build postings for the given fields directly from the catalogue tables.

    A unit is normally analysed as one text. For films with more than ``limit`` credits, each credit
    is analysed separately and the counts are summed, so the cast is never collected into one row.
    """
    skewed = None
    if credit_fields := filter_fields(fields, is_from_credits):
        catalogue, skewed = split_skewed_credits(catalogue, "film_work_id", limit)
    postings_df = postings(extract_catalogue_units(catalogue, fields), analyzer)
    if skewed is None:
        return postings_df
    unit_window = f"OVER (PARTITION BY {', '.join(UNIT_KEY)})"
    return postings_df.unionByName(
        postings(extract_catalogue_strings(skewed, credit_fields), analyzer)
        .groupBy(*UNIT_KEY, "term")
        .agg(expr("sum(tf) AS tf"))
        .selectExpr(
            "*",
            f"sum(tf) {unit_window} AS dl",
            f"term = min(term) {unit_window} AS leads",
        )
    )


def build_catalogue_vocabulary(
    catalogue: Catalogue, analyzer: Tokenizer, fields: Fields
) -> DataFrame:
    """Return each field's distinct terms, analysing only unique tokens and collecting no lists."""
    strings = extract_catalogue_strings(catalogue, fields)
    tokens = strings.select(
        *FIELD_KEY, explode(raw_tokens("text")).alias("text")
    ).distinct()
    return postings(tokens, analyzer).select(TERM_KEY).distinct()


def count_terms(postings_df: DataFrame, weight: str = "1") -> DataFrame:
    """Count the matching units (``df``) and total occurrences (``total_tf``) per field and term.

    ``weight`` may name a column of row multipliers, such as -1 to subtract a row.
    """
    return postings_df.groupBy(TERM_KEY).agg(
        expr(f"sum({weight}) AS df"), expr(f"sum({weight} * tf) AS total_tf")
    )


def count_lengths(postings_df: DataFrame, weight: str = "1") -> DataFrame:
    """Count ``units`` per field and length. Unlike a maximum, a histogram supports subtraction."""
    return (
        postings_df.filter("leads")
        .groupBy(*FIELD_KEY, "dl")
        .agg(expr(f"sum({weight}) AS units"))
    )


@dataclass(frozen=True)
class TermIndex:
    """Postings and their `count_terms` and `count_lengths` aggregates."""

    postings: DataFrame
    terms: DataFrame
    lengths: DataFrame

    @classmethod
    def of(cls, postings_df: DataFrame) -> "TermIndex":
        """Build an index, counting terms and lengths in one pass without materializing postings."""
        # Emit each unit's first posting twice, so it also counts towards the length histogram.
        counts = materialize(
            postings_df.selectExpr(
                "*", "explode(if(leads, array(NULL, dl), array(NULL))) AS length"
            )
            .groupBy(
                *FIELD_KEY, "length", expr("if(length IS NULL, term, NULL) AS term")
            )
            .agg(expr("count(*) AS units"), expr("sum(tf) AS total_tf"))
        )
        terms = counts.filter("length IS NULL").selectExpr(
            *TERM_KEY, "units AS df", "total_tf"
        )
        lengths = counts.filter("length IS NOT NULL").selectExpr(
            *FIELD_KEY, "length AS dl", "units"
        )
        return cls(postings_df, terms, lengths)

    @classmethod
    def of_terms(cls, postings_df: DataFrame, terms: DataFrame) -> "TermIndex":
        """Build a temporary index of only ``terms``. Length counts still cover all units."""
        term_flags = terms.selectExpr(*TERM_KEY, "true AS wanted").distinct()
        masked_cols = [
            f"if(wanted, {c}, NULL) AS {c}" for c in ("id", "element_id", "term", "tf")
        ]
        materialized = materialize(
            postings_df.join(term_flags, TERM_KEY, "left")
            .filter("wanted OR leads")
            .groupBy(*FIELD_KEY, *map(expr, masked_cols), "dl", "leads")
            .count()
        )
        matched = materialized.filter("term IS NOT NULL")
        return cls(matched, count_terms(matched), count_lengths(materialized, "count"))

    @classmethod
    def of_descriptions(cls, catalogue: Catalogue, analyzer: Tokenizer) -> "TermIndex":
        """Build a temporary index of movie descriptions."""
        postings_df = materialize(
            build_catalogue_postings(catalogue, analyzer, {"movies": ["description"]})
        )
        return cls(postings_df, count_terms(postings_df), count_lengths(postings_df))

    def field_sizes(self) -> DataFrame:
        """Return ``units``, ``total_terms``, ``avgdl`` and ``max_dl`` per field."""
        sizes = self.lengths.groupBy(FIELD_KEY).agg(
            expr("sum(units) AS units"),
            expr("sum(units * dl) AS total_terms"),
            expr("sum(units * dl) / sum(units) AS avgdl"),
            expr("max(dl) AS max_dl"),
        )
        # Safe to broadcast: at most one row per declared text field.
        return broadcast(sizes)

    def term_stats(self) -> DataFrame:
        """Return ``df``, ``total_tf``, ``idf`` and the field's ``avgdl`` per field and term."""
        return self.terms.join(self.field_sizes(), FIELD_KEY).select(
            *TERM_KEY, "df", "total_tf", bm25.idf().alias("idf"), "avgdl"
        )

    def field_stats(self) -> DataFrame:
        """Return `field_sizes` with the number of ``distinct_terms``."""
        vocabulary = self.terms.groupBy(FIELD_KEY).agg(
            expr("count(*) AS distinct_terms")
        )
        return vocabulary.join(self.field_sizes(), FIELD_KEY).select(
            *FIELD_KEY, "units", "total_terms", "distinct_terms", "avgdl", "max_dl"
        )
