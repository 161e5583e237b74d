"""What the terms of a corpus say about its groups, and about each other."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from filmloom.scratch import materialize, materialize_with_metric


def find_significant_terms(rows: DataFrame, min_texts: int) -> DataFrame:
    """``(group, term, group_df, df, score)`` for terms that are commoner in a group than overall.

    ``rows`` are postings with the list of ``groups`` their text belongs to. With p the share of a
    group's texts that hold a term and q that of all texts, the score (p - q) * p / q rewards both
    the absolute and the relative rise.
    """
    # A null group stands for all texts, and a null term for any term.
    counts = materialize(
        rows.selectExpr(
            "*", "explode(array_append(coalesce(groups, array()), NULL)) AS group"
        )
        .selectExpr(
            "group", "explode(if(leads, array(term, NULL), array(term))) AS term"
        )
        .groupBy("group", "term")
        .count()
    )
    overall = counts.filter("group IS NULL")
    by_group = counts.filter("group IS NOT NULL")
    texts = overall.filter("term IS NULL").select("count").scalar()
    return (
        by_group.selectExpr("group", "term", "count AS group_df")
        .filter(f"group_df >= {min_texts}")
        .join(
            by_group.filter("term IS NULL").selectExpr("group", "count AS size"),
            "group",
        )
        .join(overall.selectExpr("term", "count AS df"), "term")
        .withColumns({"p": expr("group_df / size"), "q": col("df") / texts})
        .filter("p > q")
        .selectExpr("group", "term", "group_df", "df", "(p - q) * p / q AS score")
    )


def extract_term_pairs(texts: DataFrame, reach: int) -> DataFrame:
    """``(a, b)`` each time a term is followed within ``reach`` places by another, in ``terms``."""
    places = [f"at{step}" for step in range(reach + 1)]
    shifted = [
        f"slice(terms, {step}, size(terms)) AS {at}"
        for step, at in enumerate(places, 1)
    ]
    return (
        texts.selectExpr(*shifted)
        .selectExpr(f"inline(arrays_zip({', '.join(places)})) AS ({', '.join(places)})")
        .selectExpr("at0 AS a", f"explode(array({', '.join(places[1:])})) AS b")
        .filter("a != b")
    )


def compute_cooccurrences(texts: DataFrame, reach: int) -> DataFrame:
    """``(id, feature, count, lift)`` for any two terms that meet, either way round.

    The lift is the logarithm of how much more often than by chance (pointwise mutual information).
    """
    either_way = [expr("least(a, b) AS a"), expr("greatest(a, b) AS b")]
    pairs = materialize(extract_term_pairs(texts, reach).groupBy(either_way).count())
    meetings = pairs.selectExpr("stack(2, a, b, b, a) AS (id, feature)", "count")
    totals, everything = materialize_with_metric(
        meetings.groupBy("id").agg(expr("sum(count) AS total")),
        "coalesce(sum(total), 0)",
    )
    both_ways = "stack(2, a, b, a_total, b_total, b, a, b_total, a_total)"
    return (
        pairs.join(totals.toDF("a", "a_total"), "a")
        .join(totals.toDF("b", "b_total"), "b")
        .selectExpr(f"{both_ways} AS (id, feature, total, feature_total)", "count")
        .selectExpr(
            *meetings.columns,
            f"ln(count / total * {everything} / feature_total) AS lift",
        )
    )


def build_context_vectors(texts: DataFrame, reach: int) -> DataFrame:
    """Describe each term by the company it keeps, from rows with a list of ``terms`` in order.

    A context weighs by how often it meets the term and, above all, by its lift. A term's vector
    holds every context that beats chance, as ``(id, feature, weight, holders)``.
    """
    telling = compute_cooccurrences(texts, reach).filter("lift > 0")
    vectors = materialize(
        telling.selectExpr("id", "feature", "ln(1 + count) * lift * lift AS weight")
    )
    holders = vectors.groupBy("feature").agg(expr("count(*) AS holders"))
    # Every feature has holders, but only an outer join is left out where they are not used.
    return vectors.join(holders, "feature", "left")
