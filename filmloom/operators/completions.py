"""Build an autocomplete index of the top titles and names per prefix.

A prefix is stored if it is one character long, or if its parent (the prefix without its last
character) has more matches than fit in the suggestion list. For any longer query, the client
filters the list of the longest stored prefix, which contains all of its matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr, lit

from filmloom.catalogue import Catalogue, filter_with_modified_time
from filmloom.functions.edits import normalise_name
from filmloom.functions.values import valid_rating_or_null
from filmloom.operators.documents import person_links
from filmloom.operators.ordering import top_per_group
from filmloom.scratch import materialize, materialize_with_metric

_LABEL = ["index_name", "label"]
_TYPED = ["index_name", "typed"]
_INITIAL_PROBE_LENGTH = 8

# Target number of prefixes for each task to generate and then count or sort.
_BEGINNINGS_PER_TASK = 500_000


def get_weighted_names(catalogue: Catalogue) -> DataFrame:
    """Return ``(index_name, id, display_name, weight)`` for movies and people.

    Movies are weighted by rating and people by film count.
    """
    film_counts = person_links(catalogue).drop("role").distinct().groupBy("id").count()
    people = filter_with_modified_time(catalogue.person).join(film_counts, "id", "left")
    return (
        filter_with_modified_time(catalogue.film_work)
        .select(lit("movies"), "id", "title", valid_rating_or_null("rating"))
        .union(
            people.selectExpr(
                "'person'", "id", "full_name", "double(coalesce(count, 0))"
            )
        )
        .toDF("index_name", "id", "display_name", "weight")
    )


def _with_max_prefix_length(labels: DataFrame, size: int) -> DataFrame:
    """Add ``reach``, an upper bound on the length of the label's stored prefixes.

    Prefixes are probed at doubling lengths, so the cost is linear in label length, not quadratic.
    """
    max_step_sql = (
        f"int(floor(log2(greatest(length(label) / {_INITIAL_PROBE_LENGTH}, 1))))"
    )
    probes = labels.selectExpr(
        "*", f"explode(sequence(0, {max_step_sql})) AS step"
    ).selectExpr(
        *labels.columns,
        f"left(label, shiftleft({_INITIAL_PROBE_LENGTH}, step)) AS typed",
    )
    match_counts = probes.groupBy(_TYPED).agg(expr("sum(count) AS matches"))
    frequent_prefixes = materialize(match_counts.filter(f"matches > {size}"))
    return (
        probes.join(frequent_prefixes, _TYPED, "left")
        .groupBy(labels.columns)
        .agg(expr("min(length(if(matches IS NULL, typed, label))) AS reach"))
    )


def _expand_prefixes(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Explode labels into prefixes, range partitioning first to colocate most equal prefixes."""
    rows = rows.repartitionByRange(num_partitions, *_LABEL)
    lengths = rows.selectExpr("*", "explode(sequence(1, reach)) AS length")
    return lengths.selectExpr("*", "left(label, length) AS typed").drop(
        "label", "reach", "length"
    )


def completions(names: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` names by weight and the ``matches`` count per prefix ``typed``.

    Matching uses lowercased names with whitespace collapsed and trimmed. Null weights sort last
    and ties go to the smaller id. Identical names are counted and limited to ``size`` rows before
    prefix expansion.
    """
    order_by = [desc_nulls_last("weight"), "id"]
    labelled = names.withColumn("label", normalise_name("display_name")).filter(
        "label != ''"
    )
    labelled = materialize(labelled)
    labels, num_prefixes = materialize_with_metric(
        _with_max_prefix_length(materialize(labelled.groupBy(_LABEL).count()), size),
        f"coalesce(sum(reach * least(count, {size})), 0)",
    )
    num_partitions = num_prefixes // _BEGINNINGS_PER_TASK + 1
    total_matches = expr("sum(count) AS matches")
    counts = materialize(
        _expand_prefixes(labels, num_partitions).groupBy(_TYPED).agg(total_matches)
    )

    frequent_prefixes = counts.filter(f"matches > {size}").selectExpr(
        "index_name", "typed AS shorter"
    )
    with_parent = counts.withColumn("shorter", expr("left(typed, length(typed) - 1)"))
    stored_prefixes = counts.filter("length(typed) = 1").unionByName(
        with_parent.join(
            frequent_prefixes, frequent_prefixes.columns, "left_semi"
        ).drop("shorter")
    )
    candidates = top_per_group(labelled, _LABEL, order_by, size, "rank").join(
        labels, _LABEL
    )
    top_matches = top_per_group(
        _expand_prefixes(candidates, num_partitions),
        _TYPED,
        order_by,
        size,
        "completion_rank",
    )
    return top_matches.join(stored_prefixes, _TYPED).select(
        *_TYPED, "completion_rank", "id", "display_name", "weight", "matches"
    )
