"""Counts of movies by genre and by person."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from filmloom.catalogue import Catalogue
from filmloom.operators.documents import film_links
from filmloom.operators.ordering import top_per_group
from filmloom.schemas import MOVIE_LISTS

FACET_SIZE = 100


def count_facet_values(catalogue: Catalogue, lists: Collection[str]) -> DataFrame:
    """Count movies per list (``field``) and ``name``. Duplicate names in a movie count once."""
    links = film_links(catalogue, lists).join(catalogue.movie_keys(), "film_work_id")
    return (
        links.filter("name IS NOT NULL")
        .groupBy(expr("kind AS field"), "name")
        .agg(expr("count(DISTINCT film_work_id) AS doc_count"))
        .replace({MOVIE_LISTS[name]: name for name in lists}, subset="field")
    )


def get_top_buckets(
    counts: DataFrame, group_cols: Sequence[str], size: int = FACET_SIZE
) -> DataFrame:
    """Return each group's most frequent names with ``bucket_rank``, ties in code point order."""
    ranked = top_per_group(
        counts, group_cols, [desc("doc_count"), "name"], size, "bucket_rank"
    )
    return ranked.select(*group_cols, "bucket_rank", "name", "doc_count")
