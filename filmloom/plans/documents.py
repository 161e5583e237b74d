"""Jobs that build documents and derived views."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from filmloom.frames import run_concurrently, union_all
from filmloom.operators.documents import build_genres, build_movies, build_people
from filmloom.operators.entries import nested_entries
from filmloom.operators.ordering import number_rows
from filmloom.operators.transforms import Transform, remove_placeholders, transformed
from filmloom.plans import job
from filmloom.schemas import NAME_FIELD
from filmloom.scratch import materialize, scratch_folder
from filmloom.sinks.bulk_files import write_bulk_actions
from filmloom.sinks.collections import DocumentStore
from filmloom.sources.tables import read_catalogue


@job
def movie_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a document per film with a ``modified`` timestamp, nesting its genres and people."""
    return build_movies(read_catalogue(spark, data_dir))


@job
def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a document per person with a ``modified`` timestamp, listing their films and roles."""
    return build_people(read_catalogue(spark, data_dir))


@job
def genre_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a document per genre with a ``modified`` timestamp, including unused genres."""
    return build_genres(read_catalogue(spark, data_dir))


@job
def nested_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per nested array entry so that entries can be matched individually."""
    return nested_entries(read_catalogue(spark, data_dir))


@job
def keyword_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each collection's documents by unanalysed name and count those sharing each name."""
    catalogue = read_catalogue(spark, data_dir)
    key_cols = ["index_name", "raw_value"]
    names = union_all(
        catalogue.document_rows(index_name).selectExpr(
            f"'{index_name}' AS index_name", "id", f"{field} AS raw_value"
        )
        for index_name, field in NAME_FIELD.items()
    )
    sort_cols = [asc_nulls_last("raw_value"), "id"]
    ranked_names, duplicate_counts = run_concurrently(
        spark,
        [
            partial(number_rows, names, ["index_name"], sort_cols, "sort_position"),
            partial(materialize, names.groupBy(key_cols).count().filter("count > 1")),
        ],
    )
    return ranked_names.join(duplicate_counts, key_cols, "left").selectExpr(
        *ranked_names.columns,
        "if(raw_value IS NULL, 0, coalesce(count, 1)) AS same_value",
    )


@job
def custom_transform(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    transform: Transform | None = remove_placeholders,
) -> DataFrame:
    """Apply ``transform`` to the movies and upsert them. The default removes placeholders."""
    store = DocumentStore(spark, target or scratch_folder(spark, "transformed"))
    movies = build_movies(read_catalogue(spark, data_dir))
    store.create("movies")
    store.upsert(
        "movies", transformed(movies, transform, "movies") if transform else movies
    )
    return store.documents("movies")


@job
def sink_bulk_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the movies as bulk actions in JSON Lines format and return the written lines."""
    target = target or scratch_folder(spark, "bulk-actions")
    write_bulk_actions(build_movies(read_catalogue(spark, data_dir)), "movies", target)
    key_expr = "json_tuple(value, '_index', '_id') AS (index_name, id)"
    return spark.read.text(target).selectExpr(key_expr, "value AS line")
