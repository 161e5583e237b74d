"""Data quality jobs for the catalogue and its documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from filmloom.catalogue import filter_with_modified_time
from filmloom.frames import create_literal_frame, run_concurrently, union_all
from filmloom.functions.values import valid_rating_or_null
from filmloom.operators import repair
from filmloom.operators.documents import film_links
from filmloom.operators.entries import documents_and_entries
from filmloom.operators.indexing import FIELD_KEY
from filmloom.operators.links import (
    find_invalid_links,
    split_by_key_validity,
    uncanonical_keys,
    with_link_endpoint_flags,
)
from filmloom.operators.skew import repeat_rows
from filmloom.operators.units import extract_catalogue_strings
from filmloom.plans import job
from filmloom.schemas import LINK_TABLES, MOVIE_LISTS, PLACEHOLDER, TEXT_FIELDS
from filmloom.scratch import materialize, scratch_folder, write_table
from filmloom.sinks.catalogue_files import write_catalogue
from filmloom.sources.tables import read_catalogue, table_path


@job
def audit_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text field's values and how many contain or equal the N/A placeholder."""
    declared_fields = [
        (name, field) for name, fields in TEXT_FIELDS.items() for field in fields
    ]
    strings = extract_catalogue_strings(read_catalogue(spark, data_dir))
    contains_placeholder = f"contains(text, '{PLACEHOLDER}')"
    return (
        union_all([strings, create_literal_frame(spark, FIELD_KEY, declared_fields)])
        .groupBy(FIELD_KEY)
        .agg(
            expr("count(text) AS checked"),
            expr(f"count_if({contains_placeholder}) AS containing"),
            expr(f"count_if(text = '{PLACEHOLDER}') AS exactly"),
            expr(f"count(DISTINCT if({contains_placeholder}, id, NULL)) AS documents"),
        )
    )


@job
def audit_links(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count link rows by status, and quarantine those not used in any movie, with the reason."""
    catalogue = read_catalogue(spark, data_dir)
    quarantine = write_table(
        find_invalid_links(catalogue), target or scratch_folder(spark, "quarantine")
    )
    # Count every row as ok, then offset each quarantined row: -1 for ok, +1 for its actual status.
    status_deltas = quarantine.selectExpr(
        "table_name", "stack(2, status, 1, 'ok', -1) AS (status, rows)"
    )
    baseline_counts = [
        catalogue[table].selectExpr(
            f"'{table}' AS table_name", "'ok' AS status", "1 AS rows"
        )
        for table in LINK_TABLES
    ]
    return (
        union_all([status_deltas, *baseline_counts])
        .groupBy("table_name", "status")
        .agg(expr("sum(rows) AS link_rows"))
        .filter("link_rows > 0")
    )


@job
def audit_collection_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actor and writer credits present in only one of the movies and person collections.

    A movie includes a credit if the film has a ``modified`` timestamp and the person exists. A
    person document includes it if the person has a ``modified`` timestamp.
    """
    catalogue = read_catalogue(spark, data_dir)
    credits = catalogue.person_film_work.filter("role IN ('actor', 'writer')").dropna()
    return (
        with_link_endpoint_flags(catalogue, "person_film_work", credits)
        .filter("target_dated != coalesce(film_dated, false)")
        .selectExpr(
            "film_work_id AS film_id",
            "person_id",
            "role",
            "if(target_dated, 'person', 'movies') AS found_in",
            """CASE
                WHEN film_dated IS NULL THEN 'unknown_film'
                WHEN NOT film_dated THEN 'undated_film'
                ELSE 'undated_person'
            END AS cause""",
        )
        .distinct()
    )


@job
def audit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies missing a director, cast, writer, genre, title, description or valid rating."""
    catalogue = read_catalogue(spark, data_dir)
    list_fields = ["director", "actors", "writers", "genre"]
    empty_list_flags = (
        film_links(catalogue, list_fields)
        .groupBy(expr("film_work_id AS id"))
        .agg(
            *(
                expr(f"bool_and(kind != '{MOVIE_LISTS[name]}') AS no_{name}")
                for name in list_fields
            )
        )
    )
    blank_text_exprs = [
        expr(f"coalesce(trim({field}), '') IN ('', '{PLACEHOLDER}') AS no_{field}")
        for field in ("title", "description")
    ]
    flags = (
        filter_with_modified_time(catalogue.film_work)
        .join(empty_list_flags, "id", "left")
        .select(
            *empty_list_flags.columns,
            *blank_text_exprs,
            isnull(valid_rating_or_null("rating")).alias("no_rating"),
        )
        .fillna(True)
    )
    return flags.filter(" OR ".join(flags.columns[1:]))


@job
def audit_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket documents by nested entry count in powers of ten, with the largest in each bucket.

    Search servers limit nested entries per document, so this shows which will be rejected.
    """
    df = documents_and_entries(read_catalogue(spark, data_dir))
    entry_counts = df.groupBy("index_name", "id").agg(
        expr("count_if(is_entry) AS entries")
    )
    bucket_expr = (
        "if(entries = 0, 0, bigint(power(10, length(string(entries)) - 1))) AS at_least"
    )
    return entry_counts.groupBy("index_name", expr(bucket_expr)).agg(
        expr("count(*) AS documents"),
        expr("max(entries) AS most_entries"),
        expr("min_by(id, (-entries, id)) AS largest_id"),
    )


@job
def cast_uuid_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the link tables with canonical UUID keys, and report each non-canonical input key.

    Rows with a malformed key are quarantined unchanged in ``malformed_links``.
    """
    catalogue, target = read_catalogue(spark, data_dir), target or scratch_folder(
        spark, "links"
    )
    outputs, malformed_dfs = {}, []
    for table in LINK_TABLES:
        outputs[table], malformed = split_by_key_validity(catalogue, table)
        malformed_dfs.append(malformed.withColumn("table_name", lit(table)))
    outputs["malformed_links"] = union_all(malformed_dfs)
    write_tasks = [
        partial(write_table, outputs[name], table_path(target, name))
        for name in outputs
    ]
    report, *_ = run_concurrently(
        spark, [partial(uncanonical_keys, catalogue), *write_tasks]
    )
    return report


@job
def repair_catalogue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write cleaned link and person tables, and return the source row counts for each link.

    Keys are normalized to the ids they represent, roles are trimmed and lowercased, and people are
    deduplicated. ``person_merges`` maps each duplicate to its surviving record. ``quarantine``
    contains rows that cannot be repaired or credit a placeholder person, each with a ``reason``.
    """
    catalogue = read_catalogue(spark, data_dir)
    target = target or scratch_folder(spark, "repaired")
    merges = write_table(
        repair.person_merges(catalogue), table_path(target, "person_merges")
    )

    def classify_table(table: str) -> DataFrame:
        return materialize(repair.classify_links(catalogue, table, merges))

    def union_with_table_name(tables: dict[str, DataFrame]) -> DataFrame:
        return union_all(
            df.withColumn("table_name", lit(name)) for name, df in tables.items()
        )

    classified = dict(
        zip(
            LINK_TABLES,
            run_concurrently(spark, [partial(classify_table, t) for t in LINK_TABLES]),
        )
    )
    repaired = {
        table: materialize(repair.aggregate_repaired_links(df))
        for table, df in classified.items()
    }
    cleaned = catalogue.replacing(
        person=repair.get_remaining_people(catalogue, merges), **repaired
    )
    write_catalogue(cleaned, target, ["person", *LINK_TABLES])

    link_columns = ["table_name", "film_work_id", "person_id", "genre_id", "role"]
    rejected = (
        union_with_table_name(classified)
        .filter("reason IS NOT NULL")
        .select(*link_columns, "reason", "count")
    )
    write_table(repeat_rows(rejected, "count"), table_path(target, "quarantine"))
    return union_with_table_name(repaired).select(
        *link_columns, "source_rows", "mended_rows"
    )
