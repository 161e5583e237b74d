"""Tests for snapshots, completions, repairs and imports: reference results and written output."""

import random
from collections import defaultdict

from filmloom.operators.completions import completions
from filmloom.plans.audits import repair_catalogue
from filmloom.plans.changes import movie_daily_snapshots
from filmloom.plans.documents import movie_documents, sink_bulk_export
from filmloom.plans.loading import import_queued_documents
from filmloom.schemas import TABLE_SCHEMAS
from tests.small_catalogue import at
from tests.support import (
    assert_same_rows,
    frame,
    run_reference_sql,
    table,
    values,
    write_tables,
)
from tests.worked_examples import EXAMPLES, UUID


def test_daily_snapshots_match_full_rebuild_per_day(spark, random_dir, tmp_path):
    tables = {name: table(random_dir, name) for name in TABLE_SCHEMAS}
    changelogs = ["entity_changes", "link_changes"]
    for change in (change for log in changelogs for change in tables[log]):
        change["committed_at"] = at(
            random.Random(change["change_id"]).randrange(4 * 24 * 60)
        )

    versions, current_versions = [], {}
    for day in [None, *(at(24 * 60 * days).date() for days in range(4))]:
        changes_to_date = {
            log: [
                change
                for change in tables[log]
                if day and change["committed_at"].date() <= day
            ]
            for log in changelogs
        }
        input_dir = write_tables(tmp_path / str(day), **tables | changes_to_date)
        movies = {
            movie["id"]: movie
            for movie in run_reference_sql(input_dir, "movie_documents_after_changes")
        }
        for key, (movie, version) in list(current_versions.items()):
            if movies.get(key) != movie:
                version["valid_to"] = day
                del current_versions[key]
        for key in movies.keys() - current_versions.keys():
            version_no = 1 + sum(version["id"] == key for version in versions)
            metadata = {
                "id": key,
                "version_no": version_no,
                "valid_from": day,
                "valid_to": None,
            }
            versions.append(metadata | movies[key])
            current_versions[key] = movies[key], versions[-1]
    assert_same_rows(movie_daily_snapshots(spark, input_dir), versions)


def test_completions_match_brute_force_prefix_search(spark):
    rng = random.Random(0)
    stems = ["", "a", "😀b", "abababab", "ab" * 8, "ab" * 20]
    labels = [
        rng.choice(stems) + "".join(rng.choices("ab", k=rng.randrange(5)))
        for _ in range(90)
    ]
    names = [
        ("movies", f"{n:02}", label, rng.choice([None, 1.0, 2.0]))
        for n, label in enumerate(labels)
    ]
    ids_by_prefix = defaultdict(list)
    for _, key, label, _ in sorted(names, key=lambda row: (-(row[3] or 0), row[1])):
        for length in range(1, len(label) + 1):
            ids_by_prefix[label[:length]].append(key)
    expected = [
        (prefix, rank, key, len(keys))
        for prefix, keys in ids_by_prefix.items()
        if len(prefix) == 1 or len(ids_by_prefix[prefix[:-1]]) > 3
        for rank, key in enumerate(keys[:3], 1)
    ]
    df = frame(
        spark, "index_name string, id string, display_name string, weight double", names
    )
    actual = values(completions(df, 3), "typed", "completion_rank", "id", "matches")
    assert actual == sorted(expected)


def test_repair_writes_clean_tables_merges_and_quarantine(spark, tmp_path, target):
    repair_catalogue(
        spark, write_tables(tmp_path, **EXAMPLES["repair_catalogue"].tables), target
    )

    def read_output(name, *columns):
        return values(spark.read.parquet(f"{target}/{name}.parquet"), *columns)

    assert read_output("person", "id") == ["p"]
    assert read_output("person_merges") == [("q", "p")]
    assert read_output("person_film_work") == [(UUID, "p", None), (UUID, "p", "actor")]
    assert read_output("quarantine", "reason", "film_work_id") == [
        ("null_key", UUID),
        *[("placeholder_person", UUID)] * 2,
        ("unknown_film", f"{UUID} "),
        ("unknown_target", UUID),
    ]


def test_export_import_round_trip_preserves_movies_except_directors(
    spark, small_dir, tmp_path, target
):
    exported_df = sink_bulk_export(spark, small_dir).selectExpr(
        "get_json_object(line, '$._source') AS doc"
    )
    queue = [
        (n, at(n), "movies", doc) for n, doc in enumerate(values(exported_df, "doc"))
    ]
    import_queued_documents(spark, write_tables(tmp_path, load_queue=queue), target)
    assert_same_rows(
        *(
            movie_documents(spark, input_dir).drop("director")
            for input_dir in (target, small_dir)
        )
    )
