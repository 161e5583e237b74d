"""Tests for shuffle and write volume when no table is small enough to broadcast."""

from pathlib import Path
from random import Random
from types import SimpleNamespace
from uuid import UUID, uuid4

import pytest

from filmloom import keys
from filmloom.first_load import part_ends
from filmloom.functions.analysis import Analyzer
from filmloom.operators import completions, neighbours, polling, repair
from filmloom.operators.changelog import merge_links
from filmloom.operators.differences import diff_documents
from filmloom.operators.documents import build_movies
from filmloom.operators.ordering import number_rows
from filmloom.operators.set_similarity import find_similar_rows
from filmloom.packed_keys import pack_keys, unpack_keys
from filmloom.plans import all_jobs, job_settings
from filmloom.scratch import materialize
from filmloom.session import (
    WIDE_SHUFFLE_SETTINGS,
    apply_defaults,
    settings_for_input_size,
    get_shuffle_partitions,
)
from filmloom.sinks.collections import DocumentStore
from filmloom.sinks.search_store import SearchStore
from filmloom.sources.tables import read_catalogue, read_change_set
from filmloom.streaming.journal import Journal
from tests.small_catalogue import T1
from tests.support import assert_same_rows, frame, settings, values, write_tables

CAST_SIZE = 50
_random = Random(1)
FILMS, PEOPLE = (
    [str(UUID(int=_random.getrandbits(128))) for _ in range(n)] for n in (200, 300)
)
LINKS = [
    (film, person, "actor")
    for film in FILMS
    for person in _random.sample(PEOPLE, CAST_SIZE)
]
LATER = T1.replace(year=T1.year + 1)
LONG_TEXTS = [Random(key).randbytes(2_000).hex() for key in FILMS]
TEXT_BYTES = sum(map(len, LONG_TEXTS))


@pytest.fixture(scope="module")
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    apply_defaults(isolated_session)
    return isolated_session


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Synthetic films with large casts. The first is past the cursors and has a changelog entry."""
    edit = {
        "change_id": 1,
        "committed_at": LATER,
        "table_name": "film_work",
        "op": "upsert",
    }
    return write_tables(
        tmp_path_factory.mktemp("casts"),
        film_work=[
            (key, "Old", None, 5.0, LATER if key == FILMS[0] else T1) for key in FILMS
        ],
        person=[(key, f"n{key[:8]}", T1) for key in PEOPLE],
        person_film_work=LINKS,
        entity_changes=[
            edit | {"id": FILMS[0], "title": "New", "rating": 5.0, "modified": LATER}
        ],
        sync_state=[(key, T1) for key in polling.STATE_KEYS.values()],
    )


@pytest.fixture(scope="module")
def long_texts(tmp_path_factory):
    """Synthetic films with long random descriptions. The second half is past the sync cursors."""
    return write_tables(
        tmp_path_factory.mktemp("texts"),
        film_work=[
            (key, "Old", LONG_TEXTS[n], None, LATER if n >= 100 else T1)
            for n, key in enumerate(FILMS)
        ],
        genre=[("g", "Drama", None)],
        genre_film_work=[(FILMS[-1], "g")],
        sync_state=[(key, T1) for key in polling.STATE_KEYS.values()],
    )


@pytest.fixture(scope="module")
def catalogue(session, folder):
    return read_catalogue(session, folder)


def measured(spark, action):
    """Run an action and return its result with shuffle, output, driver result and task metrics."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        status_store.lastStageAttempt(n)
        for n in {n for job in jobs for n in job.stageIds}
    ]
    return SimpleNamespace(
        result=result,
        rows=sum(stage.shuffleWriteRecords() for stage in stages),
        bytes=sum(stage.shuffleWriteBytes() for stage in stages),
        written=sum(stage.outputBytes() for stage in stages),
        collected=sum(stage.resultSize() for stage in stages),
        most_tasks=max(stage.numCompleteTasks() for stage in stages),
    )


def test_packed_keys_round_trip_and_uuids_take_16_bytes(spark):
    uuid = FILMS[0]
    edge_cases = [
        None,
        "",
        ".",
        uuid.upper(),
        f"{uuid}\n",
        f" {uuid}",
        uuid.replace("-", ""),
        "я" * 8,
    ]
    ids = [uuid, *edge_cases, "x" * 15, "x" * 16, "x" * 16 + ".", "x" * 17]
    packed_df = materialize(
        pack_keys(frame(spark, "id string, text string", zip(ids, ids)))
    )
    assert len(set(values(packed_df, "id"))) == len(ids)
    assert values(packed_df.filter("length(id) = 16"), "text") == [uuid]
    assert set(values(unpack_keys(packed_df))) == set(zip(ids, ids))


def test_saturated_bloom_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(keys, "SIEVE_WORDS", 1)
    df = spark.range(300).selectExpr("nullif(string(id), '0') AS id")
    keys_df = df.filter("coalesce(int(id), 0) % 5 = 0")
    assert keys.sifted(df, "id", keys_df).count() > keys_df.count()
    assert values(keys.looked_up(df, "id", keys_df)) == values(keys_df.dropna())
    assert values(keys.anti_join(df, keys_df, ["id"], "true")) == values(
        df.exceptAll(keys_df)
    )


def test_deleting_one_link_does_not_shuffle_unchanged_links(session, catalogue):
    schema = (
        "film_work_id string, person_id string, role string, op string, change_id long"
    )
    merged_df = merge_links(
        catalogue.person_film_work, frame(session, schema, [(*LINKS[0], "delete", 1)])
    )
    run = measured(session, merged_df.count)
    assert run.result == len(LINKS) - 1
    assert run.rows < 50


def test_shuffle_partitions_scale_with_input_size_unless_overridden(spark):
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(defaultParallelism=12), conf={}
    )
    isolated_session = spark.newSession()
    partition_counts = []
    for size in (1 << 20, 1 << 30, 1 << 50):
        apply_defaults(isolated_session, settings_for_input_size(fake_spark, size))
        apply_defaults(isolated_session)
        partition_counts.append(get_shuffle_partitions(isolated_session))
    assert partition_counts == [24, 256, 16384]
    apply_defaults(isolated_session, {})
    assert get_shuffle_partitions(isolated_session) == get_shuffle_partitions(spark)
    with settings(isolated_session, WIDE_SHUFFLE_SETTINGS):
        apply_defaults(isolated_session, settings_for_input_size(fake_spark, 1 << 30))
        assert get_shuffle_partitions(isolated_session) == 16384


def test_document_diff_does_not_shuffle_content(session, catalogue):
    old_df = materialize(build_movies(catalogue))
    new_df = old_df.replace("Old", "New", "title")
    run = measured(session, lambda: values(diff_documents(old_df, new_df, "movies")))
    assert run.result == [(key, "update", ["title"]) for key in sorted(FILMS)]
    assert run.bytes < 2 * 300 * len(FILMS)


def test_index_update_skips_unchanged_text_by_hash(session, tmp_path, target):
    films = [
        (key, "Old", Random(key).randbytes(2_000).hex(" ", 8), None, T1)
        for key in FILMS[:50]
    ]
    edits = [
        (n, T1, "film_work", "upsert", key, "New", text, None, None, None, T1)
        for n, (key, _, text, *_) in enumerate(films)
    ]
    input_dir = write_tables(tmp_path / "long", film_work=films, entity_changes=edits)
    catalogue = read_catalogue(session, input_dir)
    changes = read_change_set(session, input_dir)
    store = SearchStore(session, target, Analyzer()).built(catalogue, ["movies"])
    run = measured(
        session, lambda: values(store.update(catalogue, changes), "term", "new_tf")
    )
    assert run.result == [("new", 1)] * 50 + [("old", 0)] * 50
    assert run.bytes < 4.5 * sum(len(film[2]) for film in films)


def test_collection_read_shuffles_only_updated_documents(session, catalogue, target):
    store = DocumentStore(session, target).filled(catalogue, ["movies"])
    store.upsert(
        "movies", frame(session, "id string, title string", [(FILMS[0], "New")])
    )
    run = measured(session, lambda: values(store.read("movies"), "title"))
    assert run.result == ["New"] + ["Old"] * (len(FILMS) - 1)
    assert run.rows < 10


def test_film_lookup_for_changed_person_does_not_shuffle_all_links(session, catalogue):
    one_person_catalogue = catalogue.replacing(
        person=catalogue.person.filter(f"id = '{PEOPLE[0]}'")
    )
    run = measured(
        session, polling.get_changed_entity_links(one_person_catalogue, {}).count
    )
    assert run.result == sum(person == PEOPLE[0] for _, person, _ in LINKS)
    assert run.rows < len(LINKS) / 10


def test_syncing_one_change_does_not_shuffle_all_links_or_documents(
    session, catalogue, folder, target
):
    DocumentStore(session, target).filled(catalogue)
    job = all_jobs()["sync_all_changes"]
    run = measured(
        session, lambda: values(job(session, folder, target), "id", "action")
    )
    assert run.result == [(FILMS[0], "update")]
    assert run.rows < len(PEOPLE) + len(FILMS)


def test_each_load_part_shuffles_only_its_own_links(session, folder):
    run = measured(
        session, lambda: all_jobs()["load_in_parts"](session, folder, parts=2)
    )
    assert sum(values(run.result, "nested_entries")) == 2 * len(LINKS)
    assert run.rows < 2.5 * len(LINKS)


def test_postings_are_stored_without_a_shuffle(session, catalogue, target):
    store = SearchStore(session, target, Analyzer())
    run = measured(session, lambda: store.build(catalogue, ["movies"]))
    assert run.rows < 2 * len(LINKS) < store.index().postings.count()


def test_streaming_update_shuffles_only_links_of_changed_film(
    session, catalogue, target
):
    journal = Journal(
        session, target, catalogue, {"person_film_work": ["film_work_id"]}
    )
    ids_df = frame(session, "id string", [(FILMS[0],)])
    run = measured(
        session,
        lambda: journal.catalogue_for("movies", ids_df, 0).person_film_work.count(),
    )
    assert run.rows < run.result == CAST_SIZE


def test_search_selects_only_postings_for_query_terms(session, catalogue, target):
    store = SearchStore(session, target, Analyzer()).built(catalogue, ["movies"])
    postings_df = store.index(frame(session, "term string", [("old",)])).postings
    assert values(postings_df, "term") == ["old"] * len(FILMS)


def test_partition_size_stays_constant_as_input_grows():
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(defaultParallelism=12), conf={}
    )
    for gigabytes in (1, 8):
        conf = settings_for_input_size(fake_spark, gigabytes << 30)
        assert conf["spark.sql.files.maxPartitionBytes"] == str(16 << 20)
        assert conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(16 << 20)


def test_resumed_sync_shuffles_only_links_of_changed_films(session, folder):
    run = measured(
        session, lambda: values(all_jobs()["sync_resume"](session, folder), "id")
    )
    assert run.result == FILMS[:1]
    assert run.rows < len(LINKS) / 4


def test_jobs_write_tables_with_zstd_compression(spark, small_dir, target):
    all_jobs()["acceptance_checks"](spark, small_dir, target)
    assert {path.suffixes[-2] for path in Path(target).rglob("*.parquet")} == {".zstd"}


def test_daily_snapshots_are_not_shuffled_after_build(session, folder):
    run = measured(
        session, lambda: all_jobs()["movie_daily_snapshots"](session, folder)
    )
    assert run.result.count() == len(FILMS) + 1
    assert run.bytes < 130 * len(LINKS)


def test_person_deduplication_skips_credit_comparison_for_different_names(
    session, catalogue
):
    run = measured(session, lambda: repair.person_merges(catalogue).count())
    assert run.result == 0
    assert run.rows < len(LINKS)


def test_similarity_join_does_not_shuffle_set_id_per_item(session):
    ids = [Random(n).randbytes(500).hex() for n in range(200)]
    items = [[n // 2 * 20 + item for item in range(19 + n % 2)] for n in range(200)]
    df = frame(session, "id string, items array<long>", zip(ids, items))
    run = measured(session, lambda: find_similar_rows(df, 0.7).count())
    assert run.result == 100
    assert run.bytes < 15 * sum(map(len, ids))


def test_row_numbering_collects_small_sample_for_range_boundaries(session, folder):
    apply_defaults(session, job_settings(session, folder))
    df = session.range(4_000, numPartitions=8).selectExpr(
        "0 AS team", "lpad(id, 2000, '0') AS n"
    )
    run = measured(session, lambda: number_rows(df, ["team"], ["n"], "place"))
    assert run.result.filter("place = bigint(n) + 1").count() == 4_000
    assert run.collected < 2_000_000


def test_extract_shuffles_only_selected_links(session, folder):
    run = measured(session, lambda: all_jobs()["extract_sync_input"](session, folder))
    assert run.result.count() == 1 + 2 * CAST_SIZE
    assert run.rows < len(LINKS) / 4


def test_publish_shuffles_only_links_of_changed_films(session, folder):
    run = measured(
        session, lambda: all_jobs()["publish_to_search_server"](session, folder)
    )
    assert values(run.result, "id") == FILMS[:1]
    assert run.rows < len(LINKS) / 4


def test_prefix_expansion_parallelism_scales_with_prefix_count(
    session, catalogue, monkeypatch
):
    names_df = materialize(completions.get_weighted_names(catalogue))
    expected = values(completions.completions(names_df, 5))
    monkeypatch.setattr(completions, "_BEGINNINGS_PER_TASK", 100)
    run = measured(session, lambda: values(completions.completions(names_df, 5)))
    assert run.result == expected
    assert run.most_tasks > 20


def test_load_in_parts_writes_each_document_once(session, long_texts, target):
    run = measured(
        session, lambda: all_jobs()["load_in_parts"](session, long_texts, target, 2)
    )
    assert values(run.result, "part_no", "documents", "run_no") == [
        (1, 100, 1),
        (2, 100, 2),
    ]
    stored_bytes = sum(path.stat().st_size for path in Path(target).rglob("*.parquet"))
    assert run.written < 1.5 * stored_bytes


def test_part_boundaries_are_computed_without_shuffling_or_writing_ids(session):
    data = [(text, LATER if n >= 150 else T1) for n, text in enumerate(LONG_TEXTS)]
    df = frame(session, "id string, modified timestamp", data)
    run = measured(session, lambda: part_ends(df, 4))
    min_ts, max_ts = values(
        df.selectExpr("unix_micros(modified) AS time").distinct(), "time"
    )
    assert run.result == [min_ts, min_ts, min_ts, max_ts]
    assert run.bytes + run.written < TEXT_BYTES / 4


def test_exact_knn_shuffle_size_does_not_scale_with_block_count(session, monkeypatch):
    rng = Random(2)
    data = [
        (str(key), str(feature), rng.random(), 2)
        for key in range(200)
        for feature in rng.sample(range(2_000), 60)
    ]
    weights_df = frame(
        session, "id string, feature string, weight double, holders int", data
    )
    baseline_run = measured(
        session, lambda: neighbours.find_exact_neighbours(weights_df, 3)
    )
    monkeypatch.setattr(neighbours, "_BLOCK_VECTORS", 10)
    small_block_run = measured(
        session, lambda: neighbours.find_exact_neighbours(weights_df, 3)
    )
    assert_same_rows(small_block_run.result, baseline_run.result)
    assert small_block_run.bytes < 1.5 * baseline_run.bytes


def test_reloaded_documents_are_deduplicated_without_shuffling_content(
    session, long_texts, target
):
    movies_df = build_movies(read_catalogue(session, long_texts))
    store = DocumentStore(session, target)
    store.upsert("movies", movies_df)
    store.upsert("movies", movies_df.replace("Old", "New", "title"))
    run = measured(
        session, lambda: values(store.read("movies"), "title", "description")
    )
    assert run.result == [("New", text) for text in sorted(LONG_TEXTS)]
    assert run.bytes < TEXT_BYTES / 4


@pytest.mark.parametrize("words", [1, keys.SIEVE_WORDS])
def test_wide_anti_join_returns_unmatched_rows(session, monkeypatch, words):
    monkeypatch.setattr(keys, "SIEVE_WORDS", words)
    left_df = session.range(600).selectExpr(
        "nullif(string(id % 300), '0') AS id", "id AS made"
    )
    right_df = left_df.filter("made % 5 = 0 AND made >= 300").toDF("id", "latest")
    unmatched_df = keys.anti_join(left_df, right_df, ["id"], "made < latest", wide=True)
    assert values(unmatched_df) == values(
        left_df.filter("made % 5 != 0 OR made >= 300")
    )


def test_single_large_document_file_is_indexed_in_parallel(
    session, tmp_path, target, monkeypatch
):
    monkeypatch.setattr("filmloom.sinks.tables.ROW_GROUP_BYTES", 20_000)
    monkeypatch.setattr("filmloom.session._SMALL_SPLIT", 40_000)
    films = [
        (str(n), "Old", Random(n).randbytes(200).hex(" ", 8), None, T1)
        for n in range(1_000)
    ]
    catalogue = read_catalogue(
        session, write_tables(tmp_path / "many", film_work=films)
    )
    overrides = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.maxPartitionBytes": "1g",
    }
    with settings(session, overrides):
        store = SearchStore(session, target, Analyzer()).built(catalogue, ["movies"])
        assert {key: session.conf.get(key) for key in overrides} == overrides
    assert len(store.collections()["movies"].inputFiles()) == 1
    files_df = (
        store.index()
        .postings.filter("field = 'title'")
        .selectExpr("input_file_name() AS file")
    )
    rows_per_task = values(files_df.groupBy("file").count(), "count")
    assert sum(rows_per_task) == len(films)
    assert max(rows_per_task) < len(films) / 2


def test_publish_shuffles_changed_film_text_once(session, long_texts):
    run = measured(
        session, lambda: all_jobs()["publish_to_search_server"](session, long_texts)
    )
    assert values(run.result, "id") == sorted(FILMS[100:])
    assert run.bytes < 1.5 * sum(map(len, LONG_TEXTS[100:]))
