"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from filmloom.plans import estimates
from tests.support import by_id, run_reference_sql, table


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _movies_by_genre(input_dir):
    movies = defaultdict(list)
    for movie in run_reference_sql(input_dir, "movie_documents"):
        for genre in movie["genre"]:
            movies[genre["id"]].append(movie)
    return movies


def test_people_per_genre(spark, folder):
    person_ids = {row["id"] for row in table(folder, "person")}
    people_by_film = defaultdict(set)
    for link in table(folder, "person_film_work"):
        people_by_film[link["film_work_id"]].add(link["person_id"])
    actual = by_id(estimates.approx_genre_people(spark, folder), "genre_id")
    genres = _movies_by_genre(folder)
    assert actual.keys() == genres.keys()
    for genre, movies in genres.items():
        expected = len(
            person_ids & set().union(*(people_by_film[movie["id"]] for movie in movies))
        )
        assert actual[genre]["movies"] == len(movies)
        assert abs(actual[genre]["people"] - expected) <= (
            expected and max(2, 0.05 * expected)
        )


def test_rating_percentiles(spark, folder):
    actual = by_id(estimates.approx_rating_percentiles(spark, folder), "genre_id")
    for genre, movies in _movies_by_genre(folder).items():
        raw_ratings = [
            movie["imdb_rating"] for movie in movies if movie["imdb_rating"] is not None
        ]
        if ratings := [rating for rating in raw_ratings if 0 <= rating <= 10]:
            row, count = actual.pop(genre), len(ratings)
            assert row["rated"] == count
            for quantile, estimate in (
                (0.1, row["p10"]),
                (0.5, row["p50"]),
                (0.9, row["p90"]),
            ):
                assert estimate in ratings
                assert (
                    sum(rating < estimate for rating in ratings)
                    <= (quantile + 0.01) * count + 1
                )
                assert (
                    sum(rating <= estimate for rating in ratings)
                    >= (quantile - 0.01) * count - 1
                )
    assert not actual


def test_frequent_terms(spark, folder):
    term_stats = run_reference_sql(folder, "corpus_term_stats")
    counts = Counter(
        {r["term"]: r["total_tf"] for r in term_stats if r["field"] == "description"}
    )
    actual = by_id(estimates.approx_frequent_terms(spark, folder), "term")
    total = counts.total()
    assert actual.keys() >= {
        term for term, count in counts.items() if count >= 0.002 * total
    }
    for term, row in actual.items():
        assert counts[term] >= 0.001 * total == 0.001 * row["total_terms"]
        assert abs(row["occurrences"] - counts[term]) <= 0.0005 * total
