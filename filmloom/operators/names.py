"""Find names that are one edit apart and detect duplicate person records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filmloom.catalogue import Catalogue
from filmloom.functions.edits import normalise_name, within_one_edit
from filmloom.keys import filter_by_keys, sifted
from filmloom.operators.components import connected_components, assign_node_ids
from filmloom.scratch import materialize

# In shorter names, a one-letter difference is as likely to be a different name as a typo.
MIN_NAME_LENGTH = 6


def normalise_person_names(people: DataFrame) -> DataFrame:
    """Return ``(id, name)`` with normalised names, dropping those below `MIN_NAME_LENGTH`."""
    normalised = people.select("id", normalise_name("full_name").alias("name"))
    return normalised.filter(f"length(name) >= {MIN_NAME_LENGTH}")


def find_spelling_variants(people: DataFrame) -> DataFrame:
    """Return ``(name_a, name_b, people_a, people_b)`` for all distinct names one edit apart.

    Such names are equal after deleting at most one code point from each, so candidates are joined
    on hashed deletion keys and then compared. Names are deduplicated first, so the number sharing
    a key is bounded by alphabet size and name length rather than table size.
    """
    names = assign_node_ids(people.groupBy("name").agg(expr("count(*) AS people")))
    deletions = names.selectExpr(
        "node", "name", "explode(sequence(0, length(name))) AS gap"
    )
    keys = deletions.selectExpr(
        "xxhash64(left(name, gap - 1) || substr(name, gap + 1)) AS key", "node"
    )
    # Force a sort-merge join: Spark estimates one key per name and could wrongly broadcast them.
    candidates = keys.toDF("key", "a").hint("merge").join(keys.toDF("key", "b"), "key")
    pairs = candidates.filter("a < b").select("a", "b").distinct()
    for node_col, spelling_col in (("a", "x"), ("b", "y")):
        spellings = names.selectExpr(
            f"node AS {node_col}", f"(name, people) AS {spelling_col}"
        )
        pairs = pairs.join(spellings, node_col)
    return pairs.filter(within_one_edit("x.name", "y.name")).selectExpr(
        "least(x, y).name AS name_a",
        "greatest(x, y).name AS name_b",
        "least(x, y).people AS people_a",
        "greatest(x, y).people AS people_b",
    )


def _build_name_match_edges(catalogue: Catalogue, people: DataFrame) -> DataFrame:
    """Build edges between people who share a film and have names at most one edit apart.

    Within a film, people with the same name are linked to one representative (the lowest node ID)
    rather than pairwise, and only representatives are linked across spellings. People whose name
    matches no other produce no edges, so their credits are filtered out before the shuffle.
    """
    variants = materialize(find_spelling_variants(people).select("name_a", "name_b"))
    variant_names = variants.selectExpr(
        "explode(array(name_a, name_b)) AS name", "true AS varies"
    )
    duplicate_names = people.groupBy("name").count().filter("count > 1").select("name")
    candidates = materialize(
        people.join(
            duplicate_names.union(variant_names.select("name")), "name", "left_semi"
        )
    )
    links = sifted(catalogue.person_film_work, "person_id", candidates)
    links = filter_by_keys(links, "film_work_id", catalogue.film_work)
    credits = links.selectExpr("film_work_id AS film", "person_id AS id").join(
        candidates, "id"
    )
    representatives = materialize(
        credits.groupBy("film", "name")
        .agg(expr("min(node) AS first"), expr("max(node) AS last"))
        .join(variant_names.distinct(), "name", "left")
        .filter("varies OR first != last")
        .select("film", "name", "first")
    )
    exact_matches = credits.join(representatives, ["film", "name"]).filter(
        "node != first"
    )
    fuzzy_matches = variants.join(
        representatives.toDF("film", "name_a", "a"), "name_a"
    ).join(representatives.toDF("film", "name_b", "b"), ["film", "name_b"])
    return (
        fuzzy_matches.select("a", "b")
        .union(exact_matches.select("node", "first"))
        .distinct()
    )


def find_duplicate_groups(catalogue: Catalogue) -> DataFrame:
    """Cluster people by shared films and similar names into ``(id, canonical_id, group_size)``."""
    people = assign_node_ids(normalise_person_names(catalogue.person))
    members = people.join(
        connected_components(_build_name_match_edges(catalogue, people)), "node"
    )
    groups = members.groupBy("component").agg(
        expr("min(id) AS canonical_id"), expr("count(*) AS group_size")
    )
    return members.join(materialize(groups), "component").select(
        "id", "canonical_id", "group_size"
    )
