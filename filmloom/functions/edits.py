"""Edit distance by code point: insertions, deletions, substitutions and adjacent transpositions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, regexp_replace, trim


def _transposition_sql(
    a: str, b: str, suffix_condition: Callable[[str, str], str], pos_var: str
) -> str:
    """Build SQL to check that the first mismatch is a transposition and the suffixes then match."""
    char_matches = f"zip_with(split({a}, ''), split({b}, ''), (x, y) -> x <=> y)"
    return f"""exists(
        array(int(array_position({char_matches}, false))),
        {pos_var} -> substr({a}, {pos_var}, 2) = reverse(substr({b}, {pos_var}, 2))
            AND {suffix_condition(f"substr({a}, {pos_var} + 2)", f"substr({b}, {pos_var} + 2)")})"""


def _within_one_edit_sql(a: str, b: str) -> str:
    transposition = _transposition_sql(a, b, lambda x, y: f"{x} = {y}", "last_swap")
    return f"(levenshtein({a}, {b}, 1) >= 0 OR {transposition})"


def within_one_edit(a: str, b: str) -> Column:
    """Check for at most one edit. Unlike Spark's ``levenshtein``, a transposition counts as one."""
    return expr(_within_one_edit_sql(a, b))


def bounded_edit_distance(a: str, b: str) -> Column:
    """Return the edit distance between two string columns if it is at most two, else null.

    Uses optimal string alignment: no substring is edited twice. If one of two edits is a
    transposition, it is at the first or last mismatch, with at most one edit in the remainder.
    """
    return expr(f"""CASE
            WHEN {a} = {b} THEN 0
            WHEN {_within_one_edit_sql(a, b)} THEN 1
            WHEN levenshtein({a}, {b}, 2) >= 0
                OR {_transposition_sql(a, b, _within_one_edit_sql, "first_swap")}
                OR {_transposition_sql(f"reverse({a})", f"reverse({b})", _within_one_edit_sql, "first_swap")} THEN 2
        END""")


def normalise_name(name: Column | str) -> Column:
    """Lower-case and trim a name, and collapse repeated spaces."""
    return lower(regexp_replace(trim(name), " {2,}", " "))
