import pytest

from filmloom.llm.corpus import salted_lookup
from tests.support import frame, settings, values


@pytest.mark.parametrize("width", [1, 23])
def test_salted_lookup_uses_one_salt_per_shuffle_partition(spark, capsys, width):
    input_rows = [(n, "hot" if n % 3 == 0 else f"k{n}") for n in range(200)] + [
        (200, None)
    ]
    names = {"hot": "many", "k1": "one", "unused": "none"}
    skewed_df = frame(spark, "doc_id long, key string", input_rows)
    lookup_df = frame(spark, "key string, name string", list(names.items()))
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width)}
    ):
        result_df = salted_lookup(skewed_df, lookup_df, "key", spread_by="doc_id")
        result_df.explain(extended=True)
        assert f", 42), cast({width} as bigint)) AS _salt" in capsys.readouterr().out
        assert values(result_df, "doc_id", "name") == [
            (n, names.get(key)) for n, key in input_rows
        ]
