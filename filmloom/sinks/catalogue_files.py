"""Write catalogue tables to a directory that any job can use as input."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from filmloom.catalogue import CATALOGUE_TABLES, Catalogue
from filmloom.frames import run_concurrently, union_all
from filmloom.schemas import TABLE_SCHEMAS
from filmloom.scratch import write_table
from filmloom.sources.tables import table_path

_OUTPUT_COLUMN_ORDER = """
    table_name id title description rating full_name name modified
    film_work_id person_id genre_id role
""".split()


def write_catalogue(
    catalogue: Catalogue, output_dir: str, table_names: Sequence[str] = CATALOGUE_TABLES
) -> dict[str, DataFrame]:
    """Write the tables to a new directory using their declared schemas, and read them back."""
    dfs = [catalogue[name].to(TABLE_SCHEMAS[name]) for name in table_names]
    write_tasks = [
        partial(write_table, df, table_path(output_dir, name))
        for name, df in zip(table_names, dfs)
    ]
    return dict(zip(table_names, run_concurrently(dfs[0].sparkSession, write_tasks)))


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, adding a ``table_name`` column and filling missing columns with nulls."""
    union_df = union_all(
        df.withColumn("table_name", lit(name)) for name, df in tables.items()
    )
    return union_df.select(sorted(union_df.columns, key=_OUTPUT_COLUMN_ORDER.index))
