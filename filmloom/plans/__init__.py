"""Runnable jobs.

Every job takes a session and the folder that holds the input tables, and returns a DataFrame.
A job that stores something also takes a ``target`` folder; without one it writes to a fresh
folder under ``spark.checkpoint.dir``. The ``sql`` folder states the same results as plain SQL.
"""

from collections.abc import Callable
from functools import wraps
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from filmloom import files
from filmloom.schemas import TABLE_SCHEMAS
from filmloom.session import (
    CATALOGUE_DEFAULTS,
    apply_defaults,
    settings_for_input_size,
    is_local_mode,
)
from filmloom.sources.tables import table_path

Job = Callable[..., DataFrame]

_job_registry: dict[str, Job] = {}


def job_settings(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """What a job adds to the default settings; on a cluster, that depends on its input's size."""
    if is_local_mode(spark):
        return CATALOGUE_DEFAULTS
    sizes = {
        name: files.size(spark, table_path(data_dir, name)) for name in TABLE_SCHEMAS
    }
    # Without films in the folder, the catalogue may be in a database of any size.
    fitted = (
        settings_for_input_size(spark, sum(sizes.values()))
        if sizes["film_work"]
        else {}
    )
    return CATALOGUE_DEFAULTS | fitted


def job(function: Job) -> Job:
    """Declare a job: it runs with the library's default settings, and the command line lists it."""

    @wraps(function)
    def run(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
        apply_defaults(spark, job_settings(spark, data_dir))
        return function(spark, data_dir, *args, **options)

    _job_registry[function.__name__] = run
    return run


def all_jobs() -> dict[str, Job]:
    """Every job of this package, by name."""
    for module in iter_modules(__path__):
        import_module(f"{__name__}.{module.name}")
    return dict(_job_registry)
