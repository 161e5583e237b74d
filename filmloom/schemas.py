"""Schemas for the input tables and the three document collections."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLE_SCHEMAS = {
    "film_work": record(
        id=TEXT, title=TEXT, description=TEXT, rating=DOUBLE, modified=TIMESTAMP
    ),
    "person": record(id=TEXT, full_name=TEXT, modified=TIMESTAMP),
    "genre": record(id=TEXT, name=TEXT, modified=TIMESTAMP),
    "person_film_work": record(film_work_id=TEXT, person_id=TEXT, role=TEXT),
    "genre_film_work": record(film_work_id=TEXT, genre_id=TEXT),
    "entity_changes": record(
        change_id=LONG,
        committed_at=TIMESTAMP,
        table_name=TEXT,
        op=TEXT,
        id=TEXT,
        title=TEXT,
        description=TEXT,
        rating=DOUBLE,
        full_name=TEXT,
        name=TEXT,
        modified=TIMESTAMP,
    ),
    "link_changes": record(
        change_id=LONG,
        committed_at=TIMESTAMP,
        table_name=TEXT,
        op=TEXT,
        film_work_id=TEXT,
        person_id=TEXT,
        genre_id=TEXT,
        role=TEXT,
    ),
    "load_queue": record(seq_no=LONG, queued_at=TIMESTAMP, index_name=TEXT, doc=TEXT),
    "sync_state": record(state_key=TEXT, modified=TIMESTAMP),
    "search_requests": record(
        request_id=LONG,
        kind=TEXT,
        index_name=TEXT,
        field=TEXT,
        query_text=TEXT,
        must=ArrayType(record(field=TEXT, query_text=TEXT)),
    ),
    "stop_words": record(word=TEXT, lang=TEXT),
}

ENTITY_TABLES = ("film_work", "person", "genre")

# Maps each link table to the table it joins films to, via the foreign key "<table>_id".
LINK_TABLES = {"person_film_work": "person", "genre_film_work": "genre"}

# Roles included in movie documents. Other roles appear only in person documents.
LISTED_ROLES = ("director", "actor", "writer")

# Maps each array field of a movie document to the link type (genre or role) that populates it.
ENTRY_LISTS = {"genre": "genre", "actors": "actor", "writers": "writer"}
NAME_LISTS = {
    "director": "director",
    "actors_names": "actor",
    "writers_names": "writer",
}
MOVIE_LISTS = ENTRY_LISTS | NAME_LISTS

# Placeholder that catalogue editors enter for unknown values.
PLACEHOLDER = "N/A"

_NAME_ARRAY = ArrayType(TEXT)
_ENTRY_ARRAY = ArrayType(record(id=TEXT, name=TEXT))

DOCUMENT_SCHEMAS = {
    "movies": record(
        id=TEXT,
        imdb_rating=DOUBLE,
        genre=_ENTRY_ARRAY,
        title=TEXT,
        description=TEXT,
        director=_NAME_ARRAY,
        actors_names=_NAME_ARRAY,
        writers_names=_NAME_ARRAY,
        actors=_ENTRY_ARRAY,
        writers=_ENTRY_ARRAY,
    ),
    "person": record(
        id=TEXT, full_name=TEXT, films=ArrayType(record(id=TEXT, role=_NAME_ARRAY))
    ),
    "genre": record(id=TEXT, name=TEXT),
}

COLLECTIONS = tuple(DOCUMENT_SCHEMAS)

# Source table for each collection's documents.
SOURCE_TABLE = {"movies": "film_work", "person": "person", "genre": "genre"}

# Display and sort field for each collection. Also supports exact matching via "<field>.raw".
NAME_FIELD = {"movies": "title", "person": "full_name", "genre": "name"}

# Full-text searchable fields. Nested (dotted) fields are matched per array element.
TEXT_FIELDS = {
    "movies": (
        "title",
        "description",
        "director",
        "actors_names",
        "writers_names",
        "genre.name",
        "actors.name",
        "writers.name",
    ),
    "person": ("full_name", "films.role"),
    "genre": ("name",),
}
