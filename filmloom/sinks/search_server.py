"""Load documents into a search server through its HTTP bulk API."""

import json
import ssl
import time
from base64 import b64encode
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from itertools import chain
from urllib.error import HTTPError
from urllib.request import Request, urlopen
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, octet_length, struct
from pyspark.sql.types import ArrayType, DataType, StructType

from filmloom import files
from filmloom.frames import union_all
from filmloom.keys import exclude_by_keys
from filmloom.operators.documents import assemble_documents
from filmloom.retry import RETRY_SECONDS, retrying
from filmloom.schemas import DOCUMENT_SCHEMAS, DOUBLE, NAME_FIELD, TEXT, record
from filmloom.scratch import materialize
from filmloom.sinks.bulk_files import document_source, json_line
from filmloom.sinks.collections import conform_to_schema
from filmloom.sinks.tables import KeyedTable

ANALYZER = "ru_en"

# Server-side token filters matching filmloom.functions.analysis, in the order they are applied.
TOKEN_FILTERS = {
    "english_stop": {"type": "stop", "stopwords": "_english_"},
    "english_stemmer": {"type": "stemmer", "language": "english"},
    "english_possessive_stemmer": {"type": "stemmer", "language": "possessive_english"},
    "russian_stop": {"type": "stop", "stopwords": "_russian_"},
    "russian_stemmer": {"type": "stemmer", "language": "russian"},
}

# HTTP statuses that indicate a transient failure.
_RETRYABLE_STATUSES = {
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.BAD_GATEWAY,
    HTTPStatus.SERVICE_UNAVAILABLE,
    HTTPStatus.GATEWAY_TIMEOUT,
}

# Default request size limit. Larger documents are rejected without being sent.
MAX_REQUEST_BYTES = 32 << 20
TOO_LARGE_MESSAGE = "The document is too large for the server."

_RECEIPTS_SCHEMA = record(index_name=TEXT, id=TEXT, outcome=TEXT, error=TEXT)


def _field_mapping(name: str, kind: DataType) -> dict:
    if isinstance(kind, ArrayType):
        return _field_mapping(name, kind.elementType)
    if isinstance(kind, StructType):
        return {"type": "nested", **_object_mapping(kind)}
    if kind == DOUBLE:
        return {"type": "float"}
    return (
        {"type": "keyword"} if name == "id" else {"type": "text", "analyzer": ANALYZER}
    )


def _object_mapping(schema: StructType) -> dict:
    properties = {
        column.name: _field_mapping(column.name, column.dataType) for column in schema
    }
    return {"dynamic": "strict", "properties": properties}


def index_definition(index_name: str) -> dict:
    """Build a collection's index settings and strict mappings from its schema."""
    mappings = _object_mapping(DOCUMENT_SCHEMAS[index_name])
    mappings["properties"][NAME_FIELD[index_name]]["fields"] = {
        "raw": {"type": "keyword"}
    }
    analyzer_config = {"tokenizer": "standard", "filter": ["lowercase", *TOKEN_FILTERS]}
    analysis = {"filter": TOKEN_FILTERS, "analyzer": {ANALYZER: analyzer_config}}
    return {
        "settings": {"refresh_interval": "1s", "analysis": analysis},
        "mappings": mappings,
    }


def build_bulk_entries(
    documents: DataFrame, index_name: str, max_bytes: int
) -> DataFrame:
    """Return ``(index_name, id, entry)`` rows with each document's bulk action and source lines.

    The entry is null if it does not fit in a request of ``max_bytes``. Segmented documents are
    first sized from their segments, so clearly oversized ones are never assembled.
    """
    documents = conform_to_schema(documents, index_name)
    rejected_dfs = []
    if index_name == "person":
        documents = materialize(documents)
        films_bytes = octet_length(json_line(col("films"))) - len("[]")
        segments_df = documents.where("_segment IS NOT NULL")
        sizes_df = segments_df.groupBy("id").agg(F.sum(films_bytes).alias("bytes"))
        oversized_ids_df = materialize(
            sizes_df.where(f"bytes > {max_bytes}").select("id")
        )
        documents = exclude_by_keys(documents, "id", oversized_ids_df)
        rejected_dfs = [oversized_ids_df]
    action_metadata = struct(lit(index_name).alias("_index"), col("id").alias("_id"))
    lines = [
        json_line(struct(action_metadata.alias("index"))),
        json_line(document_source(index_name)),
    ]
    entries_df = assemble_documents(documents, index_name).select(
        "id", concat_ws("\n", *lines).alias("entry")
    )
    return union_all([entries_df, *rejected_dfs]).selectExpr(
        f"'{index_name}' AS index_name",
        "id",
        f"if(octet_length(entry) < {max_bytes}, entry, NULL) AS entry",
    )


def basic_auth_header(user: str, password: str) -> dict[str, str]:
    """Build the HTTP Basic authentication header for a `Connection`."""
    return {
        "Authorization": "Basic " + b64encode(f"{user}:{password}".encode()).decode()
    }


def http_exchange(request: Request, ca_file: str | None = None) -> tuple[int, bytes]:
    """Send a request and return the response status and body.

    The server certificate is always verified, against ``ca_file`` or the system trust store.
    Verification failures raise a distinct error, since retrying would not help.
    """
    ssl_context = ssl.create_default_context(cafile=ca_file)
    try:
        with urlopen(request, timeout=60, context=ssl_context) as response:
            return response.status, response.read()
    except HTTPError as http_error:
        return http_error.code, http_error.read()
    except (OSError, HTTPException) as exc:
        if isinstance(
            cause := getattr(exc, "reason", None), ssl.SSLCertVerificationError
        ):
            raise cause from None
        raise ConnectionError(f"No answer from the search server: {exc}") from exc


@dataclass(frozen=True)
class Connection:
    """Search server client that retries connection failures and transient errors with backoff.

    Requests are limited to ``batch_size`` documents and ``max_request_bytes``. ``ca_file`` is the
    CA bundle for a server with a custom certificate and must also be available on the executors.
    ``exchange`` overrides the HTTP transport.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 500
    retry_seconds: float = RETRY_SECONDS
    exchange: Callable[[Request], tuple[int, bytes]] | None = None
    max_request_bytes: int = MAX_REQUEST_BYTES
    ca_file: str | None = None

    def _call(self, method: str, path: str, body: str = "") -> tuple[int, str]:
        content_type = "application/x-ndjson" if path == "_bulk" else "application/json"
        headers = {"Content-Type": content_type, **self.headers}
        url = f"{self.url.rstrip('/')}/{path}"
        request = Request(url, body.encode() or None, headers, method=method)
        send_request = self.exchange or partial(http_exchange, ca_file=self.ca_file)
        status, response_body = send_request(request)
        if status in _RETRYABLE_STATUSES:
            raise ConnectionError(f"The search server is busy ({status}).")
        return status, response_body.decode()

    def create_index(self, index_name: str) -> None:
        """Create an index on the server if it does not exist."""

        def create_if_missing() -> None:
            if self._call("HEAD", index_name)[0] == HTTPStatus.OK:
                return
            status, response_body = self._call(
                "PUT", index_name, json.dumps(index_definition(index_name))
            )
            if (
                status != HTTPStatus.OK
                and "resource_already_exists" not in response_body
            ):
                raise RuntimeError(
                    f"Could not create {index_name}: {status} {response_body}"
                )

        retrying(create_if_missing, self.retry_seconds)

    def post_entries(self, entries: list[str]) -> list[str | None]:
        """Send a bulk request and return each entry's error, or None on success.

        Requests rejected as too large are recursively halved to isolate any oversized document.
        """

        def send_bulk_request() -> list[str | None]:
            status, response_body = self._call(
                "POST", "_bulk", "\n".join([*entries, ""])
            )
            if status == HTTPStatus.REQUEST_ENTITY_TOO_LARGE:
                if not (midpoint := len(entries) // 2):
                    return [TOO_LARGE_MESSAGE]
                return self.post_entries(entries[:midpoint]) + self.post_entries(
                    entries[midpoint:]
                )
            if status != HTTPStatus.OK:
                raise RuntimeError(f"The bulk request failed: {status} {response_body}")
            results = [item["index"] for item in json.loads(response_body)["items"]]
            if any(result["status"] in _RETRYABLE_STATUSES for result in results):
                raise ConnectionError(
                    "The search server put off part of a bulk request."
                )
            return [json.dumps(r["error"]) if "error" in r else None for r in results]

        return retrying(send_bulk_request, self.retry_seconds)

    def _requests(self, entries: Iterable[str]) -> Iterator[list[str]]:
        batch, batch_bytes = [], 0
        for entry in entries:
            entry_bytes = len(entry.encode()) + 1
            if (
                len(batch) == self.batch_size
                or batch_bytes + entry_bytes > self.max_request_bytes
            ):
                yield batch
                batch, batch_bytes = [], 0
            batch.append(entry)
            batch_bytes += entry_bytes
        if batch:
            yield batch

    def post_partition(self, pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Post a partition of `build_bulk_entries` rows in batches, yielding a receipt per row."""
        for pdf in pdfs:
            batches = self._requests(pdf["entry"].dropna())
            results = chain.from_iterable(map(self.post_entries, batches))
            errors = [
                next(results) if is_sent else TOO_LARGE_MESSAGE
                for is_sent in pdf["entry"].notna()
            ]
            outcomes = ["refused" if error else "indexed" for error in errors]
            yield pdf[["index_name", "id"]].assign(outcome=outcomes, error=errors)


class SearchServer:
    """A sink that posts documents from the executors and stores a receipt for each in ``folder``.

    Rejected documents have their error recorded in the receipt and do not fail the load.
    Documents are indexed by id, so task retries are idempotent.
    """

    def __init__(self, spark: SparkSession, connection: Connection, folder: str):
        self.connection = connection
        self.receipts = KeyedTable(
            spark, f"{folder}/receipts", _RECEIPTS_SCHEMA, ["index_name", "id"]
        )

    def create(self, index_name: str) -> None:
        """Create a collection if it does not exist."""
        self.connection.create_index(index_name)

    def upsert(self, index_name: str, documents: DataFrame) -> None:
        """Upsert documents by id, fully replacing existing ones."""
        entries_df = build_bulk_entries(
            documents, index_name, self.connection.max_request_bytes
        )
        self.receipts.upsert(
            entries_df.mapInPandas(self.connection.post_partition, _RECEIPTS_SCHEMA)
        )


class Outbox:
    """A sink that writes requests to ``folder``, for clusters that cannot reach the server.

    Each collection has a ``definition.json`` and one directory of bulk request bodies per load.
    Replaying the loads in name order is equivalent to using `SearchServer`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_size: int = 500,
        max_request_bytes: int = MAX_REQUEST_BYTES,
    ):
        self.spark, self.folder = spark, folder
        self.batch_size = batch_size
        self.max_request_bytes = max_request_bytes
        self.receipts = KeyedTable(
            spark, f"{folder}/receipts", _RECEIPTS_SCHEMA, ["index_name", "id"]
        )

    def create(self, index_name: str) -> None:
        """Write a collection's create-index request body if it does not exist."""
        path = f"{self.folder}/{index_name}/definition.json"
        if not files.exists(self.spark, path):
            files.write_text(
                self.spark, path, json.dumps(index_definition(index_name), indent=2)
            )

    def upsert(self, index_name: str, documents: DataFrame) -> None:
        """Write the bulk requests that index the documents.

        Each entry of at least ``max_request_bytes // batch_size`` bytes gets its own request.
        """
        entries_df = materialize(
            build_bulk_entries(documents, index_name, self.max_request_bytes)
        )
        load_path = f"{self.folder}/{index_name}/{time.time_ns()}-{uuid4().hex}"
        is_small = octet_length("entry") < self.max_request_bytes // self.batch_size
        for condition, records_per_file in (
            (is_small, self.batch_size),
            (~is_small, 1),
        ):
            writer = entries_df.where(condition).select("entry").write.mode("append")
            writer.option("maxRecordsPerFile", records_per_file).text(load_path)
        outcome_expr = "if(entry IS NULL, 'refused', 'spooled') AS outcome"
        error_expr = f"if(entry IS NULL, '{TOO_LARGE_MESSAGE}', NULL) AS error"
        self.receipts.upsert(entries_df.selectExpr("*", outcome_expr, error_expr))
