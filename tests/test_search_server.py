"""Tests for publishing to a search server. HTTP is mocked, so no port is opened."""

import json
import ssl
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.request import Request

import pandas as pd
import pytest

from filmloom.operators.documents import build_people_in_segments
from filmloom.plans.sync import publish_to_search_server
from filmloom.sinks import search_server
from filmloom.sinks.cursors import CursorStore
from filmloom.sinks.search_server import (
    TOO_LARGE_MESSAGE,
    Connection,
    Outbox,
    basic_auth_header,
    http_exchange,
    index_definition,
)
from filmloom.sources.tables import read_catalogue
from tests.small_catalogue import T1
from tests.support import values, write_tables

URL = "http://search.invalid"
ACCEPTED_RESPONSE = json.dumps({"items": [{"index": {"status": 201}}]}).encode()


def make_mock_exchange(*responses):
    """Return a mock exchange that returns or raises each response in order, and its request log."""
    requests, remaining = [], iter(responses)

    def exchange(request):
        requests.append(request)
        if isinstance(response := next(remaining), Exception):
            raise response
        return response

    return exchange, requests


def test_mappings_are_strict_at_every_level():
    mappings = index_definition("person")["mappings"]
    films = mappings["properties"]["films"]
    name = mappings["properties"]["full_name"]
    assert (mappings["dynamic"], films["dynamic"], films["type"]) == (
        "strict",
        "strict",
        "nested",
    )
    assert films["properties"]["id"] == name["fields"]["raw"] == {"type": "keyword"}


@pytest.mark.parametrize(
    ("status", "methods"), [(200, ["HEAD"]), (404, ["HEAD", "PUT"])]
)
def test_creates_index_only_if_missing(status, methods):
    exchange, requests = make_mock_exchange((status, b""), (200, b""))
    Connection(URL, exchange=exchange).create_index("genre")
    assert [request.method for request in requests] == methods


def test_retries_connection_resets_and_transient_errors():
    throttled_body = json.dumps({"items": [{"index": {"status": 429}}]}).encode()
    responses = [
        ConnectionResetError(),
        (503, b""),
        (200, throttled_body),
        (200, ACCEPTED_RESPONSE),
    ]
    exchange, requests = make_mock_exchange(*responses)
    assert Connection(URL, exchange=exchange).post_entries(["action\nsource"]) == [None]
    assert [request.data for request in requests] == [b"action\nsource\n"] * 4


def test_only_oversized_document_is_rejected():
    too_large = (413, b"")
    accepted = (200, ACCEPTED_RESPONSE)
    exchange, requests = make_mock_exchange(
        too_large, accepted, too_large, too_large, accepted
    )
    errors = Connection(URL, exchange=exchange).post_entries(["a", "huge", "b"])
    assert [error is not None for error in errors] == [False, True, False]
    assert requests[-1].data == b"b\n"


def test_stops_retrying_after_timeout():
    exchange, _ = make_mock_exchange(*[ConnectionRefusedError()] * 10)
    with pytest.raises(ConnectionRefusedError):
        Connection(URL, retry_seconds=0.25, exchange=exchange).post_entries(
            ["action\nsource"]
        )


def test_rejected_document_does_not_block_other_documents(spark, small_dir, target):
    def exchange(request):
        lines = request.data.decode().splitlines() if request.method == "POST" else []
        assert len(lines) <= 4
        results = [
            (
                {"status": 400, "error": "no"}
                if json.loads(source)["id"] == "f2"
                else {"status": 200}
            )
            for source in lines[1::2]
        ]
        return (
            200,
            json.dumps({"items": [{"index": result} for result in results]}).encode(),
        )

    connection = Connection(URL, batch_size=2, exchange=exchange)
    receipts_df = publish_to_search_server(spark, small_dir, target, connection)
    outcomes = dict(values(receipts_df, "id", "outcome"))
    assert outcomes == dict.fromkeys(["f1", "f4", "g2", "p3", "p5"], "indexed") | {
        "f2": "refused"
    }


def test_cursors_do_not_advance_when_server_is_unreachable(spark, small_dir, target):
    connection = Connection(
        URL, retry_seconds=0, exchange=make_mock_exchange(ConnectionRefusedError())[0]
    )
    with pytest.raises(ConnectionRefusedError):
        publish_to_search_server(spark, small_dir, target, connection)
    assert CursorStore(spark, f"{target}/cursors").table.version() is None


def test_outbox_contains_complete_requests(spark, small_dir, target):
    publish_to_search_server(spark, small_dir, target)
    genre_dir = Path(target, "genre")
    assert json.loads((genre_dir / "definition.json").read_text()) == index_definition(
        "genre"
    )
    body = "".join(path.read_text() for path in genre_dir.glob("*/part-*"))
    assert list(map(json.loads, body.splitlines())) == [
        {"index": {"_index": "genre", "_id": "g2"}},
        {"id": "g2", "name": "Sci-Fi"},
    ]


def test_bulk_requests_respect_max_request_bytes():
    def make_response(count):
        return 200, json.dumps({"items": [{"index": {"status": 201}}] * count}).encode()

    exchange, requests = make_mock_exchange(make_response(2), make_response(1))
    entries_pdf = pd.DataFrame(
        {"index_name": "genre", "id": list("abcd"), "entry": ["éé", None, "1234", "x"]}
    )
    [receipts_pdf] = Connection(
        URL, exchange=exchange, max_request_bytes=10
    ).post_partition([entries_pdf])
    assert [request.data.decode() for request in requests] == ["éé\n1234\n", "x\n"]
    assert receipts_pdf["outcome"].tolist() == [
        "indexed",
        "refused",
        "indexed",
        "indexed",
    ]


def test_outbox_rejects_oversized_documents_and_reassembles_segments(
    spark, tmp_path, target
):
    film_counts = {"busy": 3, "huge": 60, "idle": 0}
    data_dir = write_tables(
        tmp_path,
        person=[*((key, "Name", T1) for key in film_counts), ("long", "N" * 500, T1)],
        person_film_work=[
            (f"f{n}", key, "actor")
            for key in film_counts
            for n in range(film_counts[key])
        ],
    )
    outbox = Outbox(spark, target, batch_size=3, max_request_bytes=400)
    outbox.upsert(
        "person",
        build_people_in_segments(read_catalogue(spark, data_dir), segment_links=2),
    )
    assert values(outbox.receipts.read(), "id", "outcome", "error") == [
        ("busy", "spooled", None),
        ("huge", "refused", TOO_LARGE_MESSAGE),
        ("idle", "spooled", None),
        ("long", "refused", TOO_LARGE_MESSAGE),
    ]
    bodies = [path.read_text() for path in Path(target, "person").glob("*/part-*")]
    spooled_docs = [
        json.loads(line) for body in bodies for line in body.splitlines()[1::2]
    ]
    assert max(map(len, bodies)) <= 400
    assert {person["id"]: len(person["films"]) for person in spooled_docs} == {
        "busy": 3,
        "idle": 0,
    }


def test_http_requests_use_basic_auth_and_tls_verification(monkeypatch):
    captured = {}
    original_create_context = ssl.create_default_context

    def mock_create_context(cafile):
        captured["ca_file"] = cafile
        return original_create_context()

    def mock_urlopen(request, timeout, context):
        captured.update(
            login=request.get_header("Authorization"), verifies=context.check_hostname
        )
        response = BytesIO(ACCEPTED_RESPONSE)
        response.status = 200
        return response

    monkeypatch.setattr(ssl, "create_default_context", mock_create_context)
    monkeypatch.setattr(search_server, "urlopen", mock_urlopen)
    # Dummy credentials for this test.
    connection = Connection(URL, basic_auth_header("user", "pass"), ca_file="own.pem")
    assert connection.post_entries(["action\nsource"]) == [None]
    assert captured == {
        "ca_file": "own.pem",
        "login": "Basic dXNlcjpwYXNz",
        "verifies": True,
    }


def test_exchange_distinguishes_http_connection_and_tls_errors(monkeypatch):
    def exchange_with_error(error):
        def mock_urlopen(*_, **__):
            raise error

        monkeypatch.setattr(search_server, "urlopen", mock_urlopen)
        return http_exchange(Request(URL))

    assert exchange_with_error(HTTPError(URL, 404, "", {}, BytesIO(b"absent"))) == (
        404,
        b"absent",
    )
    with pytest.raises(ConnectionError):
        exchange_with_error(URLError(TimeoutError()))
    with pytest.raises(ssl.SSLCertVerificationError):
        exchange_with_error(URLError(ssl.SSLCertVerificationError()))
