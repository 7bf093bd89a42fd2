"""Tests for service client login, backoff and retries. Credentials and responses are synthetic."""

import io
import json
import pickle
from email.utils import formatdate
from itertools import pairwise
from urllib.error import HTTPError
from urllib.parse import parse_qsl

import pytest

from fieldwright.sources import service
from fieldwright.sources.service import RequestPolicy, Page, ServiceClient, ServiceError
from tests.support.world import at

TOKEN_RESPONSES = ['{"AccessToken":"t1"}', '{"AccessToken":"t2"}']
URLS = {
    "login_url": "login",
    "list_url": "list",
    "activity_url": "detail",
    "location_url": "site",
}


class StubTransport:
    """Network and clock stub that records requests in `sent` and responds from `replies`."""

    def __init__(self):
        self.sent = []
        self.times = []
        self.replies = []
        self.now = 1000.0

    def urlopen(self, url, data, timeout):
        self.sent.append((url, dict(parse_qsl(data.decode()))))
        self.times.append(self.now)
        response = self.replies.pop(0)
        if response is None:
            raise TimeoutError
        if isinstance(response, str):
            return io.BytesIO(response.encode())
        status, headers = response if isinstance(response, tuple) else (response, None)
        raise HTTPError(url, status, "", headers, io.BytesIO(b"[]"))

    def time(self):
        return self.now

    monotonic = time

    def sleep(self, seconds):
        self.now += seconds

    def waits(self):
        return [later - earlier for earlier, later in pairwise(self.times)]


@pytest.fixture
def http(monkeypatch):
    stub = StubTransport()
    monkeypatch.setattr(service, "urlopen", stub.urlopen)
    monkeypatch.setattr(service, "time", stub)
    return stub


def make_client(**policy_options):
    settings = URLS | {"user": "ana", "password": "a&b", "pacing": policy_options}
    return ServiceClient.from_json(json.dumps(settings))


def test_reauthenticates_when_token_is_rejected(http):
    client, http.replies = make_client(), [
        TOKEN_RESPONSES[0],
        401,
        TOKEN_RESPONSES[1],
        "[]",
        '{"GUID":"ñ"}',
        404,
    ]
    assert client.list_activities(at(0), at(10)) == [Page("[]")]
    assert client.activity("g") == '{"GUID":"ñ"}'
    assert client.location("l") is None
    assert http.sent[2:] == [
        ("login", {"Login": "ana", "Password": "a&b"}),
        (
            "list",
            {
                "AccessToken": "t2",
                "From": "2019-09-05 12:00:00",
                "To": "2019-09-05 12:10:00",
            },
        ),
        ("detail", {"AccessToken": "t2", "GUID": "g", "ListValues": "false"}),
        ("site", {"tkn": "t2", "LocationGUID": "l"}),
    ]
    assert "a&b" not in repr(client) and "t2" not in repr(client)
    assert b"t2" not in pickle.dumps(client)


def test_every_poll_logs_in(http):
    client, http.replies = make_client(), [
        TOKEN_RESPONSES[0],
        "[]",
        TOKEN_RESPONSES[1],
        "[]",
    ]
    for _ in range(2):
        client.list_activities(at(0), at(10))
    assert [url for url, _ in http.sent] == ["login", "list"] * 2


def test_transient_failures_back_off_without_reauthenticating(http):
    statuses = [500, None, 429, 503] * 3
    client, http.replies = make_client(), [TOKEN_RESPONSES[0], *statuses, "{}"]
    assert client.activity("g") == "{}"
    assert [url for url, _ in http.sent].count("login") == 1
    delays = http.waits()[1:]
    assert (
        delays[:7] == sorted(delays[:7]) and delays[0] <= 0.25 and 22 < delays[-1] <= 30
    )
    assert client.take_failures() == [
        ("detail", status, status and "[]") for status in statuses
    ]
    assert client.take_failures() == []


@pytest.mark.parametrize(
    "header, wait", [("120", 120), (formatdate(1090), 90), ("soon", 0.2)]
)
def test_honors_retry_after_header(http, header, wait):
    http.replies = [TOKEN_RESPONSES[0], (429, {"Retry-After": header}), "{}"]
    make_client().location("l")
    assert http.waits()[1] == pytest.approx(wait, abs=0.1)


def test_requests_are_rate_limited(http):
    client, http.replies = make_client(calls_per_second=4), [
        TOKEN_RESPONSES[0],
        "{}",
        "{}",
        "{}",
    ]
    for guid in "abc":
        client.activity(guid)
    assert http.waits() == [0.25] * 3


def test_raises_after_max_attempts(http):
    http.replies = [404, "<html></html>", "{}"]
    with pytest.raises(ServiceError, match="3 times"):
        make_client(attempts=3).activity("g")
    with pytest.raises(ValueError, match="positive"):
        RequestPolicy(attempts=0)
