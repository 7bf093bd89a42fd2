"""The calls that the jobs make to the form service, and a client that paces and repeats them."""

from __future__ import annotations

import json
import random
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from email.utils import parsedate_to_datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import count
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

LOGIN = "login"
LIST = "list"
DETAIL = "detail"
LOCATION = "location"
# The SQL type of a call's failed attempts, in their order.
FAILURES_DDL = "array<struct<endpoint: string, http_status: int, body: string>>"


class ServiceError(RuntimeError):
    """A call to the form service gave no answer in any of its attempts."""


class Page(NamedTuple):
    """One text of an answer. A page of a list may cover a `window` within the one asked for."""

    body: str | None
    window: tuple[datetime, datetime] | None = None


@dataclass
class RequestAttemptError(Exception):
    """One request failed, without a `status` if it timed out. Its `body` is never an answer."""

    endpoint: str
    status: int | None = None
    body: str | None = None
    retry_after: float = 0


class Transport(Protocol):
    def send(self, endpoint: str, fields: Mapping[str, str]) -> Sequence[Page]:
        """Make one request. An unknown guid has no pages, and a failure raises `AttemptFailed`."""


class FormService(Protocol):
    """A picklable client; every task works with its own copy. Failures raise `ServiceError`."""

    def list_activities(self, start: datetime, end: datetime) -> Sequence[Page]:
        """The raw pages that list the activities created in a time range."""

    def activity(self, guid: str) -> str | None:
        """The raw detail of an activity, None if the service does not know it."""

    def location(self, location_guid: str) -> str | None:
        """The raw detail of a site, None if the service does not know it."""

    def take_failures(self) -> list[tuple[str, int | None, str | None]]:
        """The endpoint, status and body of each attempt that has failed since this was asked."""
        return []


@dataclass(frozen=True)
class RequestPolicy:
    """How fast one task may call, and how many `attempts` it gives a call; None has no limit.

    Waits double from `first_wait` up to `longest_wait` seconds, unless the service asks for more.
    """

    calls_per_second: float = 20
    attempts: int | None = 20
    first_wait: float = 0.25
    longest_wait: float = 30

    def __post_init__(self) -> None:
        if self.calls_per_second <= 0 or (
            self.attempts is not None and self.attempts < 1
        ):
            raise ValueError("calls_per_second and attempts must be positive")


@dataclass
class ServiceClient(FormService):
    """Logs in for each poll and before a task's first call, and again only after a 401.

    The field names are those that the service's protocol prescribes.
    """

    transport: Transport
    user: str
    password: str = field(repr=False)
    pacing: RequestPolicy = RequestPolicy()
    _token: str | None = field(default=None, init=False, repr=False)
    _next_request_at: float = field(default=0, init=False, repr=False)
    _failures: list = field(default_factory=list, init=False, repr=False)

    @classmethod
    def from_json(cls, text: str) -> ServiceClient:
        """Read `user`, `password`, the fields of an `HttpTransport` and, optionally, `pacing`."""
        settings = json.loads(text)
        user = settings.pop("user")
        password = settings.pop("password")
        pacing = RequestPolicy(**settings.pop("pacing", {}))
        return cls(HttpTransport(**settings), user, password, pacing)

    def list_activities(self, start: datetime, end: datetime) -> Sequence[Page]:
        self._token = None
        bounds = {
            "From": start.isoformat(" ", "seconds"),
            "To": end.isoformat(" ", "seconds"),
        }
        return self._call(LIST, "AccessToken", bounds)

    def activity(self, guid: str) -> str | None:
        return _get_first_page_body(
            self._call(DETAIL, "AccessToken", {"GUID": guid, "ListValues": "false"})
        )

    def location(self, location_guid: str) -> str | None:
        return _get_first_page_body(
            self._call(LOCATION, "tkn", {"LocationGUID": location_guid})
        )

    def take_failures(self) -> list[tuple[str, int | None, str | None]]:
        taken, self._failures = self._failures, []
        return taken

    def _call(
        self, endpoint: str, token_field: str, fields: dict[str, str]
    ) -> Sequence[Page]:
        wait = self.pacing.first_wait
        for attempt in count(1):
            try:
                self._token = self._token or self._log_in()
                return self._send(endpoint, {token_field: self._token, **fields})
            except RequestAttemptError as failure:
                self._failures.append((failure.endpoint, failure.status, failure.body))
                if failure.status == HTTPStatus.UNAUTHORIZED:
                    self._token = None
                # A random share of the wait keeps the tasks from all coming back at once.
                self._hold_back(
                    max(wait * random.uniform(0.75, 1), failure.retry_after)
                )
                wait = min(2 * wait, self.pacing.longest_wait)
                if attempt == self.pacing.attempts:
                    last = f"{failure.endpoint} status {failure.status}"
                    raise ServiceError(
                        f"failed {attempt} times, last with {last}"
                    ) from failure

    def _log_in(self) -> str:
        body = _get_first_page_body(
            self._send(LOGIN, {"Login": self.user, "Password": self.password})
        )
        try:
            return json.loads(body)["AccessToken"]
        except (ValueError, KeyError, TypeError) as error:
            # The body is left out, since a cut-off one may hold most of a token.
            raise RequestAttemptError(LOGIN, HTTPStatus.OK.value) from error

    def _send(self, endpoint: str, fields: dict[str, str]) -> Sequence[Page]:
        if (wait := self._next_request_at - time.monotonic()) > 0:
            time.sleep(wait)
        self._hold_back(1 / self.pacing.calls_per_second)
        return self.transport.send(endpoint, fields)

    def _hold_back(self, seconds: float) -> None:
        self._next_request_at = max(self._next_request_at, time.monotonic() + seconds)

    def __getstate__(self) -> dict:
        """A copy starts afresh: a token is not sent along, and clocks differ between machines."""
        return vars(self) | {"_token": None, "_next_request_at": 0, "_failures": []}


@dataclass(frozen=True)
class HttpTransport:
    """Form-encoded POST requests, answered in UTF-8."""

    login_url: str
    list_url: str
    activity_url: str
    location_url: str
    timeout_seconds: float = 30

    def send(self, endpoint: str, fields: Mapping[str, str]) -> Sequence[Page]:
        urls = (self.login_url, self.list_url, self.activity_url, self.location_url)
        url = dict(zip((LOGIN, LIST, DETAIL, LOCATION), urls))[endpoint]
        try:
            try:
                with urlopen(
                    url, urlencode(fields).encode("ascii"), self.timeout_seconds
                ) as reply:
                    return [Page(reply.read().decode("utf-8", "replace"))]
            except HTTPError as error:
                if error.code == HTTPStatus.NOT_FOUND and endpoint in (
                    DETAIL,
                    LOCATION,
                ):
                    return []
                body = error.read().decode("utf-8", "replace")
                asked = _parse_retry_after((error.headers or {}).get("Retry-After", ""))
                raise RequestAttemptError(endpoint, error.code, body, asked) from error
        except (OSError, HTTPException) as error:
            raise RequestAttemptError(endpoint) from error


def _get_first_page_body(pages: Sequence[Page]) -> str | None:
    return pages[0].body if pages else None


def _parse_retry_after(retry_after: str) -> float:
    """A Retry-After header gives seconds or a date; 0 if it is neither."""
    if retry_after.strip().isdecimal():
        return int(retry_after)
    try:
        return parsedate_to_datetime(retry_after).timestamp() - time.time()
    except ValueError:
        return 0
