"""HTTP client for API pages that reuses one connection across a task's requests."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from urllib.parse import urlsplit, urlunsplit

# HTTP status and body; both are None if no response was received.
Response = tuple[int | None, str | None]
# Called on the executors with keyword arguments `feed_id`, `attempt`, `page` and `page_size`.
Fetcher = Callable[..., Response]

CONNECTIONS = {"http": http.client.HTTPConnection, "https": http.client.HTTPSConnection}
_HEADERS = {"Accept": "application/json", "User-Agent": "lauter"}


def http_fetcher(
    url_template: str,
    timeout_seconds: float = 30,
    connect: Mapping[str, Callable[..., http.client.HTTPConnection]] = CONNECTIONS,
) -> Fetcher:
    """Build a fetcher for a URL with `{feed_id}`, `{page}` and `{page_size}` placeholders.

    Redirects, proxies and other schemes fall back to `urllib`, which reconnects for each request.
    """
    connection_cache: dict[str, http.client.HTTPConnection] = {}

    def get_with_keep_alive(url: str) -> tuple[int, bytes] | None:
        scheme, host, path, query, _ = urlsplit(url)
        if scheme not in connect or scheme in urllib.request.getproxies():
            return None
        target = urlunsplit(("", "", path or "/", query, ""))
        is_reused = host in connection_cache
        connection = connection_cache.pop(host, None) or connect[scheme](
            host, timeout=timeout_seconds
        )
        try:
            connection.request("GET", target, headers=_HEADERS)
            response = connection.getresponse()
            body = response.read()
        except (OSError, http.client.HTTPException):
            connection.close()
            if not is_reused:
                raise
            # The server may have closed the idle connection, so reconnect before failing the page.
            return get_with_keep_alive(url)
        while connection_cache:
            connection_cache.popitem()[1].close()
        connection_cache[host] = connection
        return None if 300 <= response.status < 400 else (response.status, body)

    def get_with_urllib(url: str) -> tuple[int, bytes]:
        request = urllib.request.Request(url, headers=_HEADERS)
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                return response.status or 200, response.read()
        except urllib.error.HTTPError as error:
            return error.code, b""

    def fetch(**params: int) -> Response:
        url = url_template.format(**params)
        try:
            status, body = get_with_keep_alive(url) or get_with_urllib(url)
        except (OSError, http.client.HTTPException):
            return None, None
        try:
            return status, body.decode("utf-8-sig") if status < 400 else None
        except UnicodeDecodeError:
            return status, None

    return fetch
