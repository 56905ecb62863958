"""Clients that fetch history from a quote service, and the per-partition request loop."""

import logging
import os
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pandas as pd

# (HTTP status, response body). Each is None if it was not received.
QuoteResponse = tuple[int | None, str | None]

# Takes symbols and a number of months. Must not raise on a service failure.
Client = Callable[[Sequence[str], int], QuoteResponse]

# HTTP statuses that indicate a transient failure.
_RETRYABLE_STATUS_CODES = {408, 429, 500, 502, 503, 504}


@dataclass(frozen=True)
class UrlClient:
    """Sends a GET request to `url`, with `{symbols}` and `{months}` filled in.

    The bearer token is read from the executor's environment variable `token_variable`, so it never
    appears in a plan or a log. Transient failures are retried with exponential backoff, starting
    at `pause` seconds.
    """

    url: str
    token_variable: str | None = None
    timeout: float = 30.0
    retries: int = 2
    pause: float = 1.0

    def __call__(self, symbols: Sequence[str], months: int) -> QuoteResponse:
        encoded_symbols = ",".join(quote(symbol, safe="") for symbol in symbols)
        request = Request(self.url.format(symbols=encoded_symbols, months=months))
        if self.token_variable:
            token = os.environ[self.token_variable]
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        status, body = self._get(request)
        for retry in range(self.retries):
            if body is not None and status not in _RETRYABLE_STATUS_CODES:
                break
            time.sleep(self.pause * 2**retry)
            status, body = self._get(request)
        return status, body

    def _get(self, request: Request) -> QuoteResponse:
        try:
            try:
                response = urlopen(request, timeout=self.timeout)
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode("utf-8", "replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class PanelClient:
    """Wraps a market-data library's `download(symbols, period="12mo")` as a wide-feed client.

    `download` returns a pandas DataFrame with a date index and (field, ticker) columns.
    """

    download: Callable[..., pd.DataFrame]

    def __call__(self, symbols: Sequence[str], months: int) -> QuoteResponse:
        try:
            panel = self.download(list(symbols), period=f"{months}mo")
        except OSError as error:
            logging.getLogger(__name__).warning(
                "no download for %s: %s", list(symbols), error
            )
            return None, None
        flattened = panel.set_axis(
            [f"{field}_{ticker}" for field, ticker in panel.columns], axis=1
        )
        return None, flattened.to_csv(
            index_label="Date", date_format="%Y-%m-%d", lineterminator="\n"
        )


def send_requests(
    requests: Iterator[pd.DataFrame], client: Client, months: int
) -> Iterator[pd.DataFrame]:
    """Send a partition's requests sequentially, yielding each response as it arrives."""
    for batch in requests:
        for symbols in map(list, batch["symbols"]):
            status, body = client(symbols, months)
            yield pd.DataFrame(
                {
                    "symbols": [symbols],
                    "fetched_at": [datetime.now(timezone.utc).replace(tzinfo=None)],
                    "http_status": pd.array([status], "Int32"),
                    "payload": [body],
                }
            )
