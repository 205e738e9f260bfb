"""Clients for chat services.

A client is any callable that takes a request body and returns the HTTP status and the response body, or raises.
Jobs take a client factory, which is called on the executors once per concurrent worker.
"""

import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

from tidegauge.functions.chat import HTTP_OK

ChatClient = Callable[[str], tuple[int, str]]
ClientFactory = Callable[[], ChatClient]


@dataclass(frozen=True)
class HttpChatClient:
    """Chat client that POSTs each request to ``url``.

    The bearer token is read from the executor environment variable named by ``token_variable``, which keeps it out
    of task descriptions and query plans.
    """

    url: str
    token_variable: str | None = None
    timeout_seconds: float = 120.0

    def __call__(self, request_body: str) -> tuple[int, str]:
        request = urllib.request.Request(
            self.url, request_body.encode(), {"Content-Type": "application/json"}
        )
        if self.token_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_variable]}"
            )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode()
        except urllib.error.HTTPError as http_error:
            with http_error:
                return http_error.code, http_error.read().decode(errors="replace")


class FakeChatClient:
    """Offline client for dry runs that responds with ``Re: <prompt>`` and simulates each failure mode.

    The prompt length modulo 10 selects the failure: 0 always raises ``ConnectionError``, 1 times out twice and then
    succeeds, and 2 returns HTTP 400, as does a null prompt.
    """

    def __init__(self) -> None:
        self._errors_in_a_row = 0

    def __call__(self, request_body: str) -> tuple[int, str]:
        prompt = json.loads(request_body)["messages"][0]["content"]
        if prompt is None or len(prompt) % 10 == 2:
            return 400, ""
        if len(prompt) % 10 == 0:
            raise ConnectionError("the stand-in service is down")
        if len(prompt) % 10 == 1 and self._errors_in_a_row < 2:
            self._errors_in_a_row += 1
            raise TimeoutError("the stand-in service is slow")
        self._errors_in_a_row = 0
        return HTTP_OK, json.dumps(
            {
                "choices": [
                    {"message": {"role": "assistant", "content": f"Re: {prompt}"}}
                ]
            }
        )
