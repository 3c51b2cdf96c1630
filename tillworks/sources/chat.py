"""LLM clients for review generation. They are created and used inside Spark tasks."""

import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

API_KEY_VARIABLE = "GROQ_API_KEY"
URL_VARIABLE = "REVIEW_MODEL_URL"
URL_KEY_VARIABLE = "REVIEW_MODEL_KEY"
MODEL_VARIABLE = "REVIEW_MODEL_NAME"

# Base URL and model name of the hosted service and of a model server on the executor's machine.
HOSTED_MODEL = ("https://api.groq.com/openai/v1", "llama3-8b-8192")
LOCAL_MODEL = ("http://localhost:11434/v1", "tinyllama")


class ModelError(Exception):
    """Raised when a model call fails. The message is safe to store: no API key or response body."""


class NoEndpointError(RuntimeError):
    """Raised when no usable model endpoint is configured."""


class ChatClient(Protocol):
    """Interface for clients that return a text completion for a prompt."""

    def complete(self, prompt: str, timeout: float) -> str:
        """Return the completion for `prompt`, or raise if none arrives within `timeout` seconds."""


def _send(request: urllib.request.Request, timeout: float) -> bytes:
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class HttpChatClient:
    """A client for any endpoint that speaks the common `/chat/completions` protocol."""

    base_url: str
    model: str
    api_key: str | None = field(default=None, repr=False)
    send: Callable[[urllib.request.Request, float], bytes] = field(
        default=_send, repr=False
    )

    def complete(self, prompt: str, timeout: float) -> str:
        """Send `prompt` as one user message and return the text of the first choice."""
        try:
            body = self.send(self._request(prompt), timeout)
        except urllib.error.HTTPError as error:
            raise ModelError(f"HTTP status {error.code}") from None
        except OSError as error:
            cause = getattr(error, "reason", error)
            raise ModelError(f"no reply ({type(cause).__name__})") from None
        try:
            text = json.loads(body)["choices"][0]["message"]["content"]
        except (ValueError, LookupError, TypeError):
            text = None
        if not isinstance(text, str):
            raise ModelError("the reply holds no text")
        return text

    def _request(self, prompt: str) -> urllib.request.Request:
        payload = {
            "model": self.model,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/chat/completions",
            data=json.dumps(payload).encode(),
            headers={"Content-Type": "application/json", "User-Agent": "tillworks"},
        )
        if self.api_key:
            request.add_unredirected_header("Authorization", f"Bearer {self.api_key}")
        return request


def client_from_environment(
    environment: Mapping[str, str] | None = None, on_cluster: bool = False
) -> HttpChatClient:
    """Create a client for the custom URL, the hosted model or the local model, in that order.

    The hosted model is used only if its API key is set, and that key is never sent to another
    endpoint. Keys are read where the client is created, so they never appear in a query plan.
    The local fallback is not available on a cluster.
    """
    environment = os.environ if environment is None else environment
    if url := environment.get(URL_VARIABLE):
        model = LOCAL_MODEL[1]
        api_key = environment.get(URL_KEY_VARIABLE)
    elif api_key := environment.get(API_KEY_VARIABLE):
        url, model = HOSTED_MODEL
    elif on_cluster:
        raise NoEndpointError(
            f"set {URL_VARIABLE} or {API_KEY_VARIABLE} on the executors"
        )
    else:
        url, model = LOCAL_MODEL
    return HttpChatClient(url, environment.get(MODEL_VARIABLE, model), api_key)


class FakeChatClient:
    """An offline client for testing prompts and error handling without API costs.

    It fails on prompts whose length is a multiple of seven and echoes the rest with whitespace.
    """

    def complete(self, prompt: str, timeout: float) -> str:
        """Return the prompt with a leading tab and a trailing newline."""
        if len(prompt) % 7 == 0:
            raise ModelError("rehearsed failure")
        return f"\t{prompt}\n"
