"""Failed requests become rows, also when the error page itself cannot be read."""

import io
import urllib.error
import urllib.request

from quaywatch.sources.http import http_transport


class BrokenPage(io.BytesIO):
    def read(self, *args):
        raise ConnectionResetError("made up for the test")


def test_error_page_that_cannot_be_read(monkeypatch):
    def refuse(url, timeout):
        raise urllib.error.HTTPError(url, 503, "unavailable", {}, BrokenPage())

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    status, body, error = http_transport("http://api.example")("/x")
    assert status == 503 and body is None and "ConnectionResetError" in error
