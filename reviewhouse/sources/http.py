"""A small HTTP GET transport shared by the feed and rating connectors.

Connectors take any picklable object with ``get(url, params) -> (status,
body, error)`` so tests can replay recorded answers; this default uses the
standard library only.  A transport never raises: transport failures come
back as ``(None, None, error text)`` so one bad request never stops a task.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request


class HttpTransport:
    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def get(self, url: str, params: dict[str, str]) -> tuple[int | None, str | None, str | None]:
        full = f"{url}?{urllib.parse.urlencode(params)}" if params else url
        try:
            with urllib.request.urlopen(full, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp is not None else None
            return e.code, body, f"HTTP {e.code}: {e.reason}"
        except (urllib.error.URLError, TimeoutError, OSError) as e:
            return None, None, f"{type(e).__name__}: {e}"
