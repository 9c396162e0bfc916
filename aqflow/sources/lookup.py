"""Requesting readings from the external air-pollution lookup service.

`http_lookup` sends one GET per location from the executors (a Pandas batch per
task, so the number of concurrent requests is bounded by the number of tasks), with
the location's coordinates, its name and the API key as query parameters, and a
timeout. The key is read on the executors from a callable, never carried in a
column. Each response keeps the HTTP status and the raw body; nothing is parsed
here, so an error response travels on to the response quarantine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "response_id bigint, station_id bigint, polled_at timestamp, http_status int, body string"
)


def http_lookup(
    requests: DataFrame,
    endpoint: str,
    api_key: Callable[[], str],
    timeout_seconds: float = 10.0,
    max_concurrent: int = 8,
    fetch: Callable[[str, dict, float], tuple[int, str]] | None = None,
) -> DataFrame:
    """Look up every requested location; one response row per request.

    `requests` holds station_id, lat, lon, name and polled_at. `fetch(url, params,
    timeout)` returns (status, body); the default uses urllib. The response id is a
    hash of the poll time and the location, stable across replays.
    """
    url = endpoint.rstrip("/") + "/data/2.5/air_pollution"

    def default_fetch(target: str, params: dict, timeout: float) -> tuple[int, str]:
        import urllib.error
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode(params)
        try:
            with urllib.request.urlopen(f"{target}?{query}", timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except Exception as err:
            return 0, f"request failed: {err}"

    call = fetch or default_fetch

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = api_key()
        for batch in batches:
            statuses, bodies = [], []
            for lat, lon, name in zip(batch["lat"], batch["lon"], batch["name"]):
                status, body = call(url, {"lat": lat, "lon": lon, "name": name, "appid": key}, timeout_seconds)
                statuses.append(status)
                bodies.append(body)
            yield pd.DataFrame(
                {
                    "response_id": batch["response_id"],
                    "station_id": batch["station_id"],
                    "polled_at": batch["polled_at"],
                    "http_status": statuses,
                    "body": bodies,
                }
            )

    with_ids = requests.select(
        F.xxhash64(F.unix_micros("polled_at"), "station_id").alias("response_id"),
        "station_id",
        "polled_at",
        "lat",
        "lon",
        "name",
    )
    return with_ids.repartition(max_concurrent).mapInPandas(look_up, RESPONSE_SCHEMA)
