"""The REST feed: fetching on executors, and turning recorded responses into records.

Responses are landed as rows ``(response_id, request_id, attempt, status_code,
fetched_at, body, ...)`` before anything is parsed, so a retry of a Spark task
never calls the API behind the data's back: parse from the landed responses.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.schemas import SITE, SITE_ARRAY

# A transport takes (url, params, headers, timeout seconds) and returns
# (HTTP status, body text).  Tests inject a fake one; the default uses requests.
Transport = Callable[[str, dict, dict, float], tuple[int, str]]

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("max_results", T.LongType()),
    T.StructField("bounding_box", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def http_transport(url: str, params: dict, headers: dict, timeout: float) -> tuple[int, str]:
    """GET with TLS verification and a timeout."""
    import requests

    r = requests.get(url, params=params, headers=headers, timeout=timeout)
    return r.status_code, r.text


def fetch_responses(requests_df: DataFrame, api_key: str | None = None,
                    transport: Transport = http_transport, max_attempts: int = 3,
                    timeout: float = 60.0, backoff: float = 1.0) -> DataFrame:
    """Call the feed once per request row, on executors, recording every attempt.

    ``requests_df`` has ``request_id bigint, url string, params map<string,string>``.
    Each request is retried on status 429 and 5xx (or a transport error) up to
    ``max_attempts`` times with exponential backoff.  The number of partitions
    of ``requests_df`` bounds the concurrency against the API.  The key travels
    only in the request header and is never written out.  ``max_results`` and
    ``bounding_box`` repeat the parameters ``maxresults`` and ``boundingbox``."""
    headers = {"X-API-Key": api_key} if api_key else {}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                params = dict(row.params) if row.params is not None else {}
                for attempt in range(1, max_attempts + 1):
                    try:
                        status, body = transport(row.url, params, headers, timeout)
                    except Exception as exc:
                        status, body = 599, f"transport error: {type(exc).__name__}"
                    cap = params.get("maxresults")
                    yield pd.DataFrame([(
                        row.request_id * max_attempts + attempt - 1, row.request_id, attempt, row.url,
                        None if cap is None else int(cap), params.get("boundingbox"), int(status),
                        datetime.now(timezone.utc), body)], columns=RESPONSE_SCHEMA.fieldNames())
                    if status == 200 or not (status == 429 or status >= 500) or attempt == max_attempts:
                        break
                    time.sleep(backoff * (2 ** (attempt - 1)))

    return requests_df.select("request_id", "url", "params").mapInPandas(run, RESPONSE_SCHEMA)


def usable_body(body: F.Column) -> F.Column:
    """True when a body is one complete JSON array and nothing else.

    Spark's JSON functions stop reading where the array ends.  So the body is also
    read as the only element of an array and as the only field of an object: text
    after it breaks at least one of the two."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    field = F.json_object_keys(F.concat(F.lit('{"a":'), body, F.lit("}"))) == F.array(F.lit("a"))
    return F.json_array_length(body).isNotNull() & alone & field


def sites(body: F.Column) -> F.Column:
    """The elements of a usable body as sites; one that is no object has only NULL fields."""
    each = F.transform(F.from_json(body, "array<string>"), lambda e: F.from_json(e, SITE))
    return F.coalesce(F.from_json(body, SITE_ARRAY), each)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``usable`` and, for unusable 200s, a quarantine ``reason``."""
    ok = F.col("status_code") == 200
    usable = ok & F.coalesce(usable_body(F.col("body")), F.lit(False))
    reason = (F.when(~ok | usable, F.lit(None).cast("string"))
              .when(F.col("body").isNull(), "null_body")
              .otherwise("not_a_complete_json_array"))
    return responses.withColumn("usable", usable).withColumn("reason", reason)


def chosen_responses(responses: DataFrame) -> DataFrame:
    """Per request, the usable 200 response with the highest attempt."""
    c = classify_responses(responses).where(F.col("usable"))
    return c.groupBy("request_id").agg(
        F.max_by(F.struct("response_id", "body"), F.col("attempt")).alias("r")
    ).select("request_id", F.col("r.response_id").alias("response_id"), F.col("r.body").alias("body"))


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Every unusable 200 response with its reason."""
    return classify_responses(responses).where(F.col("reason").isNotNull()).select(
        "response_id", "request_id", "attempt", "reason")


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per site object of each request's chosen body, parsed against the
    declared site schema (never inferred)."""
    chosen = chosen_responses(responses)
    found = chosen.select("request_id", "response_id",
                          F.posexplode(sites(F.col("body"))).alias("position", "s"))
    return found.select(
        "request_id", "response_id", F.col("position").cast("int").alias("position"),
        *[F.col(f"s.{f}").alias(f) for f in SITE.fieldNames()])


def site_summary(sites: DataFrame) -> DataFrame:
    """The flat per-site columns of parsed responses."""
    conns = F.col("Connections")
    return sites.select(
        "request_id", "response_id", "position", "ID", "UUID", "DateCreated", "DatePlanned",
        F.col("AddressInfo.StateOrProvince").alias("state"),
        F.col("AddressInfo.Latitude").alias("latitude"),
        F.col("AddressInfo.Longitude").alias("longitude"),
        F.col("OperatorInfo.Title").alias("operator_title"),
        F.when(conns.isNotNull(), F.size(conns)).alias("connection_count"))


def _elements(responses: DataFrame) -> DataFrame:
    chosen = chosen_responses(responses).select("response_id", F.explode(F.from_json("body", "array<string>")).alias("value"))
    is_site = F.col("value").startswith("{") & F.try_parse_json("value").isNotNull()
    return chosen.withColumn("is_site", F.coalesce(is_site, F.lit(False)))


def site_objects(responses: DataFrame) -> DataFrame:
    """Each site object of the chosen bodies as its own JSON text (``value``),
    keeping every field, declared or not."""
    return _elements(responses).where("is_site").select("value")


def stray_elements(responses: DataFrame) -> DataFrame:
    """Elements of the chosen bodies that are no objects, such as numbers: ``response_id``, ``value``."""
    return _elements(responses).where("not is_site").select("response_id", "value")


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Per request: attempts, failures, last status, success and usable record count."""
    c = classify_responses(responses)
    count_usable = F.when(F.col("usable"), F.json_array_length("body"))
    g = c.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.sum(F.when(F.col("status_code") != 200, 1).otherwise(0)).cast("int").alias("failed_attempts"),
        F.max_by("status_code", "attempt").cast("int").alias("last_status"),
        F.max(F.col("usable")).alias("succeeded"),
        F.max_by(count_usable, F.when(F.col("usable"), F.col("attempt"))).alias("_n"))
    return g.select("request_id", "attempts", "failed_attempts", "last_status", "succeeded",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("record_count"))


class FetchError(RuntimeError):
    """Raised when some feed request never produced a usable response."""


def require_success(responses: DataFrame) -> None:
    """Raise :class:`FetchError` if some request has no usable response.

    The error says how many; :func:`failed_requests` lists them all."""
    count, first = failed_requests(responses).agg(F.count(F.lit(1)), F.min("request_id")).first()
    if count:
        raise FetchError(f"{count} requests without a usable response, the first of them {first}")


def failed_requests(responses: DataFrame) -> DataFrame:
    """The outcome of every request that never got a usable response."""
    return fetch_outcomes(responses).where(~F.col("succeeded"))


def capped_responses(responses: DataFrame) -> DataFrame:
    """Usable responses whose record count reached the request's ``max_results``:
    the feed may have cut them off, so their area needs a finer request."""
    c = classify_responses(responses).where(F.col("usable"))
    n = F.json_array_length("body")
    return c.where(F.col("max_results").isNotNull() & (n >= F.col("max_results"))).select(
        "response_id", "request_id", "bounding_box", n.alias("record_count"), "max_results")


SMALLEST_AREA = 0.001  # degrees below which, in height and width, an area is not split further


def next_requests(responses: DataFrame, cap: int | None = None) -> DataFrame:
    """What to fetch next so that no site is missed: ``request_id``, ``reason``, ``part`` and the area.

    Requests without a usable response are to be made again (``retry``, part 0).  A usable one
    of ``cap`` elements or more, by default the request's own ``max_results``, may lack
    sites: its area comes back as four quarters (``split``, parts 1 to 4: south-west,
    south-east, north-west, north-east), or whole (``full``, part 0) where it is too small to split or
    cannot be read.  All others are done.  Areas are NULL where ``bounding_box`` is not
    ``(lat,lon),(lat,lon)``."""
    classified = classify_responses(responses)
    last = F.max(F.struct("attempt", "response_id", "bounding_box", "max_results")).alias("last")
    n = F.when(F.col("usable"), F.json_array_length("body"))
    asked = classified.groupBy("request_id").agg(
        last, F.max(F.coalesce("usable", F.lit(False))).alias("answered"),
        F.max_by(n, F.when(F.col("usable"), F.struct("attempt", "response_id"))).alias("n"))
    number = r"\s*([+-]?[0-9]+(?:\.[0-9]*)?|[+-]?\.[0-9]+)\s*"
    form = rf"^\s*\({number},{number}\)\s*,\s*\({number},{number}\)\s*$"
    lat1, lon1, lat2, lon2 = (F.regexp_extract("last.bounding_box", form, k).try_cast("double") for k in range(1, 5))
    full = F.col("n") >= (F.col("last.max_results") if cap is None else F.lit(cap))
    boxes = asked.withColumns({"south": F.least(lat1, lat2), "north": F.greatest(lat1, lat2),
                               "west": F.least(lon1, lon2), "east": F.greatest(lon1, lon2)})
    large = (F.col("north") - F.col("south") >= SMALLEST_AREA) | (F.col("east") - F.col("west") >= SMALLEST_AREA)
    reason = F.when(~F.col("answered"), "retry").when(full & F.coalesce(large, F.lit(False)), "split").when(full, "full")
    sides = ["south", "west", "north", "east"]
    parts = F.when(F.col("reason") == "split", F.sequence(F.lit(1), F.lit(4))).otherwise(F.array(F.lit(0)))
    rows = boxes.withColumn("reason", reason).where("reason IS NOT NULL").withColumn("part", F.explode(parts)) \
        .withColumns({"lat": F.expr("(south + north) / 2"), "lon": F.expr("(west + east) / 2")})
    cut = {"south": ("lat", (3, 4)), "north": ("lat", (1, 2)), "west": ("lon", (2, 4)), "east": ("lon", (1, 3))}
    return rows.select("request_id", "reason", "part", *(
        F.when(F.col("part").isin(*cut[side][1]), F.col(cut[side][0])).otherwise(F.col(side)).alias(side) for side in sides))
