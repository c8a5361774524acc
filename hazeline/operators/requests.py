"""Plan the history requests for sites and days."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.clock import day_bounds
from hazeline.functions.geo import has_valid_coordinates
from hazeline.operators.calendar import explode_date_range
from hazeline.operators.skew import spread
from hazeline.schema import FETCH_ZONE, LOCAL_ZONE, SITE

REQUEST_KEY = (*SITE, "start_ts", "end_ts")

# Repartition for longer ranges, where a short site list yields too many requests for a few tasks.
_SMALL_RANGE_DAYS = 31


def _format_coordinate(col_name: str) -> Column:
    """Format a coordinate without the scientific notation Spark uses for values near zero."""
    text = F.col(col_name).cast("string")
    return F.when(text.contains("E"), F.format_string("%.20f", col_name)).otherwise(
        text
    )


def query_string() -> Column:
    """Build a request's query string. The API key is added only when the request is sent."""
    parameters = {
        "lat=": _format_coordinate("lat"),
        "&lon=": _format_coordinate("lon"),
        "&start=": F.col("start_ts"),
        "&end=": F.col("end_ts"),
    }
    return F.concat(
        *[F.concat(F.lit(name), value) for name, value in parameters.items()]
    )


def plan_requests(
    locations: DataFrame, first_day: date, last_day: date, window_zone: str = FETCH_ZONE
) -> DataFrame:
    """Plan one request per distinct valid site and day, with day bounds in ``window_zone``.

    A fixed offset always gives a 24-hour window; a named zone follows daylight saving time.
    """
    sites = locations.filter(has_valid_coordinates()).select(*SITE).distinct()
    if (last_day - first_day).days > _SMALL_RANGE_DAYS:
        sites = spread(sites, *SITE)
    return with_fetch_window(
        sites.select(*SITE, explode_date_range(first_day, last_day)), window_zone
    )


def with_fetch_window(batches: DataFrame, window_zone: str = FETCH_ZONE) -> DataFrame:
    """Add the first and last Unix second of ``batch_day`` as ``start_ts`` and ``end_ts``."""
    start, end = day_bounds(F.col("batch_day"), window_zone)
    return batches.withColumns({"start_ts": start, "end_ts": end})


def with_request_metadata(requests: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add each request's local-day bounds, landing folder and query string."""
    start, end = day_bounds(F.col("batch_day"), zone)
    return requests.withColumns(
        {
            "local_start_ts": start,
            "local_end_ts": end,
            "raw_folder": F.concat(F.lit("raw/"), "batch_day"),
            "request": query_string(),
        }
    )
