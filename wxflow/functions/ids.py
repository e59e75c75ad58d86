"""Station identifiers as the loader derives them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def station_id_from_url(url: Column) -> Column:
    """Text after the last '/' of a station URL.

    No '/' gives the whole text, a trailing '/' gives '', and a NULL or empty
    URL gives NULL. Case and white space are kept.
    """
    return F.when(url.isNotNull() & (url != ""), F.substring_index(url, "/", -1))


def canonical_station_id(identifier: Column, requested_id: Column) -> Column:
    """The id that keys the station dimension: the response's own identifier
    when it is non-empty, else the id that was requested. Verbatim."""
    return F.when(identifier.isNotNull() & (identifier != ""), identifier).otherwise(
        requested_id
    )
