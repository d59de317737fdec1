"""Station ids, and the names and URLs of the archive's station-year files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_URL = "https://archive.example/data/global-hourly/access/"


def station_id(usaf: str, wban: str) -> Column:
    """Concatenate the USAF and WBAN codes into a station id. Returns null if either is null."""
    return F.concat(usaf, wban)


def archive_file_name(year: str, station: str) -> Column:
    """Build the local name of a downloaded file, `<year>-<station>.csv`."""
    return F.expr(f"concat(CAST({year} AS STRING), '-', {station}, '.csv')")


def archive_url(year: int, station: str, base_url: str = ARCHIVE_URL) -> Column:
    return F.concat(F.lit(f"{base_url.rstrip('/')}/{year}/"), station, F.lit(".csv"))


def file_name_from_url(url: str, base_url: str = ARCHIVE_URL) -> Column:
    """Derive the local file name from a URL, or return null if the year or file is missing.

    Only the depth of `base_url` matters: year and file are the two path segments that follow it.
    """
    depth = len(base_url.rstrip("/").split("/"))
    year, file = (
        f"nullif(split_part(trim({url}), '/', {depth + offset}), '')"
        for offset in (1, 2)
    )
    return F.expr(f"concat({year}, '-', {file})")
