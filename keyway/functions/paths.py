"""Column expressions over file paths in the landing folder and the staging area.

String functions rather than regular expressions where possible: they are linear in the path
length and run on every line of a scan when a join infers a filter on ``file_path``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A batch directory's date segment, dt=YYYY-MM-DD.
DATE_SEGMENT = r"(^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)"


def file_name(path: Column) -> Column:
    """The last segment of a path (the whole path when it has no '/')."""
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column) -> Column:
    """The directory of a file path, with its trailing '/' ('' when there is none)."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def parent_dir_no_slash(path: Column) -> Column:
    """The directory of a file path, without a trailing '/' ('' when there is none)."""
    return F.left(path, F.greatest(F.length(path) - F.length(file_name(path)) - 1, F.lit(0)))


def is_hidden_name(name: Column) -> Column:
    """True for names starting with '_' or '.', which scans skip (markers, temporary files, checksums)."""
    return name.startswith("_") | name.startswith(".")


def is_data_path(path: Column) -> Column:
    """True when neither the file nor any folder on its path starts with '_' or '.'."""
    return ~(is_hidden_name(path) | path.contains("/_") | path.contains("/."))


def date_in_path(path: Column) -> Column:
    """The DATE of a path's dt=YYYY-MM-DD segment, or null."""
    raw = F.regexp_extract(path, DATE_SEGMENT, 2)
    return F.when(raw != "", F.try_to_date(raw, "yyyy-MM-dd"))
