"""Scanning folders of plain and gzip text files into one row per line.

Spark's text source does the work: it lists files in parallel, decompresses by file extension
(``.gz``), ends lines at LF, CRLF or CR, and skips files and folders whose names start with
``_`` or ``.`` (``_SUCCESS``, ``_temporary``, ``.crc``) when it lists a folder. A glob can still
name such a folder directly, so paths below the scan root are filtered again on ``_metadata``,
which prunes whole files before they are read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.functions.paths import file_name, is_data_path, is_hidden_name
from keyway.session import qualified


def scan_text_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    root: str | None = None,
) -> DataFrame:
    """Lines of every data file under ``paths`` (a file, folder, glob, or a list of them).

    Returns ``file_path STRING, value STRING``. With ``root`` the path is given relative to it
    (keeping the leading ``/``), and every path must lie in ``root``, else a ``ValueError`` says which
    does not; otherwise it is the full URI. Files and folders with hidden names below a given path are
    skipped, also when a glob matches them. Pass a list rather than a comma-joined string: the text
    source treats a string as a single path.
    """
    given = [qualified(spark, p).rstrip("/") for p in ([paths] if isinstance(paths, str) else paths)]
    full = F.col("_metadata.file_path")
    if root is not None:
        prefix = qualified(spark, root).rstrip("/")
        outside = [p for p in given if not f"{p}/".startswith(f"{prefix}/")]
        if outside:
            raise ValueError(f"not below {root}: {', '.join(outside)}")
    df = spark.read.option("recursiveFileLookup", "true").text(given)
    visible = [
        (full == base) | (full.startswith(f"{base}/") & is_data_path(F.substring(full, len(base) + 1, 1 << 30)))
        for base in sorted({_fixed_part(p) for p in given})
    ]
    df = df.where(reduce(or_, visible) & ~is_hidden_name(file_name(full)))
    path = full if root is None else F.substring(full, len(prefix) + 1, 1 << 30)
    return df.select(path.alias("file_path"), F.col("value"))


def _fixed_part(path: str) -> str:
    """The folder that holds everything a glob can match; a path without a pattern is its own."""
    at = re.search(r"[*?\[{]", path)
    return path[: at.start()].rpartition("/")[0] if at else path
