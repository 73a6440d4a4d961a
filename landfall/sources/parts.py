"""Naming convention and completeness checks for multipart snapshots.

Part files are named `<write>-part-<number>-of-<count>.csv`, so a listing is enough to group them into snapshots and
detect missing parts, even in a file stream or a copy of the zone. Any other file is treated as a complete snapshot.
"""

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, regexp_replace

_PART_SUFFIX_PATTERN = r"-part-([0-9]{8})-of-([0-9]{8})\.csv$"


def format_part_name(write_name: str, part_number: int, part_count: int) -> str:
    """Return the file name for one part of a write. Part numbers start at 1."""
    return f"{write_name}-part-{part_number:08d}-of-{part_count:08d}.csv"


def part_no(key: Column | str = "object_key") -> Column:
    """Return a file's 1-based part number within its snapshot."""
    return coalesce(
        regexp_extract(key, _PART_SUFFIX_PATTERN, 1).try_cast("bigint"), lit(1)
    )


def snapshot_key(key: Column | str = "object_key") -> Column:
    """Return the key that identifies a file's snapshot, which is the object key of its first part."""
    return regexp_replace(key, _PART_SUFFIX_PATTERN, "-part-00000001-of-$2.csv")


def find_incomplete_snapshots(objects_df: DataFrame) -> DataFrame:
    """Return the `snapshot_key` of each snapshot that has some, but not all, of its parts in `objects_df`."""
    parts_df = (
        objects_df.select("object_key")
        .filter(col("object_key").rlike(_PART_SUFFIX_PATTERN))
        .distinct()
    )
    counts_df = parts_df.groupBy(snapshot_key().alias("snapshot_key")).count()
    return counts_df.filter(
        col("count")
        < regexp_extract("snapshot_key", _PART_SUFFIX_PATTERN, 2).cast("bigint")
    ).drop("count")


def find_incomplete_writes(paths: Iterable[str]) -> list[str]:
    """Return the name of each write that has some, but not all, of its parts in `paths`."""
    matches = filter(
        None, (re.search(f"([^/]*){_PART_SUFFIX_PATTERN}", path) for path in paths)
    )
    part_counts = Counter((match[1], int(match[3])) for match in matches)
    return [
        write_name
        for (write_name, expected), actual in part_counts.items()
        if actual < expected
    ]


def sort_part_files(names: Iterable[str]) -> list[str]:
    """Sort the file names from one Spark write numerically, by task number and then file number."""
    return sorted(
        names,
        key=lambda name: [
            (len(digits), digits) for digits in re.findall("[0-9]+", name)
        ],
    )
