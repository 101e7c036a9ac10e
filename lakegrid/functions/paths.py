"""Column expressions for file paths and object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Text after the last '/' (the whole path when it has none)."""
    return F.substring_index(path, "/", -1)


def folder(path: Column) -> Column:
    """Text before the last '/'; NULL when the path has none."""
    return F.when(F.instr(path, "/") > 0, F.regexp_extract(path, r"^(.*)/[^/]*$", 1))


def extension(name: Column, lower: bool = True) -> Column:
    """Text after the last dot of a base name.

    NULL when the name has no dot or only a leading one (``.DS_Store``).
    """
    ext = F.regexp_extract(name, r"^.+\.([^.]*)$", 1)
    has = name.rlike(r"^.+\.[^.]*$")
    ext = F.lower(ext) if lower else ext
    return F.when(has, ext)


def stem(name: Column) -> Column:
    """The base name without its last dot and extension (whole name without one)."""
    return F.when(name.rlike(r"^.+\.[^.]*$"), F.regexp_extract(name, r"^(.+)\.[^.]*$", 1)).otherwise(name)


def key_segments(key: Column) -> Column:
    """The folder segments of an object key (everything before the file name)."""
    return F.slice(F.split(key, "/"), 1, F.greatest(F.size(F.split(key, "/")) - 1, F.lit(0)))


def path_key_value(key: Column, name: str) -> Column:
    """Value of ``name`` among ``name=value`` folder segments of ``key``.

    The first segment with that name wins; a value ends at a second '='
    (``a=1=2`` gives ``1``); a missing name gives NULL.  Case matters.
    """
    segs = F.filter(key_segments(key), lambda s: s.startswith(F.lit(name + "=")))
    first = F.try_element_at(segs, F.lit(1))
    return F.split_part(first, F.lit("="), F.lit(2))


def s3_uri(bucket: Column, key: Column) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), key)
