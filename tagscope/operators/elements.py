"""Unnest detail responses: one row per element of ``items``.

Elements are read with ``posexplode(arrays_zip(items.a, items.b, ...))``
rather than exploding whole structs: Catalyst then prunes the Parquet scan to
the nested fields a job uses, so long descriptions are never read by a job
that only needs tags and counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagscope.functions.counters import counter_value
from tagscope.functions.durations import duration_seconds
from tagscope.schemas import COUNTER_COLUMNS, COUNTERS

UNKNOWN_TAG = "unknown-marker"


def leaf_paths(schema: StructType, prefix: str = "") -> list[str]:
    """Dotted paths of every non-struct field; arrays count as leaves."""
    paths = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, StructType):
            paths.extend(leaf_paths(field.dataType, path + "."))
        else:
            paths.append(path)
    return paths


def item_fields(
    responses: DataFrame,
    fields: dict[str, str],
    keep: tuple[str, ...] = ("response_id", "source_file"),
    position: str = "item_pos",
) -> DataFrame:
    """One row per element of ``items``; ``fields`` maps output names to item paths.

    Null or empty ``items`` give no row; a row landed twice gives its
    elements twice.
    """
    zipped = F.arrays_zip(*[F.col(f"items.{path}").alias(name) for name, path in fields.items()])
    return responses.select(*keep, F.posexplode(zipped).alias(position, "__item")).select(
        *keep, position, *[F.col(f"__item.{name}").alias(name) for name in fields]
    )


def flatten_items(
    responses: DataFrame, keep: tuple[str, ...] = ("response_id", "source_file")
) -> DataFrame:
    """Every nested field of an element as its own column, named by its path joined with '_'.

    Lists stay lists; a null struct makes all of its leaves null; values are
    passed through unchanged.
    """
    item_schema = responses.schema["items"].dataType.elementType
    return item_fields(responses, {p.replace(".", "_"): p for p in leaf_paths(item_schema)}, keep)


# Fields the cleaning job and the metrics read from an element.
VIDEO_FIELDS = {
    "id": "id",
    "title": "snippet.title",
    "tags": "snippet.tags",
    "duration_iso": "contentDetails.duration",
    "topics": "topicDetails.topicCategories",
    **{col: f"statistics.{name}" for col, name in zip(COUNTER_COLUMNS, COUNTERS)},
}


def tag_records(responses: DataFrame) -> DataFrame:
    """One row per element with only id and tags (the narrowest scan a tag job needs)."""
    return item_fields(responses, {"id": "id", "tags": "snippet.tags"}, keep=())


def video_records(responses: DataFrame, with_topics: bool = False, with_title: bool = True) -> DataFrame:
    """One row per element with typed values.

    Columns: response_id, source_file, keyword, item_pos, id, [title], tags,
    [topics], duration_iso, duration, and the five counters as bigint (null
    or non-integer text gives null).
    """
    fields = {k: v for k, v in VIDEO_FIELDS.items() if (with_topics or k != "topics") and (with_title or k != "title")}
    rows = item_fields(responses, fields, keep=("response_id", "source_file", "keyword"))
    return rows.select(
        "response_id",
        "source_file",
        "keyword",
        "item_pos",
        "id",
        *(["title"] if with_title else []),
        "tags",
        *(["topics"] if with_topics else []),
        "duration_iso",
        duration_seconds(F.col("duration_iso")).alias("duration"),
        *[counter_value(F.col(c)).alias(c) for c in COUNTER_COLUMNS],
    )
