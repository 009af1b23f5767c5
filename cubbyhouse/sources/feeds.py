"""Schemas and readers for the enrolment register extracts, stored as one Parquet file or folder per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cubbyhouse.sources.file_checks import (
    fail_on_sentinels,
    validate_file_schemas,
    add_sentinel_defaults,
)
from cubbyhouse.sources.files import Folder
from cubbyhouse.sources.schemas import (
    BIGINT,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    build_schema,
    validate_schema,
)
from cubbyhouse.sources.tables import VersionedTable

FEED_SCHEMAS = {
    "placements": build_schema(
        placement_id=BIGINT,
        child_id=BIGINT,
        group_id=BIGINT,
        start_date=DATE,
        end_date=DATE,
        updated_at=TIMESTAMP,
        extracted_on=DATE,
    ),
    "group_history": build_schema(
        version_id=BIGINT,
        group_id=BIGINT,
        unit_id=BIGINT,
        valid_from=DATE,
        valid_to=DATE,
        age_cat_id=BIGINT,
        work_type_id=BIGINT,
        max_count=BIGINT,
        group_name=TEXT,
    ),
    "applications": build_schema(
        application_id=BIGINT,
        child_id=BIGINT,
        created_at=TIMESTAMP,
        pref_date=DATE,
        source_id=BIGINT,
        note=TEXT,
    ),
    "application_statuses": build_schema(
        application_id=BIGINT,
        seq=INT,
        status_date=DATE,
        status=TEXT,
        unit_id=BIGINT,
        recorded_at=TIMESTAMP,
        remark=TEXT,
    ),
    "application_wishes": build_schema(
        wish_id=BIGINT,
        application_id=BIGINT,
        unit_id=BIGINT,
        priority=INT,
        recorded_at=TIMESTAMP,
    ),
    "application_privileges": build_schema(
        application_id=BIGINT, privilege_id=BIGINT, proof=TEXT
    ),
    "children": build_schema(child_id=BIGINT, birthdate=DATE, sex=TEXT, full_name=TEXT),
    "movements": build_schema(
        movement_id=BIGINT,
        child_id=BIGINT,
        from_group_id=BIGINT,
        to_group_id=BIGINT,
        request_date=DATE,
        close_date=DATE,
        reason=TEXT,
    ),
    "kindergartens": build_schema(
        unit_id=BIGINT,
        mo_id=BIGINT,
        unit_name=TEXT,
        unit_status=TEXT,
        is_private=INT,
        okrug=TEXT,
        legal_id=BIGINT,
    ),
    "municipalities": build_schema(
        mo_id=BIGINT,
        name=TEXT,
        ratingmo_pokazatel=BIGINT,
        adm_id=BIGINT,
        detsad_id=BIGINT,
        detsad_alg_flag=INT,
        map_id=BIGINT,
        control_unit_id=BIGINT,
    ),
    "dictionary_entries": build_schema(
        entry_id=BIGINT, kind=TEXT, name=TEXT, from_month=INT, to_month=INT
    ),
    "load_tasks": build_schema(task_id=BIGINT, name=TEXT, last_run=TIMESTAMP),
}

_validated_files: dict[str, tuple[int, int]] = {}


def read_feed(spark: SparkSession, source: str, feed_name: str) -> DataFrame:
    """Read a feed with its declared schema. Extra columns are ignored.

    Reads ``<source>/<feed_name>.parquet``, falling back to the table written by the database extract at
    ``<source>/<feed_name>``. Raises ``SchemaError`` if any file has a missing or mistyped column, which
    Spark would otherwise fill with nulls or report only when a task reads it. A folder is validated
    on every read; a single file is revalidated only when it has changed.
    """
    path = f"{source}/{feed_name}.parquet"
    expected_schema = FEED_SCHEMAS[feed_name]
    location = Folder(spark, path)
    modified_at = location.modified_at()
    if modified_at is None:
        landing_table = VersionedTable(spark, f"{source}/{feed_name}")
        if not landing_table.exists():
            raise FileNotFoundError(f"{source} has no feed {feed_name}")
        return landing_table.read(expected_schema)
    if not location.is_file():
        validate_file_schemas(spark, feed_name, path, expected_schema)
    elif _validated_files.get(path) != (fingerprint := (modified_at, location.size())):
        validate_schema(feed_name, spark.read.parquet(path).schema, expected_schema)
        _validated_files[path] = fingerprint
    return spark.read.schema(expected_schema).parquet(path)


def stream_feed(
    spark: SparkSession, folder: str, feed_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of ``feed_name``.

    Existing files are validated as in ``read_feed``. A file that arrives later with a missing or
    incompatible column fails the stream before its micro-batch is committed.
    """
    if Folder(spark, folder).names():
        validate_file_schemas(spark, feed_name, folder, FEED_SCHEMAS[feed_name])
    reader = spark.readStream.schema(add_sentinel_defaults(FEED_SCHEMAS[feed_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return fail_on_sentinels(reader.parquet(folder), feed_name)
