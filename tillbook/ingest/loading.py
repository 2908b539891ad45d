"""Idempotent loading of export files into the raw, quarantine and per-file audit tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr

from tillbook.concurrency import map_concurrently
from tillbook.functions.money import total
from tillbook.ingest.parsing import ACCEPTED, EXPORT_FEEDS, HEADER, validate_lines
from tillbook.operators.joins import lookup_join, union_all
from tillbook.sources.raw import RawTables
from tillbook.sources.warehouse import Warehouse

VALIDATED_TABLE = "ingest_lines"
QUARANTINE_TABLE = "ingest_quarantine"
AUDIT_TABLE = "ingest_audit"

# The amount column summed for each feed's control total.
_CONTROL_AMOUNTS = ("gross_amount_cents", "settled_amount_cents", "amount_cents")
_IS_REJECTED = f"verdict NOT IN ('{HEADER}', '{ACCEPTED}')"
# Checksum of line numbers, used to distinguish a redelivered file from a different part of the same file.
_LINE_CHECKSUM = "bit_xor(xxhash64(line_no)) AS line_check"


class FileInParts(ValueError):
    """Raised when an already loaded export file arrives with a different set of line numbers."""


def load_export_files(
    warehouse: Warehouse, lines: DataFrame, only_feed: str | None = None
) -> None:
    """Load the files in `lines` that are not yet in the audit table. Each file must be complete.

    Lines are parsed once and staged. A part named after the load is then appended to each output table,
    with the audit table written last. A load missing from the audit table was interrupted and is completed first.
    """
    validated_table = warehouse.append_only(VALIDATED_TABLE)
    audit_table = warehouse.append_only(AUDIT_TABLE)
    load_ids = validated_table.parts()
    for load_id in sorted(set(load_ids) - set(audit_table.parts())):
        _write_load_outputs(warehouse, load_id, validated_table.read([load_id]))

    parsed = validate_lines(lines, only_feed).withColumn(
        "line_text", expr(f"if({_IS_REJECTED}, line_text, NULL)")
    )
    if load_ids:
        _reject_partial_files(lines, audit_table.read())
        loaded_files = audit_table.read().select("file_name", "feed")
        parsed = lookup_join(
            parsed, loaded_files, loaded_files.columns, "left_anti", spread_by="line_no"
        )
    load_id = f"load-{len(load_ids) + 1:010d}"
    _write_load_outputs(warehouse, load_id, validated_table.append(load_id, parsed))


def get_accepted_rows(validated_lines: DataFrame, feed: str) -> DataFrame:
    """Return a feed's accepted lines as raw table rows, with file name and line number for lineage."""
    return validated_lines.where(
        f"feed = '{feed}' AND verdict = '{ACCEPTED}'"
    ).selectExpr(
        "file_name",
        "line_no",
        *EXPORT_FEEDS[feed].business_columns,
        "received_at AS loaded_at",
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return rejected lines with their original text and rejection reason, for follow-up with the sender."""
    return validated_lines.where(_IS_REJECTED).selectExpr(
        "file_name", "line_no", "feed", "verdict AS reason", "line_text"
    )


def build_file_audit(validated_lines: DataFrame) -> DataFrame:
    """Compute line counts and a control total per file, for reconciliation with the sender's figures."""
    is_accepted = col("verdict") == ACCEPTED
    amount = coalesce(
        *(name for name in _CONTROL_AMOUNTS if name in validated_lines.columns)
    )
    return validated_lines.groupBy("file_name", "feed").agg(
        count_if(col("verdict") != HEADER).alias("data_lines"),
        count_if(is_accepted).alias("accepted_lines"),
        count_if(expr(_IS_REJECTED)).alias("refused_lines"),
        total(amount, "bigint", where=is_accepted).alias("accepted_cents"),
        expr(_LINE_CHECKSUM),
    )


def with_loaded_files(raw: RawTables, warehouse: Warehouse) -> RawTables:
    """Union `raw` with the export rows loaded into `warehouse`, including their file names and line numbers."""
    feeds = EXPORT_FEEDS.values()
    return raw.replacing(
        {
            feed: union_all([raw[feed], warehouse.append_only(feed.name).read()])
            for feed in feeds
        }
    )


def _reject_partial_files(lines: DataFrame, audit: DataFrame) -> None:
    incoming = lines.groupBy("file_name", "feed").agg(expr(_LINE_CHECKSUM))
    loaded = audit.selectExpr("file_name", "feed", "line_check AS loaded_check")
    if (
        mismatch := incoming.join(loaded, ["file_name", "feed"])
        .where("line_check <> loaded_check")
        .first()
    ):
        raise FileInParts(
            f"{mismatch.file_name} was loaded with other lines than it has now; send it under a new name"
        )


def _write_load_outputs(
    warehouse: Warehouse, load_id: str, validated_lines: DataFrame
) -> None:
    parsed_feeds = (
        feed
        for feed, source in EXPORT_FEEDS.items()
        if source.event_time in validated_lines.columns
    )
    outputs = {
        EXPORT_FEEDS[feed].name: get_accepted_rows(validated_lines, feed)
        for feed in parsed_feeds
    }
    outputs[QUARANTINE_TABLE] = get_rejected_lines(validated_lines)
    map_concurrently(
        warehouse.spark,
        lambda name: warehouse.append_only(name).append(load_id, outputs[name]),
        outputs,
    )
    warehouse.append_only(AUDIT_TABLE).append(
        load_id, build_file_audit(validated_lines)
    )
