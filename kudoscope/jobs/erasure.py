"""Process erasure requests by rewriting a warehouse without the requesting users' data.

The cleaned records are written to a new warehouse that has never held the erased data, so neither
a replay nor a superseded file can restore it. The storage operator is responsible for switching
the deployment to the new warehouse and then deleting the old directory and its derived tables.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope import catalog
from kudoscope.catalog import TableSpec
from kudoscope.concurrency import run_concurrently
from kudoscope.operators.joins import split_join
from kudoscope.plans.responses import parse_reaction_pages
from kudoscope.scratch import materialize
from kudoscope.sources.tables import create_single_row_df
from kudoscope.sources.warehouse import Warehouse

# The column in each table that identifies the user a row belongs to.
_USER_ID_COLUMNS = {
    catalog.NOTES: "accountid",
    catalog.REACTIONS: "userid",
    catalog.ACTION_RESULTS: "userid",
    catalog.NOTE_RESPONSES: "request_key",
}
_ERASURE_ARRIVAL = "after-erasure"


def erase_users(source: Warehouse, target: Warehouse, users: DataFrame) -> DataFrame:
    """Copy the stores, results and responses to a new `target`, erasing the `userid`s in `users`.

    The users' rows are dropped. Their elements in reaction responses are replaced with `{}` to
    preserve page lengths, and an undecodable body containing one of the ids is set to null. Return
    the counts of these changes per table. Each table is written atomically, and rerunning after an
    interruption writes only the missing tables.
    """
    ids = materialize(users.select("userid").dropna().distinct())
    _claim_target(target, ids)
    delete_tasks = [
        partial(_delete_user_rows, source, target, spec, ids)
        for spec in _USER_ID_COLUMNS
    ]
    reports = run_concurrently(
        source.spark, *delete_tasks, partial(_redact_reactions, source, target, ids)
    )
    return reduce(DataFrame.unionByName, reports)


def _claim_target(target: Warehouse, ids: DataFrame) -> None:
    """Write an erasure marker to a new target, or verify that an existing one matches `ids`."""
    marker = target.table(catalog.ERASURE)
    fingerprint = ids.agg(
        F.count("*").alias("ids"), F.bit_xor(F.xxhash64("userid")).alias("checksum")
    )
    if not any(
        target.table(spec).exists() for spec in (catalog.ERASURE, *_USER_ID_COLUMNS)
    ):
        marker.save(fingerprint)
    if marker.read().first() != fingerprint.first():
        raise FileExistsError(
            f"{target.root} holds records that this erasure did not write"
        )


def _delete_user_rows(
    source: Warehouse, target: Warehouse, spec: TableSpec, ids: DataFrame
) -> DataFrame:
    df = source.archived_and_landed(spec)
    user_id_col = _USER_ID_COLUMNS[spec]
    remaining_count = _write_if_absent(
        target, spec, split_join(df, ids.toDF(user_id_col), user_id_col, "left_anti")
    )
    return _build_report(
        target, spec, remaining_count, rows_removed=df.count() - remaining_count
    )


def _redact_reactions(
    source: Warehouse, target: Warehouse, ids: DataFrame
) -> DataFrame:
    spec = catalog.REACTION_RESPONSES
    responses = source.archived_and_landed(spec)
    page_user_ids = F.col("items.user.id").alias("shown")
    digest = F.sha2("body", 256).alias("digest")
    pages = materialize(
        parse_reaction_pages(responses).select(
            *responses.columns, page_user_ids, digest
        )
    )
    candidate_ids = pages.select(
        "digest",
        F.explode(F.coalesce("shown", _candidate_id_substrings(ids))).alias("id"),
    )
    matched_ids = split_join(candidate_ids, ids.toDF("id"), "id", "left_semi")
    # The size of each collected set is bounded by the length of the body.
    erased_ids_by_digest = materialize(
        matched_ids.groupBy("digest").agg(F.collect_set("id").alias("erased"))
    )
    pages = split_join(pages, erased_ids_by_digest, "digest", "left")

    def is_erased(user_id: Column) -> Column:
        return F.array_contains("erased", user_id)

    redacted_elements = F.zip_with(
        F.from_json("body", "ARRAY<STRING>"),
        "shown",
        lambda element, user_id: F.when(is_erased(user_id), "{}").otherwise(element),
    )
    redacted_body = F.when(F.isnull("erased"), F.col("body")).when(
        F.isnotnull("shown"),
        F.concat(F.lit("["), F.array_join(redacted_elements, ","), F.lit("]")),
    )
    remaining_count = _write_if_absent(
        target, spec, pages.withColumn("body", redacted_body).select(responses.columns)
    )
    blanked_count_expr = F.zeroifnull(F.sum(F.array_size(F.filter("shown", is_erased))))
    changed_count, blanked_count = pages.agg(
        F.count("erased"), blanked_count_expr
    ).first()
    return _build_report(
        target,
        spec,
        remaining_count,
        rows_changed=changed_count,
        elements_blanked=blanked_count,
    )


def _candidate_id_substrings(ids: DataFrame) -> Column:
    """Extract every body substring with the length of an id, so an equi-join can match the ids."""
    id_lengths = [
        length for (length,) in ids.select(F.length("userid")).distinct().collect()
    ]
    substrings = (
        F.regexp_extract_all("body", F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
        for n in id_lengths
    )
    return F.concat(F.array().cast("array<string>"), *substrings)


def _write_if_absent(target: Warehouse, spec: TableSpec, df: DataFrame) -> int:
    """Write `df` unless it has already been written, and return the persisted row count."""
    if spec in (catalog.NOTES, catalog.REACTIONS):
        if not target.table(spec).exists():
            target.table(spec).save(df)
    elif f"{spec.name}/{_ERASURE_ARRIVAL}" not in _list_arrivals(target, spec):
        target.landing.land(spec, df, _ERASURE_ARRIVAL)
    return target.read(spec).count()


def _list_arrivals(target: Warehouse, spec: TableSpec) -> list[str]:
    return target.landing.arrivals(spec) if target.landing.has(spec) else []


def _build_report(
    target: Warehouse, spec: TableSpec, remaining_count: int, **counts: int
) -> DataFrame:
    counts = (
        dict.fromkeys(["rows_removed", "rows_changed", "elements_blanked"], 0) | counts
    )
    count_cols = {
        name: F.lit(n).cast("long")
        for name, n in (counts | {"rows_left": remaining_count}).items()
    }
    return create_single_row_df(target.spark, table_name=spec.name, **count_cols)
