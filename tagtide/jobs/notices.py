"""Apply compliance notices: ``delete`` removes a post, and ``scrub_geo`` clears a user's locations up to a post id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tagtide.functions.columns import alias_columns
from tagtide.operators.skew import skew_join
from tagtide.sinks.rewritable import RewritableTable, collect_file_names


def with_compliance_flags(
    df: DataFrame, notices: DataFrame, post_id_column: str
) -> DataFrame:
    """Add ``is_deleted`` and ``is_scrubbed`` by joining notices on ``post_id_column`` and ``user_id``.

    Null ids never match. Notice arrival order and duplicate notices do not affect the result.
    """
    deletions = (
        notices.filter(col("kind") == "delete")
        .select(col("status_id").alias(post_id_column), lit(True).alias("is_deleted"))
        .distinct()
    )
    scrub_cutoffs = (
        notices.filter(col("kind") == "scrub_geo")
        .groupBy("user_id")
        .agg(F.max("status_id").alias("up_to"))
    )
    flags = alias_columns(
        is_deleted=isnotnull("is_deleted"),
        is_scrubbed=(col(post_id_column) <= col("up_to")).eqNullSafe(True),
    )
    return (
        skew_join(df, deletions, [post_id_column], "left")
        .transform(skew_join, scrub_cutoffs, ["user_id"], "left")
        .select(*df.columns, *flags)
    )


def apply_notices(
    table: RewritableTable,
    notices: DataFrame,
    post_id_column: str,
    location_columns: Sequence[str],
) -> list[str]:
    """Remove deleted posts from a table, and null out ``location_columns`` and set ``scrubbed`` on scrubbed rows.

    Only the affected files are rewritten, so no live file retains the removed data, and reapplying the same
    notices writes nothing. Returns the superseded paths, which still contain that data until they are deleted.
    """
    needs_rewrite = col("is_deleted") | (col("is_scrubbed") & ~col("scrubbed"))
    flagged_rows = with_compliance_flags(
        table.read_files(table.live_files()), notices, post_id_column
    )
    affected_files = collect_file_names(flagged_rows.filter(needs_rewrite))

    scrubbed_locations = {
        name: when(~col("is_scrubbed"), col(name)) for name in location_columns
    }
    table.rewrite(
        affected_files,
        with_compliance_flags(table.read_files(affected_files), notices, post_id_column)
        .filter(~col("is_deleted"))
        .withColumns(
            scrubbed_locations | {"scrubbed": col("scrubbed") | col("is_scrubbed")}
        ),
    )
    return table.superseded()
