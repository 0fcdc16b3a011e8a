"""Match posts against lists of tracked keywords. Matching is case-insensitive and on whole tags only."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    lower,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    when,
)

from tagtide.functions.columns import ColumnOrName
from tagtide.functions.text import text_tags
from tagtide.operators.skew import skew_join
from tagtide.workspace import materialize

INLINE_LIMIT = 2_000
_INLINE_ENTRY_BYTES = 1_000


def parse_keyword_lines(lines: DataFrame) -> DataFrame:
    """Parse comma- or newline-separated entries into rows of ``file_name`` and lowercase ``keyword``."""
    tokens = lines.select(
        "file_name", explode(split("line_text", r"[,\r\n]")).alias("piece")
    )
    keyword = lower(btrim("piece", lit(" \t")))
    return tokens.select("file_name", keyword.alias("keyword")).filter(
        col("keyword") != ""
    )


class Keywords:
    """Tracked keywords from one or more keyword files, given as rows of ``file_name`` and ``line_text``.

    The list is loaded once, on the first match. Results are the same for any list size, in batch or streaming.
    Up to ``inline_limit`` entries are inlined in the query plan as a set lookup, avoiding a shuffle. Larger lists
    stay distributed and are joined. Regrouping a join result on a stream requires state, so methods that would
    need it always inline the list for streams; the producers match each micro-batch as a static DataFrame instead.
    """

    def __init__(self, lines: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._entries = parse_keyword_lines(lines)
        self._inline_limit = inline_limit

    def hashtags(self) -> DataFrame:
        """Return each file's distinct keywords as ``hashtag``, with their occurrence count as ``entries``."""
        hashtag = concat(lit("#"), "keyword").alias("hashtag")
        return self._entries.groupBy("file_name", hashtag).agg(
            count("*").alias("entries")
        )

    def distinct(self) -> DataFrame:
        """Return the distinct ``keyword`` values across all files."""
        return self._entries.select("keyword").distinct()

    def track(self, rows: DataFrame, text_col: ColumnOrName) -> DataFrame:
        """Keep rows whose text contains a tracked tag, without duplicating rows that match several tags."""
        tagged = self.with_tracked(
            rows.withColumn("_tags", text_tags(text_col)), "_tags"
        )
        return tagged.filter(size("tracked") > 0).select(*rows.columns)

    def with_tracked(self, rows: DataFrame, tags_col: str) -> DataFrame:
        """Add a ``tracked`` array with the elements of ``tags_col`` that appear in any keyword file."""
        if self._short_list is not None or rows.isStreaming:
            return rows.withColumn(
                "tracked", _filter_tracked_tags(tags_col, self._all_keywords)
            )
        matches = self._match_tag_sets(
            rows, tags_col, self._long_list.select("keyword").distinct(), "tracked"
        )
        joined = skew_join(rows, matches, [tags_col], "left")
        return joined.withColumn("tracked", coalesce("tracked", array()))

    def per_keyword(self, rows: DataFrame, text_col: ColumnOrName) -> DataFrame:
        """Emit one row per tracked tag in each row's text, with the tag as ``keyword``."""
        tagged = rows.withColumn("keyword", explode(text_tags(text_col)))
        if self._short_list is not None:
            return tagged.filter(col("keyword").isin(self._all_keywords))
        matched = skew_join(
            tagged, self._long_list.select("keyword").distinct(), ["keyword"]
        )
        return matched.select(*tagged.columns)

    def per_file(self, rows: DataFrame, text_col: ColumnOrName) -> DataFrame:
        """Emit one row per input row and matching keyword file, adding ``file_name`` and its ``matched`` tags."""
        tagged = rows.withColumn("_tags", text_tags(text_col))
        if self._short_list is not None or rows.isStreaming:
            file_structs = (
                struct(lit(name), _filter_tracked_tags("_tags", keywords))
                for name, keywords in self._by_file.items()
            )
            files = array(*file_structs).cast(
                "array<struct<file_name string, matched array<string>>>"
            )
            matches = F.filter(files, lambda file: size(file["matched"]) > 0)
            routed = tagged.withColumn("_match", explode(matches)).select(
                "*", "_match.*"
            )
        else:
            matches = self._match_tag_sets(tagged, "_tags", self._long_list, "matched")
            routed = skew_join(tagged, matches, ["_tags"])
        return routed.select(
            *rows.columns, "file_name", sort_array("matched").alias("matched")
        )

    @cached_property
    def _short_list(self) -> list[Row] | None:
        """The collected entries, or None if they exceed the count or size limit for inlining in a query plan."""
        within_size_limit = (
            octet_length(concat("file_name", "keyword")) <= _INLINE_ENTRY_BYTES
        )
        bounded_entries = self._entries.select(
            when(within_size_limit, struct("file_name", "keyword"))
        )
        entries = [
            entry
            for (entry,) in bounded_entries.limit(self._inline_limit + 1).collect()
        ]
        return None if len(entries) > self._inline_limit or None in entries else entries

    @cached_property
    def _long_list(self) -> DataFrame:
        return materialize(self._entries.distinct())

    @cached_property
    def _by_file(self) -> dict[str, list[str]]:
        entries = (
            self._long_list.collect() if self._short_list is None else self._short_list
        )
        keywords_by_file: dict[str, list[str]] = {}
        for file_name, keyword in sorted(set(entries)):
            keywords_by_file.setdefault(file_name, []).append(keyword)
        return keywords_by_file

    @property
    def _all_keywords(self) -> list[str]:
        return sorted(
            {keyword for keywords in self._by_file.values() for keyword in keywords}
        )

    @staticmethod
    def _match_tag_sets(
        rows: DataFrame, tags_col: str, entries: DataFrame, output_col: str
    ) -> DataFrame:
        """Match each distinct tag set against ``entries`` once. Each collected list is a subset of its tag set."""
        exploded_tags = (
            rows.select(tags_col).distinct().withColumn("keyword", explode(tags_col))
        )
        return (
            skew_join(exploded_tags, entries, ["keyword"])
            .groupBy(tags_col, *entries.drop("keyword").columns)
            .agg(collect_list("keyword").alias(output_col))
        )


def _filter_tracked_tags(tags_col: ColumnOrName, keywords: list[str]) -> Column:
    return F.filter(tags_col, lambda tag: tag.isin(keywords))
