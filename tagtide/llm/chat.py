"""Render conversations for supervised training, with a loss mask aligned by byte offsets.

Each conversation is rendered in full and encoded once, so its token ids match what the model sees at inference. The
assistant text spans are then intersected with the token spans using binary search.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    floor,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    struct,
    substring,
    transform,
    xxhash64,
)

from tagtide.functions.columns import alias_columns
from tagtide.llm.arrays import (
    Texts,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    segmented_sum,
)
from tagtide.llm.bpe import BpeCodec
from tagtide.llm.tasks import SLICE_BYTES, prepare_workers, text_or_empty
from tagtide.llm.vocabulary import Vocabulary
from tagtide.operators.skew import explode_range, skew_join, with_running_sum
from tagtide.session import parallelism
from tagtide.workspace import materialize

TRAINED_ROLE = "assistant"

_FORMATTED_SCHEMA = "conv_id bigint, part bigint, is_split boolean, text string, ids array<int>, loss_mask array<boolean>"
_MARKER_BYTES = 16
_SORT_KEY_CHARS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the format of a turn: ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    These markers and the ``reserved`` markers of other templates are control strings. To prevent turn injection, any
    that occur in a role or text are escaped with a backslash after the first character, and backslashes are doubled.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        first_characters = {control[:1] for control in self.controls}
        for control in self.controls:
            if (
                len(control) < 2
                or "\\" in control
                or first_characters & set(control[1:])
            ):
                raise ValueError(
                    f"{control!r} is too short, has a backslash or can overlap a control string"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The control strings that this template emits."""
        return self.turn_start, self.text_start, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return *self.markers, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in a role or text column."""
        control_pattern = "|".join(rf"\Q{control}\E" for control in self.controls)
        return regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into one (role, text) pair per turn."""
        turn_pattern = "(?s)" + "(.*?)".join(map(re.escape, self.markers))
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in re.findall(turn_pattern, rendered)
        ]


class ChatEncoder:
    """Encodes conversations using a template and a ``codec`` that treats the template's markers as special tokens.

    With ``train_on_end``, the loss mask also covers the end marker of each assistant turn.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        template: ChatTemplate | None = None,
        train_on_end: bool = False,
    ):
        self.template = template or ChatTemplate()
        if unescaped := {piece.decode() for piece in vocabulary.specials} - set(
            self.template.controls
        ):
            raise ValueError(
                f"the template must reserve the tokenizer's special tokens: {sorted(unescaped)}"
            )
        self.codec = BpeCodec(vocabulary.with_specials(self.template.markers))
        self._train_on_end = train_on_end

    def encode(self, conversations: pa.ListArray) -> dict[str, pa.Array]:
        """Return the ``text``, ``ids`` and ``loss_mask`` for each list of turns.

        Each turn's ``role`` and ``text`` must already be escaped.
        """
        turn_start, text_start, turn_end = self.template.markers
        roles, texts = conversations.flatten().flatten()
        turns = Texts.of(
            pc.binary_join_element_wise(
                turn_start, roles, text_start, texts, turn_end, ""
            )
        )
        rendered = Texts(
            turns.raw,
            turns.bounds[sizes_to_offsets(conversations.value_lengths().to_numpy())],
        )

        is_assistant = pc.equal(roles, TRAINED_ROLE).to_numpy(zero_copy_only=False)
        turn_ends = turns.bounds[1:][is_assistant]
        text_ends = turn_ends - len(turn_end.encode())
        starts = text_ends - pc.binary_length(texts).to_numpy()[is_assistant]

        ids = self.codec.encode(rendered)
        loss_mask = _overlaps_spans(
            self.codec.offsets(ids),
            starts,
            turn_ends if self._train_on_end else text_ends,
        )
        return {
            "text": rendered.to_arrow().cast(pa.string()),
            "ids": ids,
            "loss_mask": to_list_array(loss_mask, ids.offsets.to_numpy()),
        }


def format_conversations(
    turns: DataFrame, encoder: ChatEncoder, part_bytes: int = 2**20
) -> DataFrame:
    """Return ``conv_id``, ``part``, the rendered ``text``, its token ``ids`` and a ``loss_mask`` over assistant text.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each conversation
    produces one row with part 0. Conversations larger than ``part_bytes`` are instead split at turn boundaries and
    flagged ``is_split``, so no task has to hold one in full. Regardless of turn numbering, a part exceeds that size
    by at most one turn. Tokens never cross a marker, so concatenating the parts gives exactly the unsplit ids.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows become repeated turns. Rows with a null ``conv_id`` form one conversation. Empty input produces
    no rows.
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    encoder_bc = spark.sparkContext.broadcast(encoder)
    turns = turns.select(
        *(col(name).cast("bigint") for name in ("conv_id", "turn")),
        *alias_columns(role=text_or_empty("role"), text=text_or_empty("text")),
    )
    sorted_turns = array_sort(
        collect_list(struct(isnull("turn"), "turn", "role", "text"))
    )
    escape = encoder.template.escape
    escaped_turns = transform(
        sorted_turns,
        lambda turn: struct(
            *alias_columns(role=escape(turn["role"]), text=escape(turn["text"]))
        ),
    )
    # Spark drops a constant part from the grouping keys, causing a second shuffle. It keeps a hash of both columns.
    return (
        _with_parts(turns, part_bytes)
        .withColumn("key", xxhash64("conv_id", "part"))
        .repartition(parallelism(spark), "key")
        .groupBy("key", "conv_id", "part", "is_split")
        .agg(escaped_turns.alias("turns"))
        .mapInArrow(
            lambda batches: _encode_batches(encoder_bc.value, batches),
            _FORMATTED_SCHEMA,
        )
    )


def _turn_bytes() -> Column:
    return octet_length("role").cast("bigint") + octet_length("text") + _MARKER_BYTES


def _with_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add each turn's ``part`` number and its conversation's ``is_split`` flag."""
    turns = turns.withColumn("key", xxhash64("conv_id"))
    sizes = turns.groupBy("key").agg(F.sum(_turn_bytes()).alias("bytes"))
    oversized = materialize(sizes.filter(col("bytes") > part_bytes))
    unsplit_columns = {"part": lit(0).cast("bigint"), "is_split": lit(False)}
    if oversized.isEmpty():
        return turns.withColumns(unsplit_columns)
    unsplit = skew_join(turns, oversized, ["key"], "left_anti").withColumns(
        unsplit_columns
    )
    split_columns = {"part": floor(col("start") / part_bytes), "is_split": lit(True)}
    return unsplit.union(
        _with_start_offsets(turns, oversized)
        .withColumns(split_columns)
        .select(*unsplit.columns)
    )


def _with_start_offsets(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the turns of ``conversations``, with each turn's byte offset within its conversation as ``start``.

    Running sums are computed in evenly sized chunks. Duplicate rows are collapsed until their offsets are known.
    """
    conv_offsets = with_running_sum(conversations, ["key"], "bytes", "end")
    turns = skew_join(
        turns,
        conv_offsets.select("key", (col("end") - col("bytes")).alias("origin")),
        ["key"],
    )
    distinct_turns = turns.groupBy(*turns.columns).agg(
        *alias_columns(copies=count("*"), bytes=F.sum(_turn_bytes()))
    )
    sort_keys = ["key", isnull("turn"), "turn", "role"]
    chunk_keys = [*sort_keys, substring("text", 1, _SORT_KEY_CHARS)]
    turn_offsets = with_running_sum(
        distinct_turns, [*sort_keys, "text"], "bytes", "end", cut_by=chunk_keys
    )
    start = col("end") - col("origin") - col("copy") * _turn_bytes()
    return explode_range(turn_offsets, lit(1), col("copies"), "copy").withColumn(
        "start", start
    )


def _encode_batches(
    encoder: ChatEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch["turns"]
        sizes = pc.binary_length(turns.flatten().field("text")).to_numpy()
        for rows in slice_by_size(
            segmented_sum(sizes, sizes_to_offsets(turns.value_lengths().to_numpy())),
            SLICE_BYTES,
        ):
            key_columns = {
                name: batch[name][rows] for name in ("conv_id", "part", "is_split")
            }
            yield pa.record_batch(key_columns | encoder.encode(turns[rows]))


def _overlaps_spans(
    token_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the tokens that overlap any of the sorted byte spans."""
    start_idx = np.searchsorted(token_offsets[1:], starts, "right")
    end_idx = np.searchsorted(token_offsets[:-1], ends)
    deltas = np.bincount(start_idx, minlength=len(token_offsets)) - np.bincount(
        end_idx, minlength=len(token_offsets)
    )
    return np.cumsum(deltas[:-1]) > 0
