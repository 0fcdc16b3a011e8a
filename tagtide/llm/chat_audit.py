"""Decode formatted conversations from their token IDs to verify what a model will be trained on."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tagtide.llm.arrays import to_list_array, sizes_to_offsets, slice_by_size
from tagtide.llm.chat import ChatEncoder, ChatTemplate
from tagtide.llm.tasks import prepare_workers

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_PART_SCHEMA = pa.schema(
    {"is_split": pa.bool_()}
    | dict.fromkeys(("conv_id", *_COUNT_COLUMNS), pa.int64())
    | dict.fromkeys(_DIGEST_COLUMNS, pa.string())
)
_MAX_BATCH_ROWS = 1024
_MAX_BATCH_TOKENS = 2**19


def audit_conversations(formatted_df: DataFrame, encoder: ChatEncoder) -> DataFrame:
    """Decode each conversation using only ``ids`` and ``loss_mask``, and return its counts and digests.

    ``turns_sha256`` hashes each turn as role, newline, text, newline. ``loss_chars`` and ``loss_sha256`` are computed
    from the unescaped text selected by the loss mask. Text is shuffled only for split conversations, whose parts
    are hashed incrementally in order.
    """
    prepare_workers(formatted_df.sparkSession)
    broadcast_encoder = formatted_df.sparkSession.sparkContext.broadcast(encoder)
    schema = from_arrow_schema(_PART_SCHEMA)
    return (
        formatted_df.select("conv_id", "part", "is_split", "ids", "loss_mask")
        .mapInArrow(
            lambda batches: _decode_parts(broadcast_encoder.value, batches),
            f"{schema.toDDL()}, part bigint",
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_merge_part_batches, schema)
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
            "n_tokens",
        )
    )


def _decode_parts(
    encoder: ChatEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["ids"].value_lengths().to_numpy()
        for row_slice in slice_by_size(sizes, _MAX_BATCH_TOKENS):
            parts = batch[row_slice]
            ids, mask = parts["ids"], parts["loss_mask"].flatten().to_numpy(
                zero_copy_only=False
            )
            loss_ids = to_list_array(
                ids.flatten().filter(mask),
                sizes_to_offsets(mask)[sizes_to_offsets(sizes[row_slice])],
            )
            metadata = parts.select(["conv_id", "is_split"]).append_column(
                "n_tokens", ids.value_lengths()
            )
            columns = (
                column.to_pylist()
                for column in (metadata, *map(encoder.codec.decode, (ids, loss_ids)))
            )
            audit_rows = [
                _audit_part(encoder.template, *part)
                for part in zip(*columns, strict=True)
            ]
            yield pa.RecordBatch.from_pylist(audit_rows, _PART_SCHEMA).append_column(
                "part", parts["part"]
            )


def _audit_part(
    template: ChatTemplate, part: dict, rendered_text: str, escaped_loss_text: str
) -> dict:
    """Return a part's counts and digests. For split conversations, the digest fields hold the unhashed text."""
    turns = template.parse(rendered_text)
    loss_text = template.unescape(escaped_loss_text)
    contents = ["".join(f"{role}\n{text}\n" for role, text in turns), loss_text]
    if not part["is_split"]:
        contents = [
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        ]
    counts = {
        "n_turns": len(turns),
        "loss_chars": len(loss_text),
        "formatted_chars": len(rendered_text),
    }
    return part | counts | dict(zip(_DIGEST_COLUMNS, contents, strict=True))


def _merge_part_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    rows = (
        (
            {"conv_id": conv_id, **_aggregate_parts(conv_parts)}
            if is_split
            else next(conv_parts)
        )
        for (conv_id, is_split), conv_parts in groupby(
            parts, itemgetter("conv_id", "is_split")
        )
    )
    while batch_rows := list(islice(rows, _MAX_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, _PART_SCHEMA)


def _aggregate_parts(parts: Iterable[dict]) -> dict:
    totals = Counter()
    digests = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
    for part in parts:
        totals.update({name: part[name] for name in _COUNT_COLUMNS})
        for name, digest in digests.items():
            digest.update(part[name].encode())
    return {**totals, **{name: digest.hexdigest() for name, digest in digests.items()}}
