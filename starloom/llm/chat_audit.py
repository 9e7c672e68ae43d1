"""Audit formatted conversations by parsing them back to detect data loss or incorrect loss masks."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.chat import INSTRUCT_TEMPLATE, ChatTemplate
from starloom.llm.tasks import Columns, map_batches, map_partition_batches

_DIGESTS_SCHEMA = (
    "conv_id long, digests struct<n_turns: long, turns_sha256: string, loss_chars: long, "
    "loss_sha256: string, formatted_chars: long, valid: boolean>"
)
_PARTS_SCHEMA = (
    "text string, part struct<block: long, overflow: long>, "
    "loss_spans array<struct<start: int, end: int>>, faults array<string>"
)


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation digests from the `text` and `loss_spans` of `format_conversations`.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss mask. `valid` is true if no part has
    any `faults`.

    Single-row conversations are hashed map-side to avoid shuffling their text. Hashing is
    order-dependent, so multi-row conversations are repartitioned, sorted and hashed part by part.
    """

    def digest_single_part(batch: pa.RecordBatch) -> Columns:
        digests = [
            _compute_digests([part], template) if part["is_whole"] else None
            for part in batch.to_pylist()
        ]
        pending_text = pc.if_else(batch["is_whole"], "", batch["text"])
        passthrough_columns = batch.select(["part", "loss_spans", "faults"]).columns
        return [batch["conv_id"], digests, pending_text, *passthrough_columns]

    def digest_multi_part(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            (conv_id, digests or _compute_digests(conv_parts, template))
            for (conv_id, digests), conv_parts in groupby(
                parts, itemgetter("conv_id", "digests")
            )
        )
        while row_batch := list(islice(rows, 10_000)):
            yield [list(column) for column in zip(*row_batch, strict=True)]

    partial_digests = map_batches(
        formatted, digest_single_part, f"{_DIGESTS_SCHEMA}, {_PARTS_SCHEMA}"
    )
    sorted_parts = partial_digests.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_partition_batches(
        sorted_parts.drop("part"), digest_multi_part, _DIGESTS_SCHEMA
    ).select("conv_id", "digests.*")


def _compute_digests(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hasher, loss_hasher = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_faults = 0
    for part in parts:
        for role, text in template.parse(part["text"]):
            turns_hasher.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hasher.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
        n_faults += len(part["faults"])
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hasher.hexdigest(),
        "formatted_chars": formatted_chars,
        "valid": not n_faults,
    }
