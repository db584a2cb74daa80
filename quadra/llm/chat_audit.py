"""Round-trip audit of formatted conversations, to verify the loss mask and that no turn was lost or injected."""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadra.llm.chat import ChatTemplate, unescape

DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
ROWS_PER_BATCH = 4096


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one digest row per conversation, using only the output of ``format_conversations``.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the unescaped text under the loss mask. Only multi-part conversations
    are shuffled, and their parts are streamed.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(DIGEST_SCHEMA)]
    )
    multipart_df = (
        formatted_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digest_fn = partial(_digest_batches, template, to_arrow_schema(schema))
    return (
        formatted_df.where("is_whole")
        .mapInArrow(digest_fn, schema)
        .unionByName(multipart_df.mapInArrow(digest_fn, schema))
    )


def _digest_batches(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        {"conv_id": key, **_compute_digest(group, template)}
        for key, group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _compute_digest(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.parse(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
