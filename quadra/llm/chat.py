"""Apply a chat template to training conversations using vectorized byte buffer operations.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Text is escaped by adding one backslash after any ``<`` that is
followed by zero or more backslashes and a ``|``. The escaping is reversible and guarantees that no text contains
``<|``, the prefix of every special token. Roles are percent-encoded.
"""

import re
from dataclasses import dataclass
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.llm.batches import (
    slice_by_weight,
    strings_to_buffers,
    lengths_to_offsets,
    ranges,
)
from quadra.operators.ordering import with_running_total
from quadra.schema import InputError

FORMATTED_TYPE = (
    "struct<text: string, loss_spans: array<struct<start: bigint, end: bigint>>>"
)
SCATTER_BYTES = 2**20


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiter tokens, the role to compute loss on, and whether the loss mask includes the end token."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    train_on_end: bool = False

    def __post_init__(self):
        if self.start == self.end or not all(
            re.fullmatch(r"<\|\w+\|>", token) for token in (self.start, self.end)
        ):
            raise InputError(
                "The marks of a turn must differ and have the form <|name|>"
            )

    def parse(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into the role and unescaped text of each turn."""
        *turns, remainder = formatted_text.split(f"{self.end}\n")
        if remainder or not all(turn.startswith(self.start) for turn in turns):
            raise ValueError("The text does not follow the chat template")
        parts = [turn.removeprefix(self.start).partition("\n") for turn in turns]
        return [(unquote(role), unescape(text)) for role, _, text in parts]


def unescape(text: str) -> str:
    """Reverse the special-token escaping of a turn's text."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to ``(conv_id, part, is_whole, text, loss_spans)`` rows.

    ``loss_spans`` are the half-open code point ranges of the loss mask. A conversation smaller than ``part_bytes``
    produces a single row with ``is_whole`` set. Larger ones are split at turn boundaries into rows with increasing
    ``part``. Turns are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or text is
    treated as empty, duplicate rows are kept as repeated turns, and rows with a null ``conv_id`` form one conversation.
    """

    @F.arrow_udf(FORMATTED_TYPE)
    def render_udf(conversations: pa.Array) -> pa.Array:
        return render_conversations(conversations, template)

    filled_df = turns_df.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    turn_bytes = (
        F.octet_length("role")
        + F.octet_length("text")
        + len(template.start + template.end)
    )
    offsets_df = with_running_total(
        filled_df, ["conv_id"], ["turn", "role", "text"], turn_bytes, "end"
    )
    parts = offsets_df.groupBy(
        "conv_id", F.floor((F.col("end") - turn_bytes) / part_bytes).alias("part")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "role", "text")))
    parts = parts.agg(
        sorted_turns.alias("turns"), (F.max("end") < part_bytes).alias("is_whole")
    )
    return parts.withColumn("formatted", render_udf("turns")).select(
        "conv_id", "part", "is_whole", "formatted.*"
    )


def render_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> pa.StructArray:
    """Render texts and loss spans, copying each turn's header, content and footer into one shared buffer."""
    turns = conversations.flatten()
    n_turns = pc.list_value_length(conversations).to_numpy()
    turn_offsets = lengths_to_offsets(n_turns)
    roles = turns.field("role").dictionary_encode()
    headers = [
        f"{template.start}{quote(role, safe='')}\n"
        for role in roles.dictionary.to_pylist()
    ]
    segments = [
        pa.array(headers, pa.string()).take(roles.indices),
        pc.replace_substring_regex(turns.field("text"), r"<(\\*\|)", r"<\\\1"),
        pa.repeat(f"{template.end}\n", len(turns)),
    ]
    byte_offsets = lengths_to_offsets(
        np.column_stack([pc.binary_length(values) for values in segments]).ravel()
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    for index, values in enumerate(segments):
        _scatter(np.frombuffer(buffer, np.uint8), byte_offsets[index:-1:3], values)
    text_offsets = pa.py_buffer(byte_offsets[3 * turn_offsets])
    texts = pa.LargeStringArray.from_buffers(
        len(conversations), text_offsets, buffer
    ).cast(pa.string())

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(values) for values in segments]).ravel()
    )
    conv_starts = np.repeat(char_offsets[3 * turn_offsets[:-1]], n_turns)
    starts = char_offsets[1::3] - conv_starts
    ends = char_offsets[2::3] - conv_starts + template.train_on_end * len(template.end)
    is_trained = pc.equal(turns.field("role"), template.trained_role).to_numpy(
        zero_copy_only=False
    )
    spans = pa.StructArray.from_arrays(
        [starts[is_trained], ends[is_trained]], ["start", "end"]
    )
    loss_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(is_trained)[turn_offsets], spans
    )
    return pa.StructArray.from_arrays([texts, loss_spans], ["text", "loss_spans"])


def _scatter(target: np.ndarray, starts: np.ndarray, values: pa.Array) -> None:
    """Copy each string to its start offset. The last in a slice may be huge, so it is copied without an index array."""
    data, offsets = strings_to_buffers(values)
    lengths = np.diff(offsets)
    for row_slice in slice_by_weight(lengths, SCATTER_BYTES):
        first, last = row_slice.start, row_slice.stop - 1
        target[ranges(starts[first:last], lengths[first:last])] = data[
            offsets[first] : offsets[last]
        ]
        target[starts[last] : starts[last] + lengths[last]] = data[
            offsets[last] : offsets[last + 1]
        ]
