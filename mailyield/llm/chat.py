"""Chat formatting for training data, with a loss mask over assistant messages.

Message text may itself contain turn delimiters. It is escaped so that it cannot terminate its turn
or inject another, and so that the conversation can be parsed back losslessly.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyield.llm import templates
from mailyield.llm.tasks import map_records, text_or_empty
from mailyield.llm.templates import Block, Loop, Name, RenderBuffer, TemplateError

TURNS_PER_PART = 256

_ROLE_MARKED_TEMPLATE = """
    {{- bos -}}
    {%- for message in messages -%}
        {{- '[INST]' + message.role + '[/INST]' -}}
        {%- if message.role == 'assistant' -%}
            {%- generation %}{{ message.content }}{% endgeneration -%}
        {%- else -%}
            {{- message.content -}}
        {%- endif -%}
        {{- eos -}}
    {%- endfor -%}
"""
_PARTS_SCHEMA = """
    conv_id long, first_turn long, n_turns long, text string,
    loss_spans array<struct<start: long, end: long>>
"""
_AUDIT_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string,
    loss_chars long, loss_sha256 string, formatted_chars long
"""


@dataclass(frozen=True)
class ChatFormat:
    """A chat template (see ``templates``) and the control strings that delimit its output.

    Attributes:
        source: Template source. Must have exactly one top-level loop over ``messages`` and no
            other reference to them, so that long conversations can be rendered in parts. Each
            message has ``role`` and ``content``. The template may call ``trim``, ``upper``,
            ``lower`` and ``length``.
        controls: Control strings to escape in message text, each at least two characters long.
        turn_pattern: Regex that captures each turn's role and content in the rendered output.
        constants: Named values available to the template.
    """

    source: str
    controls: Sequence[str]
    turn_pattern: str
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @cached_property
    def _breakpoints(self) -> re.Pattern:
        patterns = (
            f"{re.escape(ctrl[0])}(?={re.escape(ctrl[1:])})" for ctrl in self.controls
        )
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return self._breakpoints.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse rendered output into one (role, text) pair per turn."""
        matches = re.findall(self.turn_pattern, formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in matches]


ROLE_MARKED_FORMAT = ChatFormat(
    _ROLE_MARKED_TEMPLATE,
    controls=("<s>", "</s>", "[INST]", "[/INST]"),
    turn_pattern=r"\[INST\](.*?)\[/INST\](.*?)</s>",
    constants={"bos": "<s>", "eos": "</s>"},
)


class Renderer:
    """A chat format compiled into closures for the prefix, each turn, and the suffix."""

    def __init__(self, chat_format: ChatFormat):
        functions = {
            "trim": str.strip,
            "length": lambda text: len(chat_format.unescape(text)),
            # Re-escape because case conversion could produce a control string.
            "upper": lambda text: chat_format.escape(
                chat_format.unescape(text).upper()
            ),
            "lower": lambda text: chat_format.escape(
                chat_format.unescape(text).lower()
            ),
        }
        nodes = templates.fold_constants(
            templates.parse(chat_format.source, functions), chat_format.constants
        ).statements
        loop_indices = [
            i
            for i, n in enumerate(nodes)
            if type(n) is Loop and n.items == Name("messages")
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a chat template needs one loop over messages at its top level"
            )
        loop_idx = loop_indices[0]
        self._escape = chat_format.escape
        self._target = nodes[loop_idx].target
        self._opening = templates.compile_node(Block(nodes[:loop_idx]), frozenset())
        self._turn = templates.compile_node(
            nodes[loop_idx].body, frozenset({self._target, "loop"})
        )
        self._closing = templates.compile_node(
            Block(nodes[loop_idx + 1 :]), frozenset()
        )

    def render(
        self, turns: Sequence[tuple[str, str]], start: int, total_turns: int
    ) -> RenderBuffer:
        """Render (role, text) turns from index ``start`` of a conversation of ``total_turns``."""
        buffer = RenderBuffer()
        if start == 0:
            self._opening({}, buffer)
        for index, (role, text) in enumerate(turns, start):
            message = {"role": self._escape(role), "content": self._escape(text)}
            self._turn(
                {
                    self._target: message,
                    "loop": templates.loop_state(index, total_turns),
                },
                buffer,
            )
        if start + len(turns) == total_turns:
            self._closing({}, buffer)
        return buffer


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = ROLE_MARKED_FORMAT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation from its (conv_id, turn, role, text) rows, ordered by ``turn``.

    Each range of ``turns_per_part`` turn numbers is rendered independently, so very long
    conversations are distributed across tasks. Concatenate the parts in ``first_turn`` order to get
    the full text. Null roles and texts are treated as empty, null turns sort last, and rows with a
    null conv_id form one conversation. Rows with the same turn, including duplicates, are all kept
    and ordered by role and text. Text is never truncated, other columns are ignored, and empty
    input produces empty output.

    Returns conv_id, first_turn (zero-based), n_turns, text and loss_spans (code point offsets).
    """
    # Compile on the driver so that an invalid template fails here rather than in a task.
    Renderer(chat_format)

    def render_partition(records: Iterator[dict]) -> Iterator[tuple]:
        renderer = Renderer(chat_format)
        for (conv_id, _), group in groupby(records, itemgetter("conv_id", "range")):
            start, total_turns = itemgetter("first_turn", "total")(next(group))
            while batch := [
                *map(itemgetter("role", "text"), islice(group, turns_per_part))
            ]:
                buffer = renderer.render(batch, start, total_turns)
                yield conv_id, start, len(batch), "".join(buffer.pieces), buffer.spans
                start += len(batch)

    messages_df = turns_df.select(
        "conv_id", "turn", text_or_empty("role"), text_or_empty()
    )
    messages_df = messages_df.withColumn(
        "range", F.floor(F.col("turn") / turns_per_part)
    )
    conv_window = Window.partitionBy("conv_id")
    running_count = F.sum("count").over(conv_window.orderBy(F.asc_nulls_last("range")))
    # A header row sorts first in each range and carries its start index and the total turn count.
    headers_df = (
        messages_df.groupBy("conv_id", "range")
        .count()
        .withColumns(
            {
                "first_turn": running_count - F.col("count"),
                "total": F.sum("count").over(conv_window),
            }
        )
    )
    sort_cols = map(
        F.asc_nulls_last, ["conv_id", "range", "total", "turn", "role", "text"]
    )
    sorted_df = (
        messages_df.unionByName(headers_df.drop("count"), allowMissingColumns=True)
        .repartition("conv_id", "range")
        .sortWithinPartitions(*sort_cols)
    )
    return map_records(sorted_df, render_partition, _PARTS_SCHEMA)


def audit_conversations(
    parts_df: DataFrame, chat_format: ChatFormat = ROLE_MARKED_FORMAT
) -> DataFrame:
    """Parse formatted conversations and compute digests to validate them against their source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text in the loss spans. Hashing is order-dependent, so a
    single task streams through a conversation's parts, holding one in memory at a time.
    """

    def audit_partition(records: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, parts in groupby(records, itemgetter("conv_id")):
            yield conv_id, *_compute_audit_digests(parts, chat_format)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_records(
        sorted_df.select("conv_id", "text", "loss_spans"),
        audit_partition,
        _AUDIT_SCHEMA,
    )


def _compute_audit_digests(parts: Iterable[dict], chat_format: ChatFormat) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = chat_format.turns(part["text"])
        span_texts = (
            part["text"][span["start"] : span["end"]] for span in part["loss_spans"]
        )
        loss_text = "".join(map(chat_format.unescape, span_texts))
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
