r"""Format conversations whose turns consist of typed parts: text, images, audio and documents.

A turn becomes ``<turn><role>user</role>What is this? <image 1></turn>`` and a newline. Attachments
are numbered sequentially per conversation. In roles and text, anything that starts like one of these
tags gets a backslash after its ``<``, as does anything that already looks escaped. So ``</turn>``
becomes ``<\/turn>`` and ``<\/turn>`` becomes ``<\\/turn>``. This prevents tag injection, is
reversible, and leaves all other text unchanged.
"""

import hashlib
import math
import re
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType

from hirelake.functions.text import as_column
from hirelake.llm.tokens import Encoder, Tokenizer
from hirelake.operators import ordered
from hirelake.schemas import INT, LONG, TEXT, schema

PART_SCHEMA = schema(
    kind=TEXT,
    text=TEXT,
    uri=TEXT,
    width=INT,
    height=INT,
    seconds=DoubleType(),
    pages=INT,
)
ATTACHMENT_KINDS = ("image", "audio", "document")
FORMATTED_SCHEMA = schema(
    conv_id=LONG,
    segment=LONG,
    text=TEXT,
    loss_spans=ArrayType(schema(start=LONG, end=LONG)),
    attachments=ArrayType(
        schema(
            number=LONG,
            kind=TEXT,
            uri=TEXT,
            turn=LONG,
            start=LONG,
            end=LONG,
            tokens=LONG,
        )
    ),
    text_tokens=LONG,
    expanded_tokens=LONG,
)
DIGEST_SCHEMA = schema(
    conv_id=LONG,
    n_turns=LONG,
    turns_sha256=TEXT,
    loss_chars=LONG,
    loss_sha256=TEXT,
    formatted_chars=LONG,
    n_attachments=LONG,
    expanded_tokens=LONG,
)

_TAG_PATTERN = rf"\\*+/?(?:turn|role|{'|'.join(ATTACHMENT_KINDS)})"
_TO_ESCAPE = re.compile(f"<(?={_TAG_PATTERN})")
_ESCAPED = re.compile(rf"<\\(?={_TAG_PATTERN})")
_TURN_PATTERN = re.compile("<turn><role>(.*?)</role>(.*?)</turn>\n", re.DOTALL)
_ROWS_PER_BATCH = 500


def escape(text: str) -> str:
    """Escape anything in ``text`` that could be parsed as a tag."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into an unescaped ``(role, content)`` pair per turn. Placeholders stay in the content."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted)
    ]


@dataclass(frozen=True)
class AttachmentTokenCosts:
    """The number of tokens a model expands an attachment into. An attachment of unknown size counts as one unit."""

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024


class PartVisitor(ABC):
    """Visitor that dispatches on a part's kind. Unknown and null kinds are treated as text."""

    def visit(self, part: dict) -> None:
        """Dispatch ``part`` to the handler for its kind."""
        handlers = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        handlers.get(part["kind"], self.visit_text)(part)

    @abstractmethod
    def visit_text(self, part: dict) -> None: ...

    @abstractmethod
    def visit_image(self, part: dict) -> None: ...

    @abstractmethod
    def visit_audio(self, part: dict) -> None: ...

    @abstractmethod
    def visit_document(self, part: dict) -> None: ...


class _TurnFormatter(PartVisitor):
    """Renders turns as text and records their loss spans and attachments."""

    def __init__(
        self, token_costs: AttachmentTokenCosts, attachment_offset: int
    ) -> None:
        self.loss_spans = []
        self.attachments = []
        self.written = []
        self._expansion = token_costs
        self._attachments_before = attachment_offset
        self._length = 0
        self._turn = {}
        self._waiting = []

    def add_turn(self, turn: dict) -> None:
        self._turn = turn
        self._write(f"<turn><role>{escape(turn['role'] or '')}</role>")
        for part in filter(None, turn["parts"] or []):
            self.visit(part)
        self._write_waiting_text()
        self._write("</turn>\n")

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, since a tag could be split across parts.
        self._waiting.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        num_tiles = math.prod(
            math.ceil(_size_or_default(part[dim]) / self._expansion.tile_pixels)
            for dim in ("width", "height")
        )
        self._attach(part, num_tiles * self._expansion.tokens_per_tile)

    def visit_audio(self, part: dict) -> None:
        self._attach(
            part,
            math.ceil(
                _size_or_default(part["seconds"]) * self._expansion.tokens_per_second
            ),
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            part, _size_or_default(part["pages"]) * self._expansion.tokens_per_page
        )

    def _attach(self, part: dict, num_tokens: int) -> None:
        self._write_waiting_text()
        number = self._attachments_before + len(self.attachments) + 1
        metadata = {
            "number": number,
            "kind": part["kind"],
            "uri": part["uri"],
            "turn": self._turn["turn"],
        }
        self.attachments.append(
            metadata
            | self._write(f"<{part['kind']} {number}>")
            | {"tokens": num_tokens}
        )

    def _write_waiting_text(self) -> None:
        text, self._waiting = escape("".join(self._waiting)), []
        span = self._write(text)
        if text and self._turn["role"] == "assistant":
            self.loss_spans.append(span)

    def _write(self, text: str) -> dict:
        self.written.append(text)
        self._length += len(text)
        return {"start": self._length - len(text), "end": self._length}


def text_parts(text: Column | str) -> Column:
    """Wrap plain text in a ``parts`` array with a single text part."""
    field_values = {"kind": F.lit("text"), "text": as_column(text)}
    return F.array(
        F.struct(
            *[
                field_values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                for f in PART_SCHEMA
            ]
        )
    )


def format_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    token_costs: AttachmentTokenCosts = AttachmentTokenCosts(),
    segment_turns: int = 64,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, and ``parts``, an array of :data:`PART_SCHEMA`).

    Each output row is a ``segment`` of up to ``segment_turns`` turns, so no conversation has to fit in one
    task; concatenating its segments in order gives the full text. ``loss_spans`` cover the assistant's text,
    and ``attachments`` describe each placeholder; both use code point offsets from the start of the segment.
    ``text_tokens`` counts everything except placeholders, and ``expanded_tokens`` adds the attachment tokens.

    Null roles and text are treated as empty, and null parts are skipped. Null IDs form one conversation. Null
    turn numbers sort last, rows with the same turn number are ordered by role and parts, and duplicate rows
    are kept. Other columns are ignored.
    """
    attachment_count = F.size(
        F.filter("parts", lambda part: part["kind"].isin(*ATTACHMENT_KINDS))
    )
    df = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts"
    ).withColumns(
        {
            "unnumbered": F.isnull("turn"),
            "row_no": F.monotonically_increasing_id(),
            "attached": F.greatest(attachment_count, F.lit(0)),
        }
    )
    window_cols = {
        "place": ordered.row_no(),
        "attached_so_far": ordered.running_sum("attached"),
    }
    df = ordered.with_window_columns(
        df, ["conv_id"], ["unnumbered", "turn", "role", "parts", "row_no"], window_cols
    )
    segments = df.groupBy(
        "conv_id", F.expr(f"(place - 1) div {segment_turns}").alias("segment")
    ).agg(
        F.min(F.col("attached_so_far") - F.col("attached")).alias("attached_before"),
        F.sort_array(F.collect_list(F.struct("place", "turn", "role", "parts"))).alias(
            "turns"
        ),
    )
    arrow_schema = to_arrow_schema(FORMATTED_SCHEMA)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for formatted_rows in _batch_rows(
            _format_segment(segment, token_costs) for segment in _iter_rows(batches)
        ):
            fragments = [_split_on_placeholders(segment) for segment in formatted_rows]
            token_counts = encoder.count(
                pa.array(
                    [text for texts in fragments for text in texts], pa.large_string()
                )
            )
            totals = np.add.reduceat(
                token_counts.to_numpy(), np.cumsum([0, *map(len, fragments[:-1])])
            )
            for segment, total in zip(formatted_rows, totals.tolist()):
                segment["text_tokens"] = total
                segment["expanded_tokens"] = total + sum(
                    attachment["tokens"] for attachment in segment["attachments"]
                )
            yield pa.RecordBatch.from_pylist(formatted_rows, arrow_schema)

    return segments.mapInArrow(render, FORMATTED_SCHEMA)


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted segments into one digest row per conversation, for validation against the original turns.

    ``turns_sha256`` covers each turn's role and content, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. SHA-256 is order-dependent,
    so each conversation's segments are streamed through a single task in small batches.
    """
    arrow_schema = to_arrow_schema(DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_rows(batches), lambda segment: segment["conv_id"])
        for digests in _batch_rows(
            {"conv_id": conv_id} | _digest_segments(segments)
            for conv_id, segments in conversations
        ):
            yield pa.RecordBatch.from_pylist(digests, arrow_schema)

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(digest_partition, DIGEST_SCHEMA)
    )


def _size_or_default(value: float | None) -> float:
    return value if value is not None and 0 < value < 1 << 31 else 1


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _batch_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    return iter(lambda: list(islice(rows, _ROWS_PER_BATCH)), [])


def _format_segment(segment: dict, token_costs: AttachmentTokenCosts) -> dict:
    formatter = _TurnFormatter(token_costs, segment["attached_before"])
    for turn in segment.pop("turns"):
        formatter.add_turn(turn)
    output_fields = {
        "text": "".join(formatter.written),
        "loss_spans": formatter.loss_spans,
        "attachments": formatter.attachments,
    }
    return segment | output_fields


def _split_on_placeholders(segment: dict) -> list[str]:
    offsets = [
        0,
        *(
            attachment[field]
            for attachment in segment["attachments"]
            for field in ("start", "end")
        ),
        None,
    ]
    return [
        segment["text"][start:end] for start, end in zip(offsets[::2], offsets[1::2])
    ]


def _digest_segments(segments: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter()
    for segment in segments:
        text = segment["text"]
        turns = parse_turns(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]])
            for span in segment["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        totals.update(
            n_turns=len(turns), loss_chars=len(loss_text), formatted_chars=len(text)
        )
        totals.update(
            n_attachments=len(segment["attachments"]),
            expanded_tokens=segment["expanded_tokens"],
        )
    return {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
