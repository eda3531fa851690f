"""Format conversations with typed content parts as training text, entirely in the JVM.

A turn is rendered as ``<|role|>``, a newline, its parts on separate lines, then ``</s>`` and a
newline. A visitor flattens the parts: text is rendered inline, while an image, audio clip or
document becomes a placeholder such as ``<|image|>``, with a record of its URI and the number of
tokens it will expand to.

Text is escaped to prevent control token injection: a backslash is inserted after the ``<`` of every
``<|``, ``<s>`` and ``</s>``, even if backslashes are already present there, so escaping is fully
reversible. Roles are URL-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

PART_TYPE = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)

_END_OF_TURN = "</s>\n"
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:\||/?s>))"


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a content part using the ``visit_`` method for its type; override to customize.

    An image costs one token per square patch of side ``patch_pixels``, audio ``tokens_per_second``
    and a document ``tokens_per_page``. A part with a missing or non-positive size falls back to
    ``default_tokens``. So does a part of unknown type with a ``uri``; without one it is text.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Return a struct of the part's ``rendered`` text and any attachment metadata."""
        part_type = lower(part["type"])
        return (
            when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .when((part_type == "text") | part["uri"].isNull(), self.visit_text(part))
            .otherwise(self._attachment("file", part, lit(None)))
        )

    def visit_text(self, part: Column) -> Column:
        return _build_flat_part(
            escape(coalesce(part["text"], lit(""))), *[lit(None)] * 3
        )

    def visit_image(self, part: Column) -> Column:
        n_patches_x, n_patches_y = (
            ceil(greatest(part[dimension], lit(0)) / self.patch_pixels)
            for dimension in ("width", "height")
        )
        return self._attachment("image", part, n_patches_x * n_patches_y)

    def visit_audio(self, part: Column) -> Column:
        n_tokens = ceil(part["seconds"] * self.tokens_per_second)
        return self._attachment("audio", part, n_tokens)

    def visit_document(self, part: Column) -> Column:
        return self._attachment(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def _attachment(self, kind: str, part: Column, n_tokens: Column) -> Column:
        is_valid = n_tokens.between(1, 2**31 - 1)
        n_tokens = when(is_valid, n_tokens).otherwise(self.default_tokens)
        return _build_flat_part(lit(f"<|{kind}|>"), lit(kind), part["uri"], n_tokens)


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_TYPE))


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_CONTROL_TOKEN_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_CONTROL_TOKEN_LOOKAHEAD}", "<")


def format_conversations(
    turns: DataFrame,
    *,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 512,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_TYPE``).

    Returns ``conv_id``, ``segment``, the formatted ``text``, the ``loss_spans`` (``start``,
    ``end``) covering content from ``trained_roles``, the ``attachments`` (``turn``, ``kind``,
    ``uri``, ``n_tokens``) in placeholder order, and their total ``attachment_tokens``.
    Offsets are in code points, with the end exclusive.

    Each segment covers ``segment_turns`` turn numbers, which bounds row size for conversations of
    any length. Concatenate the segments in order for the full text. Nearly all conversations have
    only segment 0.

    Turns are ordered by number, then role and content. Null turn numbers sort last, and duplicate
    rows are kept. Null parts, texts and roles are treated as empty. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input returns no rows. Each segment
    is built in a single row, so task memory is a few times the size of the longest segment.
    """
    role = coalesce("role", lit(""))
    flattened = turns.select(
        "conv_id",
        coalesce(floor(col("turn") / segment_turns), lit(2**63 - 1)).alias("segment"),
        "turn",
        role.alias("role"),
        coalesce(transform("parts", visitor.visit), array()).alias("parts"),
    )
    header = concat(lit("<|"), url_encode("role"), lit("|>\n"))
    body = array_join("parts.rendered", "\n")
    text = concat(header, body, lit(_END_OF_TURN))

    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "parts"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = col("through") - len(_END_OF_TURN)
    span = struct((end - length(body)).alias("start"), end.alias("end"))
    attachments = expr(
        "transform(filter(parts, part -> part.kind IS NOT NULL),"
        " part -> struct(turn, part.kind AS kind, part.uri AS uri, part.n_tokens AS n_tokens))"
    )
    turn = struct(
        "through",
        text.alias("text"),
        when(col("role").isin(*trained_roles), span).alias("loss_span"),
        attachments.alias("attachments"),
    )
    return (
        flattened.withColumn("through", F.sum(length(text)).over(cumulative_window))
        .groupBy("conv_id", "segment")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .selectExpr(
            "conv_id",
            "segment",
            "array_join(turns.text, '') AS text",
            "array_compact(turns.loss_span) AS loss_spans",
            "flatten(turns.attachments) AS attachments",
        )
        .selectExpr(
            "*",
            "reduce(attachments.n_tokens, 0L, (a, b) -> a + b) AS attachment_tokens",
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header_and_body = split(substr(turn, lit(len("<|") + 1)), r"\|>\n", 2)
        role = url_decode(header_and_body[0])
        body = unescape(header_and_body[1])
        return struct(role.alias("role"), body.alias("text"))

    return transform(array_remove(split(text, _END_OF_TURN), ""), parse_turn)


def extract_span_text(spans: Column, text: Column) -> Column:
    """Extract and unescape the substring of the formatted text covered by each span."""

    def extract_span(span: Column) -> Column:
        return unescape(substr(text, span["start"] + 1, span["end"] - span["start"]))

    return transform(spans, extract_span)


def _build_flat_part(
    rendered: Column, kind: Column, uri: Column, n_tokens: Column
) -> Column:
    flat_type = "struct<rendered: string, kind: string, uri: string, n_tokens: bigint>"
    return struct(rendered, kind, uri, n_tokens).cast(flat_type)
