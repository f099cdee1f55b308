"""Chat formatting: render turns of typed content parts as one templated text with a loss mask.

Only built-in column functions are used. A turn is rendered as ``<s>role<|sep|>content</s>``, with
each image, audio clip or document replaced by an inline placeholder.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from cropledger.functions import ColumnOrName, as_column, evaluate_once
from cropledger.operators.joins import broadcast_if_small
from cropledger.session import materialize

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURNS_PER_SEGMENT = 128

_PIECE_FIELDS = "kind: string, text: string, uri: string, tokens: bigint"


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens of a chat format. ``reserved`` tokens are escaped in content but never emitted."""

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need an opening character that occurs inside none, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens, none of which may appear unescaped in formatted content."""
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            self.image,
            self.audio,
            self.document,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each control token, and double literal backslashes."""
        patterns = (
            f"{_quote_regex(control[0])}(?={_quote_regex(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse_turns(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text into the ``role`` and ``text`` of each turn. Placeholders stay in the text."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(
                substring_index(turn, self.role_end, 1), self.turn_start, -1
            )
            text = substring_index(turn, self.role_end, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, _quote_regex(self.turn_end)), ""), parse_turn
        )

    def loss_text(self, formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
        """Return all text covered by the loss mask, concatenated and unescaped."""
        texts = transform(
            loss_spans,
            lambda span: as_column(formatted).substr(
                span.start + 1, span.end - span.start
            ),
        )
        return self.unescape(array_join(texts, ""))


@dataclass(frozen=True)
class TokenCosts:
    """Tokens a placeholder expands to per image patch, second of audio or page. Partial units round up.

    An attachment whose size is null or not positive counts as one unit.
    """

    patch_pixels: int = 28
    per_patch: int = 1
    per_second: int = 25
    per_page: int = 256


class PartVisitor(ABC):
    """Builds a column expression from a content part by dispatching on its ``type``."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's ``type``. Null parts and unknown types are treated as text."""
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a part with ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit a part with ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit a part with ``uri`` and ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a part with ``uri`` and ``pages``."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Converts a content part to an output piece: its text or placeholder, URI and token count."""

    template: ChatTemplate
    costs: TokenCosts

    def text(self, part: Column) -> Column:
        return _make_piece("text", coalesce(part["text"], lit("")))

    def image(self, part: Column) -> Column:
        patches_x, patches_y = (
            _ceil_units(part[dim] / self.costs.patch_pixels)
            for dim in ("width", "height")
        )
        return _make_piece(
            "image",
            lit(self.template.image),
            part["uri"],
            patches_x * patches_y * self.costs.per_patch,
        )

    def audio(self, part: Column) -> Column:
        tokens = _ceil_units(part["seconds"]) * self.costs.per_second
        return _make_piece("audio", lit(self.template.audio), part["uri"], tokens)

    def document(self, part: Column) -> Column:
        tokens = _ceil_units(part["pages"]) * self.costs.per_page
        return _make_piece("document", lit(self.template.document), part["uri"], tokens)


def text_parts(text: ColumnOrName) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_TYPE))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, and ``parts``, an array of ``PART_TYPE``).

    Returns one row per ``conv_id`` and ``segment``, a range of ``turns_per_segment`` turn numbers, so
    that no task collects an unbounded conversation. If duplicate turn numbers push a segment over that
    limit, it is split into rows of at most that many turns, with ascending ``portion``. Concatenating
    the rows in order gives the full conversation. Each row has ``n_turns``, the ``formatted`` text, the
    ``loss_spans`` of the trained role's text, the ordered ``attachments`` (``kind``, ``uri``, ``start``,
    ``tokens``) and their total ``attachment_tokens``. Offsets are zero-based and count code points.

    Turns are not deduplicated; ties are broken by role and content. Rows with a null turn number form
    a final, null segment. A null role, text or list of parts is treated as empty, and a null ``conv_id``
    is grouped like any other. Extra columns are ignored, and empty input gives empty output.
    """
    flattener = PartFlattener(template, costs)
    segment = expr(
        f"(turn - pmod(turn, {turns_per_segment})) div {turns_per_segment} AS segment"
    )
    turn_struct = struct(
        "turn", coalesce("role", lit("")).alias("role"), "parts"
    ).alias("one_turn")
    pieces = flatten(
        transform("turns", lambda turn: _build_turn_pieces(turn, flattener))
    )
    portions = _split_large_segments(
        turns.select("conv_id", segment, turn_struct), turns_per_segment
    )
    sorted_turns = sort_array(collect_list("one_turn")).alias("turns")
    segments = portions.groupBy("conv_id", "segment", "portion").agg(sorted_turns)

    def select_pieces(kinds: list[str], *fields: str) -> Column:
        matching = F.filter(
            "pieces", lambda piece: piece.kind.isin(kinds) & (piece.end > piece.start)
        )
        return transform(
            matching,
            lambda piece: struct(*(piece[field].alias(field) for field in fields)),
        )

    return segments.withColumn("pieces", evaluate_once(_with_positions(pieces))).select(
        "conv_id",
        "segment",
        "portion",
        size("turns").alias("n_turns"),
        array_join("pieces.text", "").alias("formatted"),
        select_pieces(["trained"], "start", "end").alias("loss_spans"),
        select_pieces(
            ["image", "audio", "document"], "kind", "uri", "start", "tokens"
        ).alias("attachments"),
        expr(
            "aggregate(pieces.tokens, 0L, (total, tokens) -> total + tokens) AS attachment_tokens"
        ),
    )


def _split_large_segments(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``portion``: 0 by default, while oversized segments are sorted and split into at most ``max_turns`` each."""
    key = struct("conv_id", "segment")
    segment_sizes = turns.groupBy("conv_id", "segment").count()
    oversized_keys = materialize(
        segment_sizes.filter(f"count > {max_turns}").select(key.alias("key"))
    )
    if oversized_keys.isEmpty():
        return turns.selectExpr("*", "0L AS portion")
    oversized_df, regular_df = (
        turns.join(broadcast_if_small(oversized_keys), key == col("key"), how)
        for how in ("semi", "anti")
    )
    # Materialize the nondeterministic IDs at once. The first is a tiebreaker, so the sort can partition identical turns.
    indexed_df = materialize(
        oversized_df.withColumn("place", monotonically_increasing_id())
    )
    sorted_df = indexed_df.orderBy("conv_id", "segment", "one_turn", "place").drop(
        "place"
    )
    split_df = materialize(
        sorted_df.selectExpr(
            "*", f"monotonically_increasing_id() div {max_turns} AS portion"
        )
    )
    return regular_df.selectExpr("*", "0L AS portion").unionByName(split_df)


def _build_turn_pieces(turn: Column, flattener: PartFlattener) -> Column:
    template = flattener.template

    def escape_piece(piece: Column) -> Column:
        kind = when(turn.role == template.trained_role, "trained").otherwise("text")
        return when(
            piece.kind == "text", _make_piece(kind, template.escape(piece.text))
        ).otherwise(piece)

    content = _merge_adjacent_texts(
        transform(coalesce(turn.parts, array()), flattener.visit)
    )
    header = concat(
        lit(template.turn_start), template.escape(turn.role), lit(template.role_end)
    )
    prefix, suffix = (
        array(_make_piece("mark", text)) for text in (header, lit(template.turn_end))
    )
    return concat(prefix, transform(content, escape_piece), suffix)


def _merge_adjacent_texts(pieces: Column) -> Column:
    """Merge adjacent text pieces, so that a control token split across parts can't bypass escaping."""

    def merge_piece(acc: Column, piece: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = array_append(
            F.slice(acc, 1, size(acc) - 1),
            _make_piece("text", concat(last.text, piece.text)),
        )
        return when((last.kind == "text") & (piece.kind == "text"), merged).otherwise(
            array_append(acc, piece)
        )

    return aggregate(
        pieces, array().cast(f"array<struct<{_PIECE_FIELDS}>>"), merge_piece
    )


def _with_positions(pieces: Column) -> Column:
    def append_with_offsets(acc: Column, piece: Column) -> Column:
        start = coalesce(try_element_at(acc, lit(-1)).end, lit(0))
        return array_append(
            acc,
            piece.withField("start", start).withField(
                "end", start + length(piece.text)
            ),
        )

    return aggregate(
        pieces,
        array().cast(f"array<struct<{_PIECE_FIELDS}, start: int, end: int>>"),
        append_with_offsets,
    )


def _make_piece(
    kind: Column | str,
    text: Column,
    uri: Column | None = None,
    tokens: Column | int = 0,
) -> Column:
    return struct(lit(kind), text, lit(uri), lit(tokens)).cast(
        f"struct<{_PIECE_FIELDS}>"
    )


def _ceil_units(amount: Column) -> Column:
    return greatest(ceil(amount).try_cast("int"), lit(1)).cast("bigint")


def _quote_regex(literal: str) -> str:
    return rf"\Q{literal}\E"
