"""Render conversations as training text that is verified to parse back to the same turns.

Each turn is rendered, parsed and compared with its source. On a mismatch, the escape level is
raised until the turn round-trips. Only built-in Spark expressions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    floor,
    format_string,
    get,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from doorstep.functions.columns import evaluate_once, expand_struct
from doorstep.llm.tables import materialize
from doorstep.operators.joins import (
    attach,
    join_summary,
    broadcast_if_small,
    union_by_name,
)
from doorstep.operators.ordering import with_exclusive_cumsum
from doorstep.session import get_parallelism

VERBATIM, CONTROLS_ESCAPED, ESCAPES_ESCAPED = ESCAPE_LEVELS = range(3)

_PART_KEY = ["conv_id", "part", "oversized"]
_SORT_PREFIX_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(turn_start role role_end text turn_end)*``.

    The three delimiters and the ``reserved`` strings are control strings, which must not appear
    unescaped in a role or text. A control string is escaped by inserting a backslash after its
    first character, as in ``<\\/s>``. The parser removes one backslash at these positions and
    preserves all other backslashes.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def render(self, role: Column, text: Column, level: int) -> Column:
        """Render one turn, escaping its role and text at the given level."""
        return self.close(self.head(role, level), self.escape(text, level))

    def head(self, role: Column, level: int) -> Column:
        """Render the header that precedes a turn's text."""
        return concat(
            lit(self.turn_start), self.escape(role, level), lit(self.role_end)
        )

    def close(self, head: Column | str, body: Column | str) -> Column:
        """Concatenate a turn's header, escaped text and end delimiter."""
        return concat(head, body, lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs.

        A malformed turn becomes a null element. Unterminated text makes the whole result null.
        """

        def parse_segments(segments: Column) -> Column:
            turns = transform(
                F.slice(segments, 1, size(segments) - 1), self._parse_turn
            )
            return when(element_at(segments, -1) == "", turns)

        return _bind_once(split(formatted, _quote_regex(self.turn_end)), parse_segments)

    def unescape(self, content: Column) -> Column:
        unescaped = regexp_replace(content, self._opening(r"\\+") + r"\\", "$1")
        return when(content.contains("\\"), unescaped).otherwise(content)

    def escape(self, content: Column, level: int) -> Column:
        if level == VERBATIM:
            return content
        backslashes = r"\\*" if level == ESCAPES_ESCAPED else ""
        return regexp_replace(content, self._opening(backslashes), r"$1\\")

    def _parse_turn(self, segment: Column) -> Column:
        def parse_fields(fields: Column) -> Column:
            prefixed_role = get(fields, 0)
            text = get(fields, 1)
            role = substr(prefixed_role, lit(len(self.turn_start) + 1))
            well_formed = (size(fields) == 2) & prefixed_role.startswith(
                self.turn_start
            )
            for control in (self.turn_start, *self.reserved):
                well_formed &= ~role.contains(control) & ~text.contains(control)
            parsed = struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )
            return when(well_formed, parsed)

        return _bind_once(split(segment, _quote_regex(self.role_end)), parse_fields)

    def _opening(self, gap_pattern: str) -> str:
        """Build a regex that captures the first character of any control string.

        A lookahead requires ``gap_pattern`` and then the rest of the control string to follow.
        """
        alternatives = (
            f"{_quote_regex(control[0])}(?={gap_pattern}{_quote_regex(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(alternatives)})"


def render_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each turn, without a shuffle.

    Returns ``conv_id``, ``turn``, ``role``, the ``rendered`` text and its ``escape_level``. A null
    role or text is treated as empty. Any number of rendered turns can be concatenated.
    """
    content_cols = {name: coalesce(name, lit("")) for name in ("role", "text")}
    passthrough_cols = "conv_id", "turn", "role"
    escaped_df = turns.withColumns(content_cols).select(
        *passthrough_cols, _render_with_minimal_escaping(template)
    )
    return escaped_df.select(
        *passthrough_cols,
        template.close("head", "body").alias("rendered"),
        "escape_level",
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted conversations.

    Returns ``conv_id``, ``part``, ``oversized``, ``formatted``, the highest ``escape_level`` of any
    turn, and ``loss_mask``: the ``start`` and ``length`` in UTF-8 bytes of each text from
    ``trained_role``. A conversation is one row with part 0, unless it exceeds ``part_bytes`` before
    escaping. Oversized conversations are split at turn boundaries into parts of about that size,
    which are formatted in parallel. Each part parses independently, and concatenating the parts in
    ascending order gives the full text.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept. Tied
    and duplicate turns are split across parts like any others, but a single text is never split,
    however long. Other columns are ignored, and empty input gives empty output.
    """
    content_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn_bytes = octet_length(template.render(col("role"), col("text"), VERBATIM))
    assigned_df = _assign_parts(
        turns.select("conv_id", "turn", *content_cols), turn_bytes, part_bytes
    )

    rendered = template.close("head", "body")
    body_bytes = octet_length("body")
    window = Window.partitionBy(*_PART_KEY).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    end = F.sum(octet_length(rendered)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("end") - len(template.turn_end.encode()) - body_bytes
    span = struct(start.alias("start"), body_bytes.alias("length"))
    texts = sort_array(collect_list(struct("end", rendered.alias("rendered"))))[
        "rendered"
    ]
    spans = sort_array(collect_list(when(col("role") == trained_role, span)))
    return (
        assigned_df.select("*", _render_with_minimal_escaping(template))
        .withColumn("end", end)
        .groupBy(*_PART_KEY)
        .agg(
            array_join(texts, "").alias("formatted"),
            F.max("escape_level").alias("escape_level"),
            spans.alias("loss_mask"),
        )
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the parsed ``turns`` and the unescaped ``loss_text`` to formatted conversations."""

    def extract_span_text(span: Column) -> Column:
        span_bytes = substring(
            "loss_text", span["start"].cast("int") + 1, span["length"]
        )
        return _bind_once(span_bytes.cast("string"), template.unescape)

    as_bytes = evaluate_once(col("formatted").cast("binary").alias("loss_text"))
    encoded_df = formatted.drop("loss_text").select("*", as_bytes)
    return encoded_df.withColumns(
        {
            "turns": template.parse(col("formatted")),
            "loss_text": array_join(transform("loss_mask", extract_span_text), ""),
        }
    )


def _render_with_minimal_escaping(template: ChatTemplate) -> Column:
    """Render a turn's ``head`` and ``body`` at the lowest ``escape_level`` that round-trips."""
    expected = array(struct("role", "text"))
    attempts = []
    for level in ESCAPE_LEVELS:
        head = template.head(col("role"), level)
        body = template.escape(col("text"), level)
        fields = (
            head.alias("head"),
            body.alias("body"),
            lit(level).alias("escape_level"),
        )
        round_trips = template.parse(template.close(head, body)) == expected
        attempts.append(when(round_trips, struct(*fields)))
    error_message = format_string(
        "The template cannot express conversation %s.", "conv_id"
    )
    # coalesce short-circuits, so a level is evaluated only for turns that failed all lower levels.
    return expand_struct(coalesce(*attempts, raise_error(error_message)))


def _assign_parts(turns: DataFrame, turn_bytes: Column, part_bytes: int) -> DataFrame:
    """Add ``part`` and ``oversized``. Offsets are computed only for oversized conversations."""
    totals_df = turns.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"))
    oversized_ids = materialize(
        totals_df.filter(col("size") > part_bytes).select("conv_id")
    )
    unsplit_df = turns.withColumns(
        {"part": lit(0).cast("bigint"), "oversized": lit(False)}
    )
    if oversized_ids.isEmpty():
        return unsplit_df
    oversized_ids = broadcast_if_small(oversized_ids)
    split_df = _split_at_turn_boundaries(
        attach(turns, oversized_ids, ["conv_id"], "left_semi"), turn_bytes, part_bytes
    )
    return union_by_name(
        attach(unsplit_df, oversized_ids, ["conv_id"], "left_anti"),
        split_df.withColumn("oversized", lit(True)),
    )


def _split_at_turn_boundaries(
    turns: DataFrame, turn_bytes: Column, part_bytes: int
) -> DataFrame:
    """Add ``part``, based on the cumulative size of the preceding turns in the conversation.

    Prefix order is consistent with full-text order, so the global sort uses only text prefixes.
    Full texts are sorted only where turns that tie on a prefix together exceed ``part_bytes``.
    """
    sort_keys = ["conv_id", "unnumbered", "turn", "role", "opening"]
    keyed_df = turns.withColumns(
        {
            "unnumbered": isnull("turn"),
            "opening": substring("text", 1, _SORT_PREFIX_CHARS),
        }
    )
    is_oversized_tie = ((col("rows") > 1) & (col("size") > part_bytes)).alias("crowded")
    offsets_df = materialize(
        _places(keyed_df, turn_bytes, sort_keys, ["conv_id"]).select(
            *sort_keys, "offset", is_oversized_tie
        )
    )
    joined_df = attach(keyed_df, broadcast_if_small(offsets_df), sort_keys)
    split_df = joined_df.withColumn("part", floor(col("offset") / part_bytes))
    if not offsets_df.filter("crowded").isEmpty():
        split_df = union_by_name(
            split_df.filter("NOT crowded"),
            _split_tied_turns(joined_df.filter("crowded"), turn_bytes, part_bytes),
        )
    return split_df.select(*turns.columns, "part")


def _split_tied_turns(
    turns: DataFrame, turn_bytes: Column, part_bytes: int
) -> DataFrame:
    """Add ``part`` to turns that share an ``offset``.

    Duplicate turns are collapsed into one row with a count for sorting, then exploded back into
    the number of copies that belong in each part.
    """
    tie_keys = ["conv_id", "turn", "role", "tied_at"]
    part = col("part")
    offsets_df = _places(
        turns.withColumnRenamed("offset", "tied_at"),
        turn_bytes,
        [*tie_keys, "text"],
        tie_keys,
    )
    first_offset = col("tied_at") + col("offset")
    last_offset = first_offset + col("size") - turn_bytes

    def count_copies_before(part_number: Column) -> Column:
        return least(
            greatest(
                ceil((part_number * part_bytes - first_offset) / turn_bytes), lit(0)
            ),
            "rows",
        )

    spanned_parts = sequence(
        floor(first_offset / part_bytes), floor(last_offset / part_bytes)
    )
    copies_in_part = (count_copies_before(part + 1) - count_copies_before(part)).cast(
        "int"
    )
    return (
        offsets_df.withColumn("part", explode(spanned_parts))
        .filter(copies_in_part > 0)
        .repartition(get_parallelism(turns.sparkSession), "conv_id", "part")
        .withColumn("text", explode(array_repeat("text", copies_in_part)))
    )


def _places(
    turns: DataFrame,
    turn_bytes: Column,
    sort_keys: Sequence[str],
    group_keys: Sequence[str],
) -> DataFrame:
    """Compute ``rows`` and ``size`` per distinct sort key, and its ``offset`` within its group."""
    totals_df = turns.groupBy(*sort_keys).agg(
        count("*").alias("rows"), F.sum(turn_bytes).alias("size")
    )
    totals_df = with_exclusive_cumsum(totals_df, sort_keys, col("size"), "before")
    starts_df = totals_df.groupBy(*group_keys).agg(F.min("before").alias("start"))
    return join_summary(totals_df, starts_df, group_keys).withColumn(
        "offset", expr("before - start")
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
