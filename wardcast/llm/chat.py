"""Format conversations as training windows within a token budget, using only DataFrame functions.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. To prevent marker
injection, an extra backslash is inserted between any ``<`` and ``|`` separated by zero or more backslashes. Roles
are URL-encoded. Parsing reverses both transformations losslessly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    instr,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from wardcast.llm.columns import text_or_empty
from wardcast.operators.joins import join_skew_aware, union_all
from wardcast.runtime import checkpoint_as_parquet

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Tokens per turn in addition to its text: two markers, two newlines and the role.
TURN_OVERHEAD_TOKENS = 5
# Longer conversations are summed in sections of this many turn numbers, so no single task has to sort one in full.
SECTION_TURNS = 1024
# Duplicate turn numbers can skew a section. Sections over this row limit are split by turn, role and text prefix.
CROWDED_ROWS, OPENING_CHARS = 100_000, 4
_MAX_TURN = 2**63 - 1
_TURN_ORDER = ("turn", "role", "text", "tokens")


def escape(text: Column) -> Column:
    """Escape text so that it contains no control markers."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Restore text escaped by ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count with the common heuristic of four UTF-8 bytes per token."""
    return ceil(octet_length(text) / 4)


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    tokens: Column | None = None,
    learn_end: bool = False,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into training windows, one row per window.

    A window contains the leading system turn, if any, up to ``history`` tokens of earlier turns, and a span of
    new turns. Every turn is new in exactly one window. The output columns are ``conv_id``, ``first_turn`` (zero-based
    index of the first new turn), ``n_repeated`` (number of context turns before it), ``n_tokens``, ``formatted``
    and ``loss_spans`` (zero-based character ranges of the new assistant texts, including their end markers if
    ``learn_end`` is set). ``tokens`` is the token count of a row's text and defaults to ``estimate_tokens``.

    Turns are never split. A turn that does not fit alongside the system turn gets its own window, and only such
    windows exceed the budget. Null texts and roles are treated as empty, null turn numbers sort last, and null ids form
    one conversation. Rows with duplicate turn numbers are kept, ordered by role and text. Other columns are ignored.
    """
    return union_all(format_windows_by_size(turns, budget, history, tokens, learn_end))


def format_windows_by_size(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    tokens: Column | None = None,
    learn_end: bool = False,
) -> list[DataFrame]:
    """Return the output of ``format_windows`` as separate DataFrames for regular conversations and any long ones.

    The first needs one shuffle and stays partitioned by ``conv_id``, so grouping it by conversation adds no shuffle.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    text_tokens = estimate_tokens(text_or_empty()) if tokens is None else tokens
    rows = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
        (greatest(text_tokens.cast("long"), lit(0)) + TURN_OVERHEAD_TOKENS).alias(
            "tokens"
        ),
    )
    return [
        _render_windows(_select_windows(df, budget, history), learn_end)
        for df in _with_prefix_sums(rows)
    ]


def _select_windows(prefix_sums: DataFrame, budget: int, history: int) -> DataFrame:
    """Return one row per window with its turns in ``shown``. System turn tokens are reserved outside the spans."""
    available_tokens = budget - zeroifnull("system.tokens")
    # A span holds the turns that start within one stride. The remaining quarter is headroom for its last turn.
    stride = greatest(floor((available_tokens - history) * 0.75), lit(1))
    primary_cell = floor(col("start") / stride)
    last_cell = least(floor((col("start") + history) / stride), primary_cell + 1)
    cells = (
        prefix_sums.withColumn("end", expr("tokens_so_far - zeroifnull(system.tokens)"))
        .withColumn("start", expr("greatest(end - tokens, 0)"))
        .withColumn("cell", explode(sequence(primary_cell, last_cell)))
        .withColumn(
            "own", when(col("cell") == primary_cell, struct("place", "start", "end"))
        )
        .groupBy("conv_id", "cell")
        .agg(
            sort_array(collect_list(struct("place", "start", "role", "text"))).alias(
                "near"
            ),
            first("system").alias("system"),
            F.min("own").alias("head"),
            F.max("own").alias("tail"),
        )
        .filter("head IS NOT NULL")
        .withColumn("room", available_tokens)
    )
    spans = cells.selectExpr(
        "*",
        f"""inline(if(
            tail.end - head.start <= room - {history} OR tail.start = head.start,
            array({_span_sql("head.place", "tail.place", "head.start", "tail.end")}),
            array(
                {_span_sql("head.place", "tail.place - 1", "head.start", "tail.start")},
                {_span_sql("tail.place", "tail.place", "tail.start", "tail.end")}
            )
        ))""",
    )
    window_turns_sql = f"""filter(near, turn -> turn.place <= last_turn AND (
        turn.place >= first_turn OR turn.start >= greatest(opens - {history}, closes - room)
    ))"""
    prepend_system_sql = """if(
        system IS NULL OR shown[0].place = 0,
        shown,
        array_prepend(shown, struct(0L AS place, shown[0].start AS start, system.role AS role, system.text AS text))
    )"""
    return spans.withColumn("shown", expr(window_turns_sql)).withColumn(
        "shown", expr(prepend_system_sql)
    )


def parse_new_turns() -> Column:
    """Parse the ``role`` and ``text`` of a window's new turns from ``formatted``."""

    def parse_turn(turn: Column) -> Column:
        header_end = instr(turn, "\n")
        text = substring(
            turn, header_end + 1, length(turn) - header_end - len(TURN_END) - 1
        )
        return struct(
            url_decode(left(turn, header_end - 1)).alias("role"),
            unescape(text).alias("text"),
        )

    rendered_turns = split("formatted", re.escape(TURN_START))
    return transform(
        F.filter(rendered_turns, lambda _, index: index > col("n_repeated")), parse_turn
    )


def loss_text() -> Column:
    """Return the unescaped text covered by a window's loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substring("formatted", span["start"] + 1, span["end"] - span["start"])
        )

    return concat_ws("", transform("loss_spans", extract_span))


def _span_sql(first_turn: str, last_turn: str, start: str, end: str) -> str:
    return f"struct({first_turn} AS first_turn, {last_turn} AS last_turn, {start} AS opens, {end} AS closes)"


def _with_prefix_sums(rows: DataFrame) -> list[DataFrame]:
    """Add ``place``, ``tokens_so_far`` and the ``system`` turn to each row, returning long conversations separately."""
    keyed = rows.withColumn("conversation", struct("conv_id"))
    long_conversations = checkpoint_as_parquet(
        keyed.groupBy("conversation").count().filter(col("count") > SECTION_TURNS),
        "long-chats",
    )
    if long_conversations.isEmpty():
        return [_prefix_sums_by_conversation(rows)]
    joined = join_skew_aware(
        keyed, long_conversations, ["conversation"], "left", spread_by="turn"
    )
    return [
        _prefix_sums_by_conversation(joined.filter("count IS NULL")),
        _prefix_sums_by_section(joined.filter("count IS NOT NULL")),
    ]


def _cumulative_window(key: str) -> WindowSpec:
    return (
        Window.partitionBy(key)
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _prefix_sums_by_conversation(rows: DataFrame) -> DataFrame:
    cumulative_window = _cumulative_window("conv_id")
    return rows.select(
        "*",
        (count("*").over(cumulative_window) - 1).alias("place"),
        F.sum("tokens").over(cumulative_window).alias("tokens_so_far"),
        first(expr("if(role = 'system', struct(role, text, tokens), NULL)"))
        .over(cumulative_window)
        .alias("system"),
    )


def _with_sections(turns: DataFrame) -> DataFrame:
    """Assign each turn a ``section`` key (``conv_id``, ``number``, ``cut``) that preserves turn order."""
    rows = turns.selectExpr(
        f"struct(conv_id, turn div {SECTION_TURNS} AS number) AS uncut", *_TURN_ORDER
    )
    skewed_sections = checkpoint_as_parquet(
        rows.groupBy("uncut").count().filter(col("count") > CROWDED_ROWS),
        "crowded-sections",
    )
    split_key_sql = f"if(count IS NULL, NULL, struct(turn, role, left(text, {OPENING_CHARS}) AS opening))"
    joined = join_skew_aware(rows, skewed_sections, ["uncut"], "left", spread_by="text")
    return joined.selectExpr(
        f"struct(uncut.conv_id, uncut.number, {split_key_sql} AS cut) AS section",
        *_TURN_ORDER,
    )


def _prefix_sums_by_section(turns: DataFrame) -> DataFrame:
    rows = _with_sections(turns)
    first_turn_sql = "min(struct(turn, role, if(role = 'system', text, '') AS text, tokens)) AS opener"
    conversation_window = Window.partitionBy("section.conv_id").orderBy(
        "section.number", "section.cut"
    )
    sections = (
        rows.groupBy("section")
        .agg(
            count("*").alias("n_turns"),
            F.sum("tokens").alias("n_tokens"),
            expr(first_turn_sql),
        )
        .select(
            "section",
            (F.sum("n_turns").over(conversation_window) - col("n_turns")).alias(
                "turns_before"
            ),
            (F.sum("n_tokens").over(conversation_window) - col("n_tokens")).alias(
                "tokens_before"
            ),
            first(expr("if(opener.role = 'system', opener, NULL)"))
            .over(conversation_window)
            .alias("system"),
        )
    )
    cumulative_window = _cumulative_window("section")
    return rows.join(sections, "section").select(
        "*",
        "section.conv_id",
        (col("turns_before") + count("*").over(cumulative_window) - 1).alias("place"),
        (col("tokens_before") + F.sum("tokens").over(cumulative_window)).alias(
            "tokens_so_far"
        ),
    )


def _render_windows(windows: DataFrame, learn_end: bool) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        parts = [
            TURN_START,
            url_encode(turn["role"]),
            "\n",
            escape(turn["text"]),
            TURN_END,
            "\n",
        ]
        is_target = (turn["role"] == "assistant") & (turn["place"] >= col("first_turn"))
        return struct(
            concat(*map(lit, parts)).alias("text"), is_target.alias("is_target")
        )

    def accumulate_spans(state: Column, turn: Column) -> Column:
        new_length = state["length"] + length(turn["text"])
        start = state["length"] + len(f"{TURN_START}assistant\n")
        span = struct(
            start.alias("start"),
            (new_length - 1 - (0 if learn_end else len(TURN_END))).alias("end"),
        )
        spans = when(turn["is_target"], array_append(state["spans"], span)).otherwise(
            state["spans"]
        )
        return struct(new_length.alias("length"), spans.alias("spans"))

    initial_state = expr(
        "struct(0 AS length, cast(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return windows.withColumn("written", transform("shown", render_turn)).select(
        "conv_id",
        "first_turn",
        expr("size(filter(shown, turn -> turn.place < first_turn)) AS n_repeated"),
        expr("zeroifnull(system.tokens) + closes - shown[0].start AS n_tokens"),
        concat_ws("", "written.text").alias("formatted"),
        aggregate("written", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )
