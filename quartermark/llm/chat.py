"""Split conversations into training windows that fit a token budget.

Window boundaries fall between turns and are chosen from prefix sums of token counts. Each window
after the first starts with the conversation's system turn and some recent history. These context
turns are masked from the loss, so every reply is trained on exactly once.

Conversations are partitioned into sections by turn number, each with a copy of the context it
needs, and tasks stream their rows. A conversation never has to fit in a single task.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import batched, chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermark.llm.batches import Rows, map_rows, map_sorted_rows
from quartermark.llm.chat_template import BEGIN, parse_turns, render_turn, unescape
from quartermark.llm.rows import text_or_empty
from quartermark.llm.vocabulary import ByteBpe
from quartermark.operators.keyed import union_by_name
from quartermark.operators.lineage import broadcast_if_small

_WINDOW_SCHEMA = """conv_id long, section long, window int, is_first boolean, is_last boolean,
    text string, context_turns int, loss_spans array<struct<start int, end int>>,
    input_ids array<int>, loss_mask array<boolean>, over_budget boolean"""
_DIGEST_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_windows long"""
_PARTIAL_DIGEST_SCHEMA = f"""conv_id long, digests struct<{_DIGEST_SCHEMA}>, section long, window int,
    content struct<text string, context_turns int, loss_spans array<struct<start int, end int>>>"""

# Maximum number of windows a task buffers to check whether they form a complete conversation.
_MAX_BUFFERED_WINDOWS = 256

# Section assigned to rows with a null turn number.
_LAST_SECTION = 2**63 - 1


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the tokens in a window and on the turns and tokens of history it repeats.

    A new window also starts at every turn number that is a multiple of ``section_turns``.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024


DEFAULT_BUDGET = WindowBudget()


@dataclass(frozen=True)
class _Turn:
    """A rendered turn: its opening marker, text and closing marker, with the token ids of each."""

    role: str
    parts: tuple[str, ...]
    ids: tuple[np.ndarray, ...]


def format_conversations(
    conversations: DataFrame,
    budget: WindowBudget = DEFAULT_BUDGET,
    tokenizer_path: str | os.PathLike | None = None,
) -> DataFrame:
    """Return one row per window of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``section`` and ``window`` order a conversation's windows, and ``is_first`` and ``is_last`` flag
    its boundaries. ``text`` and ``input_ids`` hold the formatted window, whose first
    ``context_turns`` turns are repeated context. ``loss_spans`` (code points) and ``loss_mask``
    (tokens) cover the text of the remaining assistant turns.

    Nothing is truncated: a turn that does not fit alongside the system turn gets its own window,
    flagged ``over_budget``. A null text or role is treated as empty. Rows are sorted by turn (nulls
    last), role and text; duplicate rows count as separate turns. Rows with a null id form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    sort_cols = [F.asc_nulls_first("is_new"), F.asc_nulls_last("turn"), "role", "text"]
    format_partition = partial(
        _format_sections, budget=budget, tokenizer=ByteBpe(tokenizer_path)
    )
    sections = _assign_sections(conversations, budget)
    return map_sorted_rows(
        sections, ["conv_id", "section"], sort_cols, format_partition, _WINDOW_SCHEMA
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and compute digests of each conversation's training content.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of every non-context
    turn. ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans.

    Windows may arrive in any order but must be unique. A short conversation whose windows are
    contiguous in a partition is hashed before the shuffle. The rest are shuffled and streamed,
    because partial digests cannot be merged.
    """
    content = F.struct("text", "context_turns", "loss_spans").alias("content")
    projected = windows.select(
        "conv_id", "section", "window", "is_first", "is_last", content
    )
    partial_results = map_rows(
        projected, _digest_complete_conversations, _PARTIAL_DIGEST_SCHEMA
    )
    schema = f"conv_id long, {_DIGEST_SCHEMA}"
    return map_sorted_rows(
        partial_results,
        ["conv_id"],
        ["section", "window"],
        _digest_remaining_conversations,
        schema,
    )


def plan_windows(
    token_counts: Sequence[int],
    start: int,
    system_index: int | None,
    max_tokens: int,
    budget: WindowBudget,
) -> Iterator[tuple[list[int], range]]:
    """Pack the turns from ``start`` onward into windows of ``max_tokens`` tokens.

    Yields (context turn indices, new turn indices) for each window.
    """
    offsets = np.cumsum([0, *token_counts])
    while start < len(token_counts):
        pinned = (
            [system_index] if system_index is not None and system_index < start else []
        )
        available_tokens = max_tokens - sum(token_counts[turn] for turn in pinned)
        history_budget = min(
            budget.history_tokens, available_tokens - token_counts[start]
        )
        min_history_start = np.searchsorted(offsets, offsets[start] - history_budget)
        history_start = min(
            start,
            max(
                min_history_start,
                start - budget.history_turns,
                *(i + 1 for i in pinned),
            ),
        )
        stop = max(
            start + 1,
            np.searchsorted(
                offsets, offsets[history_start] + available_tokens, side="right"
            )
            - 1,
        )
        yield [*pinned, *range(history_start, start)], range(start, stop)
        start = stop


def _assign_sections(conversations: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each row to a section and copy it to any later sections that need it as context.

    If a conversation has multiple sections, each gets an extra metadata row whose ``ends`` column
    holds two flags: whether it is the first section and whether it is the last.
    """
    turn = F.col("turn").cast("long")
    section_size = F.lit(budget.section_turns)
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.floor(turn / section_size), F.lit(_LAST_SECTION)).alias("section"),
        turn,
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    history = turns.where(
        F.pmod(turn, section_size) >= section_size - budget.history_turns
    )
    history = history.withColumn("section", F.try_add("section", F.lit(1)))

    join_key = F.struct("conv_id").alias("conversation")
    section = F.col("section")
    first = F.col("first")
    last = F.col("last")
    section_bounds = F.min(section).alias("first"), F.max(section).alias("last")
    split_conversations = broadcast_if_small(
        turns.groupBy(join_key).agg(*section_bounds).where(first < last)
    )
    sections = (
        turns.select(join_key, section)
        .distinct()
        .join(split_conversations, "conversation")
    )
    boundary_flags = F.array(section == first, section == last).alias("ends")
    system_turns = (
        turns.where(F.col("role") == "system")
        .select(join_key, F.struct("section", "turn", "role", "text").alias("system"))
        .join(split_conversations, "conversation", "left_semi")
        .groupBy("conversation")
        .agg(F.min("system").alias("system"))
        .join(sections, "conversation")
        .where(section > F.col("system.section"))
        .select(
            "conversation.conv_id",
            "section",
            "system.turn",
            "system.role",
            "system.text",
        )
    )
    dfs = [
        sections.select("conversation.conv_id", "section", boundary_flags),
        history.union(system_turns).distinct().withColumn("is_new", F.lit(False)),
        turns.withColumn("is_new", F.lit(True)),
    ]
    return union_by_name(dfs).select(
        "conv_id", "section", "ends", "turn", "role", "text", "is_new"
    )


def _format_sections(rows: Rows, budget: WindowBudget, tokenizer: ByteBpe) -> Rows:
    for section_key, group in groupby(rows, itemgetter(0, 1)):
        first_row = next(group)
        _, _, boundary_flags, *_ = first_row
        is_first_section, is_last_section = boundary_flags or (True, True)
        windows = _format_section(
            group if boundary_flags else chain([first_row], group), budget, tokenizer
        )
        for index, (window, next_window) in enumerate(pairwise(chain(windows, [None]))):
            yield *section_key, index, is_first_section and index == 0, is_last_section and next_window is None, *window


def _format_section(rows: Rows, budget: WindowBudget, tokenizer: ByteBpe) -> Rows:
    def tokenize_turn(role: str, parts: tuple[str, ...]) -> _Turn:
        ids = (tokenizer.encode(part, special_tokens=False) for part in parts)
        return _Turn(role, parts, tuple(ids))

    bos, turns = tokenize_turn("", (BEGIN,)), []
    for batch in batched(rows, budget.section_turns):
        start = len(turns) + sum(not is_new for *_, is_new in batch)
        turns += [
            tokenize_turn(role, render_turn(role, text)) for *_, role, text, _ in batch
        ]
        system_index = next(
            (i for i, turn in enumerate(turns) if turn.role == "system"), None
        )
        token_counts = [sum(map(len, turn.ids)) for turn in turns]
        max_tokens = budget.tokens - len(bos.ids[0])
        for context_indices, new_indices in plan_windows(
            token_counts, start, system_index, max_tokens, budget
        ):
            yield _render_window(
                [bos, *(turns[i] for i in context_indices)],
                [turns[i] for i in new_indices],
                budget,
            )
        history_start = len(turns) - budget.history_turns
        turns = [
            turn
            for i, turn in enumerate(turns)
            if i == system_index or i >= history_start
        ]


def _render_window(
    prefix: list[_Turn], new_turns: list[_Turn], budget: WindowBudget
) -> tuple:
    """Return a window's column values from ``text`` onward.

    ``prefix`` holds the beginning-of-sequence marker and the context turns.
    """
    texts = []
    ids = []
    mask = []
    spans = []
    offset = 0
    for turn_index, turn in enumerate(prefix + new_turns):
        is_target = turn_index >= len(prefix) and turn.role == "assistant"
        for part_index, (text, tokens) in enumerate(
            zip(turn.parts, turn.ids, strict=True)
        ):
            include_in_loss = is_target and part_index == 1
            if include_in_loss:
                spans.append((offset, offset + len(text)))
            texts.append(text)
            ids.append(tokens)
            mask.append(np.full(len(tokens), include_in_loss))
            offset += len(text)
    ids = np.concatenate(ids)
    mask = np.concatenate(mask)
    return "".join(texts), len(prefix) - 1, spans, ids, mask, len(ids) > budget.tokens


def _digest_complete_conversations(windows: Rows) -> Rows:
    for conv_id, group in groupby(windows, itemgetter(0)):
        for batch in batched(group, _MAX_BUFFERED_WINDOWS):
            _, sections, indices, is_first, is_last, contents = zip(*batch, strict=True)
            is_contiguous = len(set(sections)) == 1 and indices == tuple(
                range(len(batch))
            )
            if is_first[0] and is_last[-1] and is_contiguous:
                yield conv_id, _compute_digests(contents), None, None, None
            else:
                for window in zip(sections, indices, contents, strict=True):
                    yield conv_id, None, *window


def _digest_remaining_conversations(partly_read: Rows) -> Rows:
    for (conv_id, digests), group in groupby(partly_read, itemgetter(0, 1)):
        yield conv_id, *(
            digests.values()
            if digests
            else _compute_digests(content for *_, content in group)
        )


def _compute_digests(contents: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for text, context_turns, loss_spans in map(dict.values, contents):
        for role, turn_text in islice(parse_turns(text), context_turns, None):
            turns_hash.update(f"{role}\n{turn_text}\n".encode())
            n_turns += 1
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in loss_spans
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(text)
        n_windows += 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )
