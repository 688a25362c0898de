"""Tests for the chat template, window budget and loss mask. All conversations are synthetic."""

from hashlib import sha256
from itertools import compress, groupby
from operator import itemgetter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quartermark.llm.chat import (
    WindowBudget,
    plan_windows,
    format_conversations,
    compute_conversation_digests,
)
from quartermark.llm.chat_template import (
    BEGIN,
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
)
from quartermark.llm.vocabulary import read_tokenizer
from quartermark.operators.lineage import checkpoint
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

FRAGMENTS = st.sampled_from(
    [*CONTROL_STRINGS, *"\\[]<>/s\n", "INST", "user", "assistant"]
)
ADVERSARIAL_TEXT = st.lists(FRAGMENTS, max_size=8).map("".join)


def make_conversation(conv_id, num_turns):
    roles = ["system"] + ["user", "assistant"] * num_turns
    return [
        (conv_id, i, roles[i], f"{i} </s> {generate_text(i, 1 + i % 9)}")
        for i in range(num_turns)
    ]


def digests(ordered_rows):
    for conv_id, rows in groupby(ordered_rows, itemgetter(0)):
        turns = [(role or "", text or "") for *_, role, text in rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


def assert_round_trip(windows, ordered_rows):
    actual = (row[:5] for row in compute_conversation_digests(windows).collect())
    assert sort_rows(actual) == sort_rows(digests(ordered_rows))


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    window = BEGIN + "".join(part for turn in turns for part in render_turn(*turn))
    assert list(parse_turns(window)) == turns
    assert not any(
        marker in escape(text) for _, text in turns for marker in CONTROL_STRINGS
    )


def test_plan_windows_returns_expected_spans():
    budget = WindowBudget(history_turns=2, history_tokens=35)
    spans = plan_windows([10, 30, 30, 30, 20, 10, 50, 200, 5], 0, 0, 100, budget)
    assert [(context, list(new_turns)) for context, new_turns in spans] == [
        ([], [0, 1, 2, 3]),
        ([0, 3], [4, 5]),
        ([0, 4, 5], [6]),
        ([0], [7]),
        ([0], [8]),
    ]


def test_long_conversation_keeps_context_and_includes_each_reply_in_loss_once(spark):
    rows = make_conversation(1, 400)
    budget = WindowBudget(
        tokens=300, history_turns=2, history_tokens=150, section_turns=50
    )
    formatted = format_conversations(table(spark, TURNS_SCHEMA, rows[::-1]), budget)
    assert_round_trip(formatted, rows)

    tokenizer = Tokenizer.from_buffer(read_tokenizer(None, "byte_bpe_50k.json"))
    turns, offset = [row[2:] for row in rows], 0
    for window in formatted.orderBy("section", "window").collect():
        parsed = list(parse_turns(window.text))
        context, new_turns = (
            parsed[: window.context_turns],
            parsed[window.context_turns :],
        )
        assert context == ([turns[0], *turns[offset - 2 : offset]] if offset else [])
        assert len(window.input_ids) <= budget.tokens and not window.over_budget
        assert tokenizer.decode(window.input_ids) == window.text
        target_ids = list(compress(window.input_ids, window.loss_mask))
        replies = (escape(text) for role, text in new_turns if role == "assistant")
        assert tokenizer.decode(target_ids) == "".join(replies)
        offset += len(new_turns)


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    rows = [
        (None, 0, "system", "s"),
        (None, 7, "assistant", "a"),
        (None, None, "user", "last"),
    ]
    rows += [(1, -9, None, "first"), (1, 0, "assistant", "b"), (1, 0, "assistant", "b")]
    rows += [
        (1, 0, "tool[TEXT]", "a"),
        (1, 1, "system", "late"),
        (1, 2**62, "system", "later"),
    ]
    rows += [(2, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(3, 5, "assistant", f"tie {i:03}") for i in range(100)]
    rows += [
        (4, 0, "user", "more"),
        (4, 1, "assistant", generate_text(1, 50_000)),
        (4, 2, "user", "ok"),
    ]
    input_df = with_conflicting_columns(table(spark, TURNS_SCHEMA, rows[::-1]))
    windows = format_conversations(input_df, WindowBudget(section_turns=4))
    assert_round_trip(windows, rows)
    assert [row.conv_id for row in windows.where("over_budget").collect()] == [4]


def test_flags_first_and_last_windows_and_round_trips_in_any_order(spark):
    rows = [
        *make_conversation(None, 45),
        *make_conversation(1, 2),
        *make_conversation(2, 20),
        *make_conversation(3, 21),
    ]
    rows += [(4, 0, "user", "a"), (4, 50, "assistant", "b"), (4, 90, "user", "c")]
    budget = WindowBudget(tokens=150, section_turns=20)
    formatted = checkpoint(
        format_conversations(table(spark, TURNS_SCHEMA, rows), budget)
    )

    ordered = formatted.orderBy("conv_id", "section", "window")
    for _, windows in groupby(ordered.collect(), itemgetter(0)):
        is_first, is_last = zip(
            *((window.is_first, window.is_last) for window in windows), strict=True
        )
        assert is_first == is_last[::-1] == (True, *[False] * (len(is_first) - 1))

    boundary_sort_keys = [F.expr("is_first OR is_last"), "conv_id", "section", "window"]
    assert_round_trip(
        formatted.coalesce(1).sortWithinPartitions(*boundary_sort_keys), rows
    )
    assert_round_trip(formatted.repartition(3), rows)
    assert_round_trip(ordered, rows)


def test_empty_input_returns_empty_output(spark):
    assert compute_conversation_digests(
        format_conversations(table(spark, TURNS_SCHEMA, []))
    ).isEmpty()
