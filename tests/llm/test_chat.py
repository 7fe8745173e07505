"""Test chat event replay and conversation rendering. All conversations are synthetic."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from matinee.llm import chat
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_TEXTS, add_conflicting_columns

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_STRINGS = [
    "\\",
    "<",
    "/",
    "turn>",
    "<turn>",
    "</turn>\n",
    "<text>",
    "<\\/turn>",
    "\n",
    "🎬",
]


@given(st.lists(st.sampled_from(ADVERSARIAL_STRINGS)).map("".join))
def test_escape_handles_all_markers_and_is_reversible(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(
        marker.strip() in escaped for marker in (chat.OPEN, chat.BODY, chat.CLOSE)
    )


def test_out_of_order_and_duplicate_events_resolve_to_final_messages(table, rng):
    log = [
        (0, "message", "user", "Hlelo"),
        (1, "message", "assistant", None),
        (1, "delta", None, "What?"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, "H"),
        (1, "delta", None, "a"),
        (1, "delta", None, "a"),
        (1, "rating", None, "5"),
        (2, "message", "user", "oops"),
        (2, "delete", None, None),
        (3, "delta", "user", "never opened"),
    ]
    events = [(7, turn, seq, *event) for seq, (turn, *event) in enumerate(log)] * 2
    rng.shuffle(events)
    (row,) = chat.render_conversations(
        add_conflicting_columns(table(events, EVENT_SCHEMA), "part")
    ).collect()
    assert (
        row.formatted
        == "<turn>user<text>Hello</turn>\n<turn>assistant<text>Haa</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Haa"]


def test_rendering_preserves_all_turns_in_multipart_conversations(table, rng):
    roles = ["user", "assistant", None, "<text>"]
    turns = [
        (1, turn, rng.choice(roles), "".join(rng.choices(ADVERSARIAL_STRINGS, k=4)))
        for turn in range(-5, 700)
    ]
    turns += [(2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    turns += [
        (None, None, "user", "z"),
        (None, 0, "assistant", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    rendered_df = chat.render_conversations(
        chat.turns_to_events(
            add_conflicting_columns(table(turns, TURN_SCHEMA), "kind", "seq")
        )
    )
    assert rendered_df.filter("conv_id = 1").count() == 12

    expected = []
    for conv_id in (None, 1, 2):
        messages = [
            (role or "", text or "")
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript.encode()).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    assert (
        rows(chat.summarize_rendered(rendered_df).drop("formatted_chars")) == expected
    )


def test_empty_log_returns_no_conversations(table):
    assert chat.summarize_rendered(
        chat.render_conversations(table([], EVENT_SCHEMA))
    ).isEmpty()
