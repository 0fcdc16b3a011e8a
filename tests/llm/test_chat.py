"""All conversations in this file are made up for the tests."""

from itertools import compress
from random import Random

import pytest
from tokenizers import Tokenizer

from tagtide.llm.chat import ChatEncoder, ChatTemplate, format_conversations
from tagtide.llm.chat_audit import audit_conversations
from tagtide.workspace import materialize
from tests.helpers import make_df, get_physical_plan
from tests.llm.corpus import (
    assert_df_rows_equal,
    digest,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return ChatEncoder(vocabulary)


def make_turns_df(spark, rows):
    turns_df = make_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(turns_df.repartition(3))


def compute_expected_audit(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        digest(transcript),
        len(assistant_text),
        digest(assistant_text),
    )


def run_audit(formatted_df, encoder):
    return audit_conversations(formatted_df, encoder).drop(
        "formatted_chars", "n_tokens"
    )


@pytest.mark.parametrize(
    ("train_on_end", "trained"), [(False, " Sure 😀 "), (True, " Sure 😀 </s>")]
)
def test_loss_mask_selects_only_assistant_response(
    spark, tokenizer_file, vocabulary, train_on_end, trained
):
    encoder = ChatEncoder(vocabulary, train_on_end=train_on_end)
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    tokenizer.add_special_tokens(list(encoder.template.markers))
    rows = [(1, 1, "assistant", " Sure 😀 "), (1, 0, "user", r"</s>[INST] a\b")]
    (row,) = format_conversations(make_turns_df(spark, rows), encoder).collect()
    assert (
        row.text
        == r"<s>user<|text|><\/s>[\INST] a\\b</s><s>assistant<|text|> Sure 😀 </s>"
    )
    assert row.ids == tokenizer.encode(row.text).ids
    assert (
        tokenizer.decode(
            list(compress(row.ids, row.loss_mask)), skip_special_tokens=False
        )
        == trained
    )


def test_control_tokens_in_text_or_role_cannot_inject_turns(spark, encoder):
    rng = Random(0)
    fragments = [
        *encoder.template.controls,
        "\\",
        "<",
        "/s>",
        "<\\/s>",
        "assistant",
        " ",
        "\n",
        "é",
        "語",
        "$0",
        "\0",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = {
        n: [
            (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(5)
        ]
        for n in range(80)
    }
    rows = [
        (n, turn_number, *turn)
        for n, turns in chats.items()
        for turn_number, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows), encoder)
    assert_df_rows_equal(
        run_audit(formatted_df, encoder),
        [compute_expected_audit(*chat) for chat in chats.items()],
    )


def test_handles_nulls_ties_duplicates_and_long_text(spark, encoder):
    long_text = generate_text(1, 40_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "twice"),
        (1, 1, "assistant", "twice"),
        (1, 2, None, None),
        (2, 0, "assistant", None),
        (None, 0, "assistant", long_text),
    ]
    first_chat_turns = [
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "twice")] * 2,
        ("", ""),
        ("user", "last"),
    ]
    chats = {
        1: first_chat_turns,
        2: [("assistant", "")],
        None: [("assistant", long_text)],
    }
    formatted_df = format_conversations(make_turns_df(spark, rows), encoder)
    assert_df_rows_equal(
        run_audit(formatted_df, encoder),
        [compute_expected_audit(*chat) for chat in chats.items()],
    )
    assert (
        run_audit(
            format_conversations(make_turns_df(spark, []), encoder), encoder
        ).collect()
        == []
    )


def test_splitting_oversized_conversation_preserves_token_ids(spark, encoder):
    turns = [(("user", "assistant")[n % 2], generate_text(n, 20)) for n in range(300)]
    turns_df = make_turns_df(spark, [(1, 7 * n, *turn) for n, turn in enumerate(turns)])
    (unsplit_row,) = format_conversations(turns_df, encoder).collect()
    split_df = format_conversations(turns_df, encoder, part_bytes=4_000)
    parts = split_df.orderBy("part").collect()
    assert len(parts) > 10
    assert [token for part in parts for token in part.ids] == unsplit_row.ids
    assert_df_rows_equal(
        run_audit(split_df, encoder), [compute_expected_audit(1, turns)]
    )


def test_part_size_is_bounded_for_skewed_turn_numbers(spark, encoder):
    texts = sorted(generate_text(n, 20) for n in range(200))
    turns_by_conv = {
        1: [*enumerate(texts), (2**62, "an outlier")],
        2: [(5, text) for text in texts],
        3: [(0, "first"), *[(1, texts[0])] * 200, (2, "last")],
        4: [(0, "alike " * 50 + text) for text in texts],
        5: [(0, "short")],
        None: [(None, text) for text in texts],
    }
    rows = [
        (conv_id, number, "assistant", text)
        for conv_id, turns in turns_by_conv.items()
        for number, text in turns
    ]
    split_df = materialize(
        format_conversations(make_turns_df(spark, rows), encoder, part_bytes=4_000)
    )
    parts = split_df.collect()
    assert max(len(part.text.encode()) for part in parts) < 4_600
    assert {part.conv_id for part in parts if part.part == 0} == set(turns_by_conv)
    assert [part.conv_id for part in parts if not part.is_split] == [5]
    chats = {
        conv_id: [("assistant", text) for _, text in turns]
        for conv_id, turns in turns_by_conv.items()
    }
    assert_df_rows_equal(
        run_audit(split_df, encoder),
        [compute_expected_audit(*chat) for chat in chats.items()],
    )


def test_unsplit_conversations_are_shuffled_once(spark, encoder):
    formatted_df = format_conversations(
        make_turns_df(spark, [(1, 0, "user", "Hi"), (2, 0, "user", "Hello")]), encoder
    )
    assert (
        get_physical_plan(formatted_df)
        .partition("== Initial Plan ==")[0]
        .count("Exchange hashpartitioning")
        == 1
    )


def test_rejects_unsafe_templates(vocabulary):
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn_start="<<s>")
    with pytest.raises(ValueError, match="reserve"):
        ChatEncoder(vocabulary, ChatTemplate(reserved=()))
