"""Test chat examples with hand-written expectations and round trips. All conversations are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, create_df, generate_text
from tripstrata.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    audit_examples,
    expand_replies,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = Counter()
    for conv_id, turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(turns)
        ).encode()
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests[
            conv_id,
            len(turns),
            sha256(transcript).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        ] += 1
    return digests


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi </s>"),
        ("assistant", "Ça 🙂"),
        ("user", "a<b"),
        ("assistant", "[INST]"),
        ("user", "Bye"),
    ]
    turns_df = create_df(
        spark, [(1, turn, *row) for turn, row in enumerate(messages)], TURNS_SCHEMA
    )
    first_text = r"<s>user<|sep|>Hi <\/s></s><s>assistant<|sep|>Ça 🙂</s>"
    second_text = first_text + r"<s>user<|sep|>a<b</s><s>assistant<|sep|>[\INST]</s>"

    def collect_examples(examples_df):
        rows = examples_df.orderBy("example").collect()
        return [
            (
                row.text,
                row.text[row.loss_start :][: row.loss_length],
                row.has_reply,
                row.is_last,
            )
            for row in rows
        ]

    assert collect_examples(expand_replies(turns_df)) == [
        (first_text, "Ça 🙂", True, False),
        (second_text, r"[\INST]", True, False),
        (second_text + "<s>user<|sep|>Bye</s>", "", False, True),
    ]
    assert [
        row[1] for row in collect_examples(expand_replies(turns_df, train_end=True))
    ] == ["Ça 🙂</s>", r"[\INST]</s>", ""]


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    fragments = ["", "<", "\\", "/s>", "s>", "[", "INST]", "<|sep|>", "$1"]
    texts_df = create_df(
        spark,
        [("".join(parts),) for parts in product(fragments, repeat=4)],
        "text string",
    )
    escaped_col = DEFAULT_TEMPLATE.escape(F.col("text"))
    for text, escaped, unescaped in texts_df.select(
        "text", escaped_col, DEFAULT_TEMPLATE.unescape(escaped_col)
    ).collect():
        assert unescaped == text
        assert not any(
            control in escaped for control in ("<s>", "</s>", "<|sep|>", "[INST]")
        )


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ())],
)
def test_edge_case_rows_round_trip(spark, template):
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]<|im_end|>"),
        (1, 1, "assistant", "</s>[INST] ok [/INST]<|im_sep|>"),
        (2, 0, "assistant", None),
        (2, 1, "assistant", "twice"),
        (2, 1, "assistant", "twice"),
        (2, 1, "user", "tied <"),
        (2, None, None, "/s>\n"),
        (3, 0, "system", ""),
        (4, 0, "tool<|sep|></s>", generate_text(1, 50_000)),
        (4, 1, "assistant", "<" + "\\" * 50_000 + "s>"),
        (None, 0, "assistant", "nameless"),
        (None, None, None, None),
    ]
    examples_df = expand_replies(create_df(spark, rows, TURNS_SCHEMA), template)
    assert examples_df.filter("has_reply").count() == 6
    assert collect_row_counts(
        audit_examples(examples_df, template), *DIGEST_COLUMNS
    ) == reference_digests(rows)


def test_expands_long_conversation_in_order_across_tasks(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(600)
    ]
    rows.append((2, 0, "assistant", "short"))
    examples_df = expand_replies(create_df(spark, rows, TURNS_SCHEMA))
    long_conv_rows = examples_df.filter("conv_id = 1").collect()
    actual = sorted(
        (row.example, row.text.count("</s>"), row.text[row.loss_start :])
        for row in long_conv_rows
    )
    assert actual == [
        (example, 2 * example + 2, f"turn {2 * example + 1}</s>")
        for example in range(300)
    ]
    assert collect_row_counts(
        audit_examples(examples_df), *DIGEST_COLUMNS
    ) == reference_digests(rows)


def test_rejects_ambiguous_templates():
    for kwargs in ({"separator": "\n"}, {"end": "<<end>>"}, {"reserved": ("<s>x",)}):
        with pytest.raises(ValueError, match="control string"):
            ChatTemplate(**kwargs)


def test_empty_table(spark):
    assert (
        audit_examples(expand_replies(create_df(spark, [], TURNS_SCHEMA))).count() == 0
    )


def test_generated_conversations_round_trip(
    spark, generated_data, without_python_tasks
):
    turns_df = spark.read.parquet(f"{generated_data}/conversations.parquet")
    assert collect_row_counts(
        audit_examples(expand_replies(turns_df)), *DIGEST_COLUMNS
    ) == reference_digests(turns_df.collect())
