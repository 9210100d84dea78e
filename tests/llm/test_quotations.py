"""Tests for reconstructing conversation threads from quoted text. All messages are synthetic."""

import textwrap
from collections import Counter, defaultdict
from itertools import groupby
from random import Random

from pyspark.sql.functions import lit

from priceloom.llm.quotations import (
    build_conversations,
    escape_quote_markers,
    split_quote_blocks,
)
from tests.builders import collect_by_key
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

MESSAGE_SCHEMA = "message_id long, role string, text string"


def reconstruct_conversations(spark, texts):
    rows = [(message_id, "user", text) for message_id, text in enumerate(texts)]
    return collect_by_key(
        build_conversations(spark.createDataFrame(rows, MESSAGE_SCHEMA)), "message_id"
    )


def test_splits_blocks_by_quote_level_and_drops_attribution_lines(spark):
    text = "Hi.\r\nOn Monday, Ann wrote:\r\n\r\n> Bob wrote:\n>> First\n> > line.\n> Second.\nShe wrote:\n  a > b"
    (blocks,) = spark.range(1).select(split_quote_blocks(lit(text))).first()
    assert [tuple(block) for block in blocks] == [
        (0, "Hi.\n"),
        (2, "First\nline."),
        (1, "Second."),
        (0, "She wrote:\n  a > b"),
    ]


def test_reconstructs_thread_with_branch_partial_quote_and_missing_message(spark):
    results = reconstruct_conversations(
        spark,
        [
            "Shall we meet on Friday? I can bring the maps.",
            "The printer is broken again.",
            "Ann wrote:\n> Shall we meet\n> on FRIDAY?\nFriday suits me.",
            "Yes, bring them.\n\n> I can bring the maps.",
            "> > Friday suits me.\n> This message never reached the archive.\nAgreed.",
            "> Nobody here ever said all these many, many words about the plan. Agreed.\nA new topic.",
        ],
    )
    positions = [
        (row["conversation_id"], row["turn"], row["parent_id"], row["depth"])
        for _, row in sorted(results.items())
    ]
    assert positions == [
        (0, 0, None, 0),
        (1, 0, None, 0),
        (0, 1, 0, 1),
        (0, 2, 0, 1),
        (0, 3, 2, 2),
        (5, 0, None, 0),
    ]
    assert results[3]["text"] == "Yes, bring them."
    assert results[2]["chat"] == "<|im_start|>user\nFriday suits me.<|im_end|>\n"


def test_reconstructs_random_reply_trees_despite_shared_greeting(spark):
    rng = Random(1)
    bodies = []
    parents = []
    texts = []
    for message_id in range(300):
        parent = (
            None
            if message_id < 3 or rng.random() < 0.05
            else rng.choice([message_id - 1, message_id - 2, 0])
        )
        bodies.append(f"Hello all. {generate_text(rng, 30)}")
        quote = (
            ""
            if parent is None
            else textwrap.indent(textwrap.fill(bodies[parent], 40), "> ")
        )
        parents.append(parent)
        texts.append(f"{quote}\n{bodies[-1]}")
    roots, depths = [], []
    for message_id, parent in enumerate(parents):
        roots.append(message_id if parent is None else roots[parent])
        depths.append(0 if parent is None else depths[parent] + 1)

    for message_id, row in reconstruct_conversations(spark, texts).items():
        expected = (
            parents[message_id],
            roots[message_id],
            depths[message_id],
            roots[:message_id].count(roots[message_id]),
        )
        assert (
            row["parent_id"],
            row["conversation_id"],
            row["depth"],
            row["turn"],
        ) == expected
        assert row["text"] == bodies[message_id]


def test_quote_of_repeated_text_links_to_latest_preceding_occurrence(spark):
    texts = [
        "> Any news?" if i % 7 == 6 else "Any news?" if i % 20 == 0 else "-"
        for i in range(80)
    ]
    parent_ids = {
        message_id: row["parent_id"]
        for message_id, row in reconstruct_conversations(spark, texts).items()
        if row["depth"]
    }
    original_ids = [
        message_id for message_id, text in enumerate(texts) if text == "Any news?"
    ]
    assert parent_ids == {
        message_id: max(i for i in original_ids if i < message_id)
        for message_id in range(6, 80, 7)
    }


def test_handles_punctuation_only_quotes_blank_quotes_and_escaped_markers(spark):
    code = ">>> 1 + 1\n2\n  > indented\n\\> already escaped"
    (escaped,) = spark.range(1).select(escape_quote_markers(lit(code))).first()
    texts = [
        "???",
        escaped,
        "Ann wrote:\n> ? ??\nWhat?",
        textwrap.indent(escaped, "> "),
        "Ann wrote:\n>\nHello.",
    ]
    actual = [
        (row["parent_id"], row["text"])
        for _, row in sorted(reconstruct_conversations(spark, texts).items())
    ]
    assert actual == [
        (None, "???"),
        (None, code),
        (0, "What?"),
        (1, ""),
        (None, "Hello."),
    ]


def reference_parents(texts):
    """Return each message's parent ID by scanning in order and tracking the latest message to contain each sentence unquoted."""
    latest_source, parents = {}, []
    for message_id, text in enumerate(texts):
        votes, unquoted = defaultdict(Counter), set()
        for level, lines in groupby(text.split("\n"), lambda line: line.count(">")):
            block = " ".join(line.lstrip("> ") for line in lines).lower()
            sentences = {
                "".join(filter(str.isalnum, sentence)) for sentence in block.split(". ")
            } - {""}
            for sentence in sentences:
                votes[level][latest_source.get(sentence)] += len(sentence)
            unquoted |= set() if level else sentences
        best = {
            level: max(
                ((score, source) for source, score in votes[level].items() if source),
                default=(0, 0),
            )
            for level in votes
        }
        matched_levels = [
            level
            for level in sorted(votes)
            if level and best[level][0] >= 0.3 * votes[level].total()
        ]
        parents.append(best[matched_levels[0]][1] - 1 if matched_levels else None)
        latest_source |= dict.fromkeys(unquoted, message_id + 1)
    return parents


def test_parents_match_reference_for_random_quotes(spark):
    rng = Random(2)
    sentences = [generate_text(rng, rng.randint(1, 10)) for _ in range(250)]

    def generate_line():
        content = " ".join(rng.choices(sentences, k=rng.randint(1, 2)))
        return rng.choice(["", "", "> ", ">", "> > ", ">>> "]) + rng.choice(
            [content, content.upper()]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 7))) for _ in range(300)
    ]
    expected = reference_parents(texts)
    assert 30 < expected.count(None) < 150
    assert [
        row["parent_id"]
        for _, row in sorted(reconstruct_conversations(spark, texts).items())
    ] == expected


def test_handles_edge_case_messages(spark):
    rows = [
        (message_id, None, text)
        for message_id, text in enumerate([*EDGE_CASE_TEXTS, ">" * 20_000, "> one"])
    ]
    rows += [
        (None, "user", "no id"),
        (3, "user", "one"),
        (3, "user", "one"),
        (3, "user", "less"),
    ]
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumns(
        {"turn": lit("x"), "level": lit(9)}
    )
    results = collect_by_key(build_conversations(messages_df), "message_id")
    assert [row["parent_id"] for _, row in sorted(results.items())] == [None] * 7 + [3]
    assert results[0]["chat"] == "<|im_start|>user\n<|im_end|>\n"
    assert build_conversations(messages_df.limit(0)).isEmpty()
