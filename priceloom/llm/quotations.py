"""Turning messages that quote each other, as mail and forum posts do, into chat conversations.

Only built-in functions are used. Messages are split by quote level and into sentences, and each sentence is
hashed without its case, punctuation and spacing, so that a re-wrapped or shortened quote still finds its
original. The links are followed to the first message of each thread.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    desc,
    flatten,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.llm.support.cluster import ScratchSpace, stored
from priceloom.llm.support.expressions import let
from priceloom.llm.support.ranges import Ranges
from priceloom.storage.scratch import Materializer

_QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)*+"
_INDENT_PATTERN = r"(?<![^\r\n])([ \t]*+)"
# How mail programs introduce a quote in English, French, German and Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?:^|\s)(?:wrote|writes|said|a écrit|schrieb.{0,200}|escribió) ?:\s*$"
)
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+|\n[ \t]*+\n"


def build_conversations(messages: DataFrame, min_share: float = 0.3) -> DataFrame:
    """One row per message, placed in its conversation and without its quotes.

    ``messages`` has ``message_id``, an integer that rises with the time of sending, ``role`` and ``text``.
    The result has:

    - ``conversation_id``: the id of the thread's first message;
    - ``turn``: the place in the conversation, from 0, which puts every reply after what it answers;
    - ``message_id``, ``parent_id`` (null for a first message) and ``depth``, the replies since the first;
    - ``role``, ``text`` without quotes and attributions, and ``chat``, the turn in ChatML markup.

    Each quoted sentence points to the latest earlier message that said it. The parent is the message with the
    most quoted characters, the later one on a tie, provided it has ``min_share`` of that quote level. If the
    first level finds none, as when that message is lost, deeper levels are tried.

    A line of the writer's own that begins with ``>`` must be :func:`escaped`. A quote without letters or digits
    is matched by its other characters, and a blank one links to nothing. Texts lose their outer white space.

    A null text is empty and a null role is shown as ``user``. Rows without an id are left out,
    and of rows with the same id the one with the greatest text and role counts.
    """
    with ScratchSpace(messages.sparkSession) as workspace:
        parsed = workspace.keep(_parse_messages(messages))
        parsed = parsed.withColumn(
            "period", Ranges.of(parsed, "message_id").number(col("message_id"))
        )
        links = parsed.select("message_id", "period").join(
            _resolve_parents(parsed, min_share), "message_id", "left"
        )
        turns = _with_turn_numbers(_assign_threads(links, workspace.keep)).join(
            parsed.drop("period"), "message_id"
        )
        chat = format_string(
            "<|im_start|>%s\n%s<|im_end|>\n", coalesce("role", lit("user")), "text"
        )
        place = ("conversation_id", "turn", "message_id", "parent_id", "depth")
        return stored(turns.select(*place, "role", "text", chat.alias("chat")))


def escape_quote_markers(text: Column) -> Column:
    """``text`` with a backslash, as in Markdown, before each line's ``>`` that would otherwise start a quote."""
    return regexp_replace(text, rf"{_INDENT_PATTERN}(?=\\*+>)", r"$0\\")


def split_quote_blocks(text: Column) -> Column:
    """The runs of lines at one quote level, as structs of ``level`` and ``text``. Level 0 is the writer's own."""

    def line(raw: Column) -> Column:
        level = regexp_count(regexp_extract(raw, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        return struct(
            level.alias("level"),
            regexp_replace(raw, f"{_QUOTE_PREFIX_PATTERN}(?<=>) ?", "").alias("text"),
        )

    def without_attributions(lines: Column) -> Column:
        def stays(own: Column, at: Column) -> Column:
            next_line = get(lines, at + 1)
            is_gap = (trim(next_line["text"]) == "") & (
                next_line["level"] <= own["level"]
            )
            following = get(lines, at + when(is_gap, 2).otherwise(1))
            return ~(
                (coalesce(following["level"], lit(0)) > own["level"])
                & own["text"].rlike(_ATTRIBUTION_PATTERN)
            )

        return F.filter(lines, stays)

    def runs(lines: Column) -> Column:
        # No line holds a carriage return, so one can mark where the level changes.
        def marked(own: Column, at: Column) -> Column:
            continues = get(lines, at - 1)["level"] == own["level"]
            return concat(
                when(continues, "\n").otherwise(format_string("\r%d:", own["level"])),
                own["text"],
            )

        return array_remove(split(array_join(transform(lines, marked), ""), "\r"), "")

    def block(run: Column) -> Column:
        return let(
            split(run, ":", 2),
            lambda p: struct(p[0].cast("int").alias("level"), p[1].alias("text")),
        )

    lines = transform(split(coalesce(text, lit("")), r"\r\n|\r|\n"), line)
    return transform(let(let(lines, without_attributions), runs), block)


def _hash_sentences(block: Column) -> Column:
    """The ``level``, hash and ``size`` of a block's sentences, of which only letters and digits count if any."""

    def passage(sentence: Column) -> Column:
        hashed = xxhash64(sentence).alias("passage")
        size = length(sentence).alias("size")
        return struct(block["level"].alias("level"), hashed, size)

    sentences = split(lower(block["text"]), _SENTENCE_BREAK_PATTERN)
    bare = transform(
        sentences, lambda sentence: regexp_replace(sentence, r"[^\p{L}\p{N}]+", "")
    )
    signs = array(regexp_replace(block["text"], r"\s+", ""))
    spelled = when(block["text"].rlike(r"[\p{L}\p{N}]"), bare).otherwise(signs)
    return transform(array_distinct(array_remove(spelled, "")), passage)


def _parse_messages(messages: DataFrame) -> DataFrame:
    def parse(blocks: Column) -> Column:
        own = array_join(
            F.filter(blocks, lambda block: block["level"] == 0)["text"], "\n"
        )
        own = regexp_replace(own, rf"{_INDENT_PATTERN}\\(?=\\*+>)", "$1")
        passages = flatten(transform(blocks, _hash_sentences))
        return struct(
            btrim(own, lit(" \t\n")).alias("text"), passages.alias("passages")
        )

    rows = messages.where("message_id IS NOT NULL").selectExpr(
        "bigint(message_id) AS message_id", "role", "text"
    )
    single = aggregate_by(rows, ["message_id"], chosen="max(struct(text, role))")
    parts = inline(transform(array(split_quote_blocks(col("chosen.text"))), parse))
    return single.select("message_id", "chosen.role", parts)


def _resolve_parents(parsed: DataFrame, min_share: float) -> DataFrame:
    """``message_id`` and ``parent_id`` of the messages whose quotes lead to an original."""
    quotes = _match_quote_sources(
        parsed.select("message_id", "period", inline("passages"))
    )
    votes = aggregate_by(
        quotes.repartition("message_id"),
        ["message_id", "level", "original"],
        quoted="sum(size)",
    )
    levels = aggregate_by(
        votes,
        ["message_id", "level"],
        best="max(struct(quoted, original)) FILTER (WHERE original IS NOT NULL)",
        quoted="sum(quoted)",
    )
    linked = levels.where(col("best.quoted") >= min_share * col("quoted"))
    return aggregate_by(
        linked, ["message_id"], parent_id="min_by(best.original, level)"
    )


def _match_quote_sources(passages: DataFrame) -> DataFrame:
    """The quoted passages, each with the latest earlier message that has it as its own text, if any.

    A common sentence is never paired with all who said it, nor are its uses sorted in one task: they are
    sorted per period, and each period inherits the last original of those before it.
    """
    uses = derive_columns(passages, author="if(level = 0, message_id, NULL)")
    per_period = aggregate_by(uses, ["passage", "period"], author="max(author)")
    earlier = (
        Window.partitionBy("passage")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inherited = per_period.withColumn("author", F.max("author").over(earlier)).where(
        "author IS NOT NULL"
    )

    everything = uses.unionByName(
        derive_columns(inherited, message_id="author", level="0"),
        allowMissingColumns=True,
    )
    order = Window.partitionBy("passage", "period").orderBy("message_id", desc("level"))
    latest = F.max("author").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return everything.withColumn("original", latest).where("level > 0")


def _assign_threads(links: DataFrame, keep: Materializer) -> DataFrame:
    """Add ``conversation_id`` and ``depth``. Each pass doubles how far up a message has looked."""
    ancestor = "coalesce(parent_id, message_id)"
    pending = keep(
        derive_columns(
            links,
            conversation_id=ancestor,
            depth="nvl2(parent_id, 1L, 0L)",
            rooted="depth = 0",
        )
    )
    settled = pending.where("rooted")
    while not (pending := pending.where("NOT rooted")).isEmpty():
        ancestors = settled.unionByName(pending).selectExpr(
            "message_id AS conversation_id",
            "struct(conversation_id, depth, rooted) AS above",
        )
        climb = {
            "conversation_id": "above.conversation_id",
            "depth": "depth + above.depth",
            "rooted": "above.rooted",
        }
        pending = keep(
            derive_columns(
                lookup_join(pending, ancestors, ["conversation_id"]), **climb
            ).drop("above")
        )
        settled = settled.unionByName(pending.where("rooted"))
    return settled


def _with_turn_numbers(threads: DataFrame) -> DataFrame:
    """Add ``turn``, counting period by period so that no task holds a whole conversation."""
    stretch = ["conversation_id", "period"]
    sizes = aggregate_by(threads, stretch, turns="count(*)")
    starts = derive_columns(
        sizes,
        first_turn="sum(turns) OVER (PARTITION BY conversation_id ORDER BY period) - turns",
    )
    within = "row_number() OVER (PARTITION BY conversation_id, period ORDER BY message_id) - 1"
    return derive_columns(threads.join(starts, stretch), turn=f"first_turn + {within}")
