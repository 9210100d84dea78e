"""Finding personal data by its form and by the words around it, in built-in functions only.

Well-formed addresses and numbers are the seeds. The words next to them become patterns, such as
``call me _``. Patterns and identifiers form a graph, and confidence flows back and forth through it: a pattern
is as good as the identifiers it holds, and an unknown identifier as good as its best pattern (Agichtein and
Gravano, "Snowball", 2000). What one pass discovers supports new patterns in the next, until nothing changes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.llm.support.cluster import ScratchSpace, stored
from priceloom.llm.support.documents import texts
from priceloom.llm.support.expressions import let
from priceloom.llm.support.spans import (
    RegexRule,
    slice_code_points,
    sort_spans,
    empty_spans,
    replace_spans,
    to_fixed_width,
    span,
)
from priceloom.storage.scratch import Materializer

_CONTEXT_CHARS = 48
# Confidences are whole numbers up to this, so that their sums are exact and they can rise only so often.
_MAX_CONFIDENCE = 1000


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: part.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return when(doubled > 9, doubled - 9).otherwise(doubled)

    luhn = aggregate(
        transform(split(reverse(_extract_digits(match)), ""), worth),
        lit(0),
        lambda a, b: a + b,
    )
    return F.length(_extract_digits(match)).between(14, 19) & (luhn % 10 == 0)


# The guards in front and the possessive repeats change no match. They keep long runs from taking
# quadratic time or exhausting the stack.
SEED_RULES = (
    RegexRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    RegexRule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    RegexRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    RegexRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
    ),
)
# What might be an identifier: groups of digits, or a word that holds four digits or an at sign.
CANDIDATE_RULE = RegexRule(
    "unknown",
    r"(?<![\w@])(?:\(?[0-9]++(?:[ ()./-]{1,2}[0-9]++)++(?![\w@])|\w++(?:[@.+/-]\w++)++|[A-Za-z_]*+[0-9]\w*+)",
    lambda match: (F.length(match) >= 6)
    & (match.contains("@") | (F.length(_extract_digits(match)) >= 4)),
)


@dataclass(frozen=True)
class BootstrapConfig:
    """How readily patterns are believed.

    A pattern's confidence in a kind is the confidence of its identifiers of that kind, divided by its known
    identifiers plus ``unknown_weight`` for each unknown one plus ``doubt``. With the defaults, five seeds
    vouch for one unknown identifier.
    """

    min_confidence: float = 0.8
    unknown_weight: float = 0.2
    doubt: float = 1.0


def find_personal_data(
    documents: DataFrame,
    seeds: Sequence[RegexRule] = SEED_RULES,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """``doc_id``, ``seed_spans`` and all ``spans`` of every row, repeated ones too.

    Spans are ordered by start and then as ``seeds`` are. A discovered span overlaps no seed, and is named
    after the seeds behind it, such as ``likely_phone``; of two equally likely kinds the last in the alphabet wins.
    An identifier supports a pattern once, however often the two occur together, so copies add no confidence.
    """
    kinds = [rule.kind for rule in seeds]
    marked = stored(_extract_seeds_and_mentions(documents, seeds))
    mentions = marked.select("doc_id", "text_hash", inline("mentions"))
    with ScratchSpace(documents.sparkSession) as workspace:
        discovered = stored(_discover_identifiers(mentions, bootstrap, workspace.keep))

    found = lookup_join(
        mentions.where("NOT is_seed").drop("kind"), discovered, ["value"]
    )
    added = found.groupBy("doc_id", "text_hash").agg(
        collect_set(
            span(col("start"), col("end"), concat(lit("likely_"), "kind"))
        ).alias("added")
    )
    spans = sort_spans(concat("seed_spans", coalesce("added", empty_spans())), kinds)
    return marked.join(added, ["doc_id", "text_hash"], "left").select(
        "doc_id", "seed_spans", spans.alias("spans")
    )


def _extract_seeds_and_mentions(
    documents: DataFrame, seeds: Sequence[RegexRule]
) -> DataFrame:
    """Each text reduced to its seeds and to its mentions of identifiers. Nothing later reads the texts."""
    text = col("text")

    def mentions(spans: Column, is_seed: bool) -> Column:
        def describe(wide: Column, own: Column) -> Column:
            start, end = own["start"], own["end"]
            patterns = _context_patterns(
                slice_code_points(wide, start - _CONTEXT_CHARS, start),
                slice_code_points(wide, end, end + _CONTEXT_CHARS),
            )
            described = own.withField(
                "value", lower(slice_code_points(wide, start, end))
            ).withField("patterns", patterns)
            return described.withField("is_seed", lit(is_seed))

        def describe_all(found: Column) -> Column:
            wide_text = when(size(found) > 0, to_fixed_width(text))
            return let(
                wide_text,
                lambda wide: transform(found, lambda own: describe(wide, own)),
            )

        return let(spans, describe_all)

    def mark(seed_spans: Column) -> Column:
        blanked = replace_spans(
            text, seed_spans, lambda length: repeat(lit("\n"), length)
        )
        both = concat(
            mentions(seed_spans, True),
            mentions(let(blanked, CANDIDATE_RULE.spans), False),
        )
        return struct(seed_spans.alias("seed_spans"), both.alias("mentions"))

    seed_spans = sort_spans(
        concat(*(rule.spans(text) for rule in seeds)), [rule.kind for rule in seeds]
    )
    marks = inline(transform(array(seed_spans), mark))
    return texts(documents).select("doc_id", xxhash64("text").alias("text_hash"), marks)


def _context_patterns(before: Column, after: Column) -> Column:
    """The word before, the two words before, the two after, and one on each side, as far as they exist."""

    def around(left: Column, right: Column) -> Column:
        last = try_element_at(left, lit(-1))
        next_to_last = try_element_at(left, lit(-2))
        first = get(right, 0)
        second = get(right, 1)
        space = lit(" ")
        patterns = array(
            concat(last, lit(" _")),
            concat(next_to_last, space, last, lit(" _")),
            concat(lit("_ "), first, space, second),
            concat(last, lit(" _ "), first),
        )
        return F.filter(patterns, isnotnull)

    def words(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)

    return let(
        words(before), lambda left: let(words(after), lambda right: around(left, right))
    )


def _discover_identifiers(
    mentions: DataFrame, bootstrap: BootstrapConfig, keep: Materializer
) -> DataFrame:
    """``value``, ``kind`` and ``confidence`` of the unknown identifiers that trusted patterns hold.

    An identifier keeps the best standing that it has had. The passes therefore come to an end by themselves,
    however many steps lie between a seed and the last identifier.
    """
    uses = mentions.selectExpr(
        "value", "if(is_seed, kind, NULL) AS seed_kind", "explode(patterns) AS pattern"
    )
    edges = keep(uses.distinct())
    unknown = edges.where("seed_kind IS NULL").select("pattern", "value")
    seeded = edges.where("seed_kind IS NOT NULL")
    seeded = seeded.selectExpr(
        "pattern", "seed_kind AS kind", f"{_MAX_CONFIDENCE}L AS confidence"
    )

    discovered = unknown.selectExpr("value", "'' AS kind", "0L AS confidence").where(
        "false"
    )
    while True:
        guessed = lookup_join(unknown, discovered, ["value"], "left").drop("value")
        offers = lookup_join(
            unknown,
            _find_trusted_patterns(seeded.unionByName(guessed), bootstrap),
            ["pattern"],
        )
        both = union_by_name(
            [
                derive_columns(offers, is_old="false"),
                derive_columns(discovered, is_old="true"),
            ]
        )
        best = keep(
            aggregate_by(
                both, ["value"], best="max(struct(confidence, kind, is_old))"
            ).select("value", "best.*")
        )
        discovered = best.drop("is_old")
        if best.where("NOT is_old").isEmpty():
            return discovered


def _find_trusted_patterns(
    evidence: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """``pattern``, ``kind`` and ``confidence``, from one row per identifier of each pattern.

    An identifier is known to the extent of its confidence and unknown for the rest.
    """
    by_kind = aggregate_by(
        evidence,
        ["pattern", "kind"],
        support="coalesce(sum(confidence), 0)",
        held="count(*)",
    )
    totals = aggregate_by(
        by_kind,
        ["pattern"],
        best="max(struct(support, kind))",
        known="sum(support)",
        held="sum(held)",
    )
    against = f"known + {bootstrap.unknown_weight}D * ({_MAX_CONFIDENCE} * held - known) + {_MAX_CONFIDENCE * bootstrap.doubt}D"
    scored = derive_columns(
        totals, confidence=f"floor({_MAX_CONFIDENCE} * best.support / ({against}))"
    )
    trusted = scored.where(
        col("confidence") >= _MAX_CONFIDENCE * bootstrap.min_confidence
    )
    return trusted.select("pattern", "best.kind", "confidence")
