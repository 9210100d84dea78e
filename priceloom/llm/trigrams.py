"""An inverted index of character trigrams, and extraction of the trigrams that a regular expression requires.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Postings are bitmaps over blocks of
64 document ids, so they can be intersected with bitwise operators, and the postings of a frequent trigram
are spread across tasks, which avoids skew.
"""

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    getbit,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
)

from priceloom.llm.support.documents import texts
from priceloom.llm.support.expressions import bit_mask, let

# A subpattern that matches more strings than this is no longer tracked as an exact set.
_MAX_EXACT_STRINGS = 16
# Java parses nested character classes, class intersections and these escapes differently from Python.
_JAVA_ONLY_SYNTAX = re.compile(r"\[[^\]]*(\[|&&)|\\[vN]")


@dataclass(frozen=True)
class Query:
    """A boolean query over a text's lowercase trigrams: the AND of ``terms`` if ``needs_all``, otherwise their OR."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def members(self, get_bitmap: Callable[[str], Column]) -> Column:
        """Return the bitmap of documents that satisfy the query, given a lookup for each trigram's bitmap."""
        terms = sorted(self.terms, key=repr)
        bitmaps = (
            get_bitmap(term) if isinstance(term, str) else term.members(get_bitmap)
            for term in terms
        )
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


def build_trigram_query(pattern: str) -> Query | None:
    """Return a query that every text matching ``pattern`` satisfies, or None if no required trigram can be derived."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return None
    try:
        nodes = parser.parse(pattern)
    except re.error:
        return None
    return _to_query(_analyze_sequence(nodes))


def build_trigram_postings(
    documents: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build the index: a ``members`` bitmap per ``trigram`` and ``block``, with bit ``doc_id`` mod 64 set per match.

    The full index can be stored and reused for any future rule. If the rules are known up front,
    pass ``vocabulary`` to index only the trigrams they reference.
    """

    def extract_trigrams(text: Column) -> Column:
        if vocabulary is None:
            return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))
        return F.filter(
            array(*map(lit, sorted(vocabulary))), lambda trigram: text.contains(trigram)
        )

    trigrams_df = texts(documents).select(
        "doc_id", explode(let(lower("text"), extract_trigrams)).alias("trigram")
    )
    by_block = trigrams_df.groupBy("trigram", shiftright("doc_id", 6).alias("block"))
    return by_block.agg(bit_or(bit_mask(col("doc_id").bitwiseAND(63))).alias("members"))


def find_candidate_documents(
    postings: DataFrame, queries: Mapping[str, Query]
) -> DataFrame:
    """Return the ``doc_id`` of each document that satisfies any query, with those queries' names in ``satisfied``."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings_map = map_from_entries(collect_list(struct("trigram", "members")))
    blocks_df = (
        postings.where(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings_map.alias("postings"))
    )

    def get_bitmap(trigram: str) -> Column:
        return coalesce(col("postings")[trigram], lit(0))

    results = [
        struct(lit(name).alias("name"), q.members(get_bitmap).alias("members"))
        for name, q in queries.items()
    ]
    results_df = blocks_df.select("block", array(*results).alias("outcomes"))
    slots_df = results_df.withColumn("slot", explode(sequence(lit(0), lit(63))))
    satisfied = F.filter(
        "outcomes", lambda result: getbit(result["members"], col("slot")) == 1
    )["name"]
    candidates_df = slots_df.select(
        (shiftleft("block", 6) + col("slot")).alias("doc_id"),
        satisfied.alias("satisfied"),
    )
    return candidates_df.where(size("satisfied") > 0)


# Analysis result for a subpattern: the exact set of strings it matches, a trigram query, or None if unconstrained.
type _Known = set[str] | Query | None


def _analyze_sequence(parts: Iterable[tuple]) -> _Known:
    """Expand consecutive nodes into exact strings while the set stays small, and AND the resulting segments."""
    segments: list[_Known] = []
    exact_strings = {""}
    for known in (_analyze_node(*part) for part in parts):
        if not isinstance(known, set):
            segments += [exact_strings, known]
            exact_strings = {""}
        elif len(exact_strings) * len(known) > _MAX_EXACT_STRINGS:
            segments.append(exact_strings)
            exact_strings = known
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in known
            }
    return (
        _combine_terms(True, map(_to_query, [*segments, exact_strings]))
        if segments
        else exact_strings
    )


def _analyze_node(opcode: int, argument) -> _Known:
    match opcode:
        case syntax.LITERAL:
            # Lowercasing a non-ASCII letter can depend on the surrounding characters.
            return {chr(argument).lower()} if argument < 128 else None
        case syntax.RANGE:
            low, high = argument
            return (
                _analyze_alternation(
                    _analyze_node(syntax.LITERAL, code) for code in range(low, high + 1)
                )
                if high < 128
                else None
            )
        case syntax.IN:
            return _analyze_alternation(_analyze_node(*member) for member in argument)
        case syntax.BRANCH:
            return _analyze_alternation(map(_analyze_sequence, argument[1]))
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if max_count == 1:
                return (
                    _analyze_sequence(body)
                    if min_count
                    else _analyze_alternation([_analyze_sequence(body), {""}])
                )
            return _to_query(_analyze_sequence(list(body) * min(min_count, 3)))
    return None


def _analyze_alternation(alternatives: Iterable[_Known]) -> _Known:
    alternatives = list(alternatives)
    if all(isinstance(known, set) for known in alternatives):
        exact_strings = set().union(*alternatives)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _combine_terms(False, map(_to_query, alternatives))


def _to_query(known: _Known) -> Query | None:
    if not isinstance(known, set):
        return known
    return _combine_terms(
        False,
        (
            _combine_terms(True, (literal[i : i + 3] for i in range(len(literal) - 2)))
            for literal in known
        ),
    )


def _combine_terms(
    needs_all: bool, terms: Iterable[Query | str | None]
) -> Query | None:
    """Combine terms with AND if ``needs_all``, otherwise with OR. None is treated as always true."""
    terms = frozenset(terms)
    if None in terms and not needs_all:
        return None
    terms -= {None}
    if len(terms) == 1 and isinstance(only_term := next(iter(terms)), Query):
        return only_term
    return Query(needs_all, terms) if terms else None
