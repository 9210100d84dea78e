"""Finding and redacting credentials, in built-in functions only.

A rule is tried only on the documents that a trigram index cannot rule out. A rule without a mandatory
trigram is tried on all of them. Only the candidates' texts take part in a join, and the others are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    inline,
    length,
    lit,
    regexp_extract,
    struct,
    when,
)

from priceloom.llm.support.cluster import stored
from priceloom.llm.support.documents import split_by_bloom_filter, texts
from priceloom.llm.support.expressions import let
from priceloom.llm.support.spans import (
    RegexRule,
    sort_spans,
    empty_spans,
    replace_spans,
)
from priceloom.llm.trigrams import (
    find_candidate_documents,
    build_trigram_postings,
    build_trigram_query,
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Values assigned to a telling name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    RegexRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 12,
    ),
    RegexRule("access", "AKIA[A-Z0-9]{14,}"),
    RegexRule("hex", "[0-9a-f]{16,}"),
)
# Credentials whose published formats give them away.
FORMAT_RULES = (
    RegexRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{11,31}-----)?",
    ),
    RegexRule("github", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    RegexRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    RegexRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    RegexRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    RegexRule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[RegexRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """``doc_id`` and ``spans`` of every row, repeated ones too; by start, and then in the order of ``rules``.

    ``postings`` may be a stored :func:`trigram_postings` of these documents. A text without secrets,
    such as an empty one, has no spans.
    """
    return _with_spans(texts(documents), rules, postings).select("doc_id", "spans")


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[RegexRule] = RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Every row with ``placeholder`` in place of each secret. Other texts, null ones too, stay as they are."""
    # All other columns travel inside one struct, where their names cannot clash with those used here.
    others = struct("*").withField("text", col("text").isNotNull())
    scanned = _with_spans(
        texts(documents.select("doc_id", "text", others.alias("others")), "others"),
        rules,
        None,
    )
    redacted = let(
        col("spans"),
        lambda spans: replace_spans(col("text"), spans, lambda _: lit(placeholder)),
    )
    had_text = col("others.text")
    return scanned.select(
        inline(array(col("others").withField("text", when(had_text, redacted))))
    )


def _with_spans(
    rows: DataFrame, rules: Sequence[RegexRule], postings: DataFrame | None
) -> DataFrame:
    queries = {
        str(place): query
        for place, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    if queries:
        if postings is None:
            postings = build_trigram_postings(
                rows, set().union(*(query.trigrams() for query in queries.values()))
            )
        chosen = stored(find_candidate_documents(postings, queries))
        suspects, others = split_by_bloom_filter(rows, chosen)
        rows = suspects.join(chosen, "doc_id", "left").unionByName(
            others, allowMissingColumns=True
        )

    def verified(name: str, rule: RegexRule) -> Column:
        spans = rule.spans(col("text"))
        return (
            when(array_contains("satisfied", name), spans).otherwise(empty_spans())
            if name in queries
            else spans
        )

    found = concat(
        empty_spans(), *(verified(str(place), rule) for place, rule in enumerate(rules))
    )
    return rows.withColumn("spans", sort_spans(found, [rule.kind for rule in rules]))
