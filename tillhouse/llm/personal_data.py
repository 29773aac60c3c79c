"""Detect personal data (PII) in text, using fixed formats and identifiers discovered from context.

Email addresses, IP addresses, card numbers and phone numbers are matched by format. They also seed
a bootstrapping algorithm based on Agichtein and Gravano, "Snowball" (2000):

1. Every token that looks like an identifier is an instance. Its adjacent words, such as
   `reach me _`, are its patterns. Instances and patterns form a bipartite graph over the corpus.
2. A pattern's confidence is the mean confidence of its instances, where seeds have confidence 1.
3. The other instances of a trusted pattern inherit its confidence and propagate it to further
   patterns in the next iteration. All of their occurrences are then tagged.

Only native DataFrame operations are used; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    forall,
    format_string,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.frames import (
    DOCUMENT_KEY,
    pack_passthrough_columns,
    document_key_columns,
    checkpoint_to_disk,
)
from tillhouse.llm.spans import (
    SpanRule,
    merge_sorted_spans,
    bind_once,
    mask_spans,
    find_matches,
    span,
)
from tillhouse.plans.joins import lookup

DISCOVERED_KIND = "identifier"

_CONTEXT_CHARS = 80
_MAX_BROADCAST_PHRASES = 200_000
# Matches a phone number, digit groups, or a token of six or more characters containing a digit or @.
_CANDIDATE_PATTERN = (
    r"\+[0-9][ ().0-9-]{4,}[0-9]"
    r"|(?<![\w.%+@/-])(?:[0-9]{3,}+(?: [0-9]{2,}+(?![\w@-]))++"
    r"|(?=[A-Za-z_.%+/-]*+[0-9@])[\w.%+@/-]{5,}[A-Za-z0-9])"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        doubled = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
        digit_sums = transform(doubled, lambda x: when(x > 9, x - 9).otherwise(x))
        checksum = aggregate(digit_sums, lit(0), lambda acc, x: acc + x)
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return bind_once(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of matching characters.
FORMAT_RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanRule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    SpanRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    SpanRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and the number of confidence propagation `iterations`.

    A pattern needs at least `min_support` distinct trusted instances and `min_confidence`. Its
    phrase must also be adjacent to an instance in at least a `min_specificity` fraction of its
    corpus occurrences, which excludes common words like "the".
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.3


@dataclass(frozen=True)
class DiscoveryResult:
    """The output of identifier discovery.

    `patterns` has the pattern, support and confidence of each trusted pattern. `mentions` has
    doc_id, text_hash, start, end and confidence for each occurrence of a discovered identifier.
    """

    patterns: DataFrame
    mentions: DataFrame


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add a `spans` column to `docs` (doc_id, text) locating the personal data in each full text.

    Span kinds are email, ip, card, phone and identifier (for discovered values). Spans are sorted
    by start, then by kind in that order; spans of different kinds may overlap. A null or empty text
    has no spans. Rows with null or duplicate ids each get the spans of their own text, and
    duplicate texts do not increase a pattern's support.
    """
    discovered_df = checkpoint_to_disk(
        discover_identifiers(docs, bootstrap)
        .mentions.groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set(span(DISCOVERED_KIND, col("start"), col("end"))).alias(
                "discovered"
            )
        )
    )
    rule_spans = concat(*(rule.spans(col("text")) for rule in FORMAT_RULES))
    format_spans = (
        when(_may_contain_candidates(), rule_spans)
        .otherwise(array())
        .alias("formatted")
    )
    keyed_df = docs.select(
        pack_passthrough_columns(docs, "spans"), *document_key_columns(), format_spans
    )
    spans = merge_sorted_spans(col("formatted"), coalesce("discovered", array()))
    return lookup(keyed_df, discovered_df, DOCUMENT_KEY, match_nulls=True).select(
        "row.*", spans.alias("spans")
    )


def mask_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span found by `find_personal_data` with a placeholder such as `[EMAIL]`."""
    spans_df = find_personal_data(
        docs.select(pack_passthrough_columns(docs), "doc_id", "text"), bootstrap
    )
    masked_row = col("row").withField("text", mask_spans(col("text"), col("spans")))
    return spans_df.select(masked_row.alias("row")).select("row.*")


def discover_identifiers(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DiscoveryResult:
    """Learn trusted patterns from a corpus and use them to find identifiers with no fixed format."""
    if bootstrap.iterations < 1:
        raise ValueError("iterations must be at least 1")
    mentions_df = checkpoint_to_disk(_extract_mentions(docs))
    edges_df = checkpoint_to_disk(_build_pattern_graph(docs, mentions_df, bootstrap))
    scored_edges_df = edges_df.withColumn("confidence", when(col("is_seed"), 1.0))
    for _ in range(bootstrap.iterations):
        # Add one to the denominator so that low-support patterns cannot reach full confidence.
        patterns_df = (
            scored_edges_df.groupBy("pattern")
            .agg(
                count("confidence").alias("support"),
                (F.sum("confidence") / (count("*") + 1)).alias("confidence"),
            )
            .where(col("support") >= bootstrap.min_support)
            .where(F.round("confidence", 9) >= bootstrap.min_confidence)
        )
        instances_df = checkpoint_to_disk(
            lookup(edges_df.where(~col("is_seed")), patterns_df, "pattern", "inner")
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        if instances_df.isEmpty():
            break
        scored_edges_df = lookup(edges_df, instances_df, "instance").withColumn(
            "confidence", when(col("is_seed"), 1.0).otherwise(col("confidence"))
        )
    discovered_df = lookup(mentions_df, instances_df, "instance", "inner")
    return DiscoveryResult(
        patterns_df, discovered_df.select(*DOCUMENT_KEY, "start", "end", "confidence")
    )


def _may_contain_candidates() -> Column:
    return col("text").rlike("[0-9@]")


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per instance occurrence, hashing values to keep them out of scratch tables."""
    match = explode_outer(find_matches(col("text"), _CANDIDATE_PATTERN)).alias("match")
    value = col("match.value")
    return (
        docs.where(_may_contain_candidates())
        .select(*document_key_columns(), match)
        .where(col("match").isNotNull())
        .select(
            *DOCUMENT_KEY,
            "match.start",
            "match.end",
            xxhash64(value).alias("instance"),
            reduce(or_, (rule.accepts(value) for rule in FORMAT_RULES)).alias(
                "is_seed"
            ),
            reverse(_extract_words(right("match.before", lit(_CONTEXT_CHARS)))).alias(
                "before"
            ),
            _extract_words(left("match.after", lit(_CONTEXT_CHARS))).alias("after"),
        )
        .withColumn("contexts", _build_context_patterns(col("before"), col("after")))
        .drop("before", "after")
    )


def _build_context_patterns(words_before: Column, words_after: Column) -> Column:
    """Build patterns from the previous word, the previous two words and the next two words.

    Both word arrays must be ordered nearest first.
    """

    def build_context(template: str, phrase: Column) -> Column:
        pattern = format_string(template, phrase).alias("pattern")
        return when(phrase.isNotNull(), struct(pattern, phrase.alias("phrase")))

    space = lit(" ")
    return array_compact(
        array(
            build_context("%s _", get(words_before, 0)),
            build_context(
                "%s _", concat(get(words_before, 1), space, get(words_before, 0))
            ),
            build_context(
                "_ %s", concat(get(words_after, 0), space, get(words_after, 1))
            ),
        )
    )


def _build_pattern_graph(
    docs: DataFrame, mentions_df: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return distinct (pattern, instance, is_seed) edges, pruning patterns that cannot be trusted."""
    edges_df = (
        mentions_df.select("instance", "is_seed", inline("contexts"))
        .groupBy("pattern", "phrase", "instance", "is_seed")
        .count()
    )
    supported_df = checkpoint_to_disk(
        edges_df.groupBy("pattern", "phrase")
        .agg(count("*").alias("instances"), F.sum("count").alias("next_to_instance"))
        .where(col("instances") >= bootstrap.min_support)
    )
    specific_df = supported_df.join(
        _count_phrases(docs, supported_df.select("phrase")), "phrase"
    )
    specific_df = specific_df.where(
        col("next_to_instance") >= bootstrap.min_specificity * col("uses")
    )
    eligible_edges_df = lookup(
        edges_df, specific_df.select("pattern"), "pattern", "left_semi"
    )
    return eligible_edges_df.select("pattern", "instance", "is_seed")


def _count_phrases(docs: DataFrame, phrases_df: DataFrame) -> DataFrame:
    """Count the occurrences (`uses`) of each one- or two-word `phrase` across all documents.

    If `phrases_df` is too large to broadcast, every phrase in the corpus is counted.
    """
    bigram = concat(get("words", col("n") - 1), lit(" "), "word")
    occurrences_df = (
        docs.select(_extract_words(col("text")).alias("words"))
        .select("words", posexplode_outer("words").alias("n", "word"))
        .select(stack(lit(2), col("word"), bigram).alias("phrase"))
    )
    if phrases_df.count() <= _MAX_BROADCAST_PHRASES:
        occurrences_df = occurrences_df.join(
            broadcast(phrases_df), "phrase", "left_semi"
        )
    return occurrences_df.groupBy("phrase").agg(count("*").alias("uses"))
