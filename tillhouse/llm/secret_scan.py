"""Detect secrets in text, using fixed formats and a model of token randomness.

Two character-level Markov chains, one for random strings and one for ordinary identifiers, are
trained on labelled samples. A long token is flagged as a secret if its log-likelihood ratio
strongly favors the random model. This detects keys from any vendor, regardless of prefix.

Only native DataFrame operations are used; no Python runs on the executors.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    explode,
    explode_outer,
    get,
    greatest,
    initcap,
    instr,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from tillhouse.llm.spans import SpanRule, merge_sorted_spans, bind_once

RANDOM_KIND = "random"
ALPHABET = string.ascii_letters + string.digits + "+/_-"

# State 0 represents both the start of a token and any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
# Interpolation weight of the unigram distribution, so that no transition has zero probability.
_SMOOTHING = 0.1
_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)

SECRET_FORMAT_RULES = (
    SpanRule(
        "assign",
        _ASSIGNMENT_PATTERN + r"[A-Za-z0-9+/_.=-]+",
        lambda value: length(regexp_replace(value, "^" + _ASSIGNMENT_PATTERN, "")) >= 6,
    ),
    SpanRule("access", r"AKIA[A-Z0-9]{16,}"),
    SpanRule("hex", r"[0-9a-f]{24,}"),
)

# Common words in source code identifiers. They supplement corpora that contain little code.
CODE_WORDS = (
    """abstract access account action adapter address application array attribute
    authentication base buffer builder button cache callback check class client column command
    component config connection container content context controller count create current data
    database default delete directory display document element enable environment error event
    exception execute factory field file filter format function get global group handler header
    helper image implementation index initialize input instance interface item java json key length
    library line list listener load local log manager map max message method min model module name
    network node number object option output package page parameter parse path pool process
    project property provider proxy query queue read remove repository request resource response
    result row server service session set size source start state status stream string system table
    task template test thread timeout transaction type update user util validate value version view
    window write""".split()
)


@dataclass(frozen=True)
class RandomnessModel:
    """The log2 likelihood ratio, random over ordinary, of each character transition."""

    log_ratios: tuple[float, ...]

    def bits(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio. Above 0 it is more likely random than ordinary."""
        serialized_ratios = ",".join(f"{ratio:.4f}" for ratio in self.log_ratios)
        ratio_table = split(lit(serialized_ratios), ",").cast("array<double>")
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, transition: acc + ratio_table[transition],
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to all `samples` (value, is_random).

    Only the transition counts, two 67 x 67 matrices, are collected to the driver. Rows with a null
    are ignored. If either class has no samples, all ratios are 0 and the model detects nothing.
    """
    transitions_df = samples.select(
        "is_random", explode_outer(_encode_transitions(col("value"))).alias("step")
    )
    count_rows = transitions_df.groupBy("is_random", "step").count().dropna().collect()
    random_counts, ordinary_counts = (
        Counter(
            {
                transition: count
                for is_random, transition, count in count_rows
                if is_random == label
            }
        )
        for label in (True, False)
    )
    if not random_counts or not ordinary_counts:
        return RandomnessModel((0.0,) * _NUM_STATES**2)
    prob_pairs = zip(
        _estimate_transition_probs(random_counts),
        _estimate_transition_probs(ordinary_counts),
    )
    return RandomnessModel(
        tuple(math.log2(p_random / p_ordinary) for p_random, p_ordinary in prob_pairs)
    )


def generate_labelled_samples(docs: DataFrame, max_samples: int = 20_000) -> DataFrame:
    """Generate synthetic training samples (value, is_random) for when no labelled data exists.

    Ordinary identifiers are three-word phrases in common naming conventions. The phrases come from
    `CODE_WORDS` and from at most `max_samples` texts of `docs`, sampled by hash, so that long words
    in the corpus's own languages count as ordinary. Random strings are digests of the same phrases
    in common encodings.
    """
    sample_rate = min(1.0, 1.2 * max_samples / max(docs.count(), 1))
    sample_hash = xxhash64("text")
    text_phrases = regexp_extract_all("text", lit(r"\b[a-z]++ [a-z]++ [a-z]++\b"), 0)
    corpus_phrases_df = (
        docs.where(pmod(sample_hash, lit(2**40)) < sample_rate * 2**40)
        .select(
            sample_hash.alias("draw"),
            bind_once(
                text_phrases, lambda phrases: _pick_element(phrases, sample_hash)
            ).alias("phrase"),
        )
        .distinct()
        .orderBy("draw")
        .limit(max_samples)
    )
    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    code_phrase = concat_ws(
        " ", *(_pick_element(vocabulary, F.hash("id", lit(i))) for i in range(3))
    )
    code_phrases_df = docs.sparkSession.range(0, 30 * len(CODE_WORDS), 1, 1).select(
        xxhash64("id").alias("draw"), code_phrase.alias("phrase")
    )
    phrase, sample_hash = col("phrase"), col("draw")
    samples_by_label = create_map(
        lit(False),
        _generate_identifiers(phrase, sample_hash),
        lit(True),
        _generate_random_strings(phrase),
    )
    return (
        corpus_phrases_df.union(code_phrases_df)
        .dropna()
        .select(explode_outer(samples_by_label).alias("is_random", "values"))
        .select(explode("values").alias("value"), "is_random")
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_bits_per_char: float = 0.75,
) -> DataFrame:
    """Add a `spans` column to `docs` locating the secrets in each full `text`.

    Span kinds are assign (a value assigned to a name such as `password`), access (a cloud access
    key), hex, and random (a token of at least `min_length` characters from `ALPHABET` that contains
    a letter and scores at least `min_bits_per_char`). Spans are sorted by start, then by kind in
    that order. Kinds are detected independently, so their spans may overlap.

    A null or empty text has no spans. Rows are processed independently, without a shuffle.
    """

    def looks_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (
            model.bits(token) >= min_bits_per_char * length(token)
        )

    model_rule = SpanRule(
        RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{min_length},}}", looks_random
    )
    spans = merge_sorted_spans(
        *(rule.spans(col("text")) for rule in (*SECRET_FORMAT_RULES, model_rule))
    )
    return docs.withColumn("spans", spans)


def _encode_transitions(token: Column) -> Column:
    """Encode a token as an array of state transition indices, one per character."""
    states = transform(split(token, ""), lambda char: instr(lit(ALPHABET), char))

    def to_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return when(token == "", array()).otherwise(bind_once(states, to_transitions))


def _estimate_transition_probs(counts: Counter) -> list[float]:
    """Estimate each transition's probability, smoothed towards the unigram distribution."""
    outgoing_counts = Counter()
    incoming_counts = Counter(range(_NUM_STATES))
    for transition, count in counts.items():
        outgoing_counts[transition // _NUM_STATES] += count
        incoming_counts[transition % _NUM_STATES] += count
    unigram_probs = {
        state: count / incoming_counts.total()
        for state, count in incoming_counts.items()
    }

    def estimate_prob(transition: int) -> float:
        prev_state, next_state = divmod(transition, _NUM_STATES)
        bigram_prob = (counts[transition] + unigram_probs[next_state]) / (
            outgoing_counts[prev_state] + 1
        )
        return (1 - _SMOOTHING) * bigram_prob + _SMOOTHING * unigram_probs[next_state]

    return [estimate_prob(transition) for transition in range(_NUM_STATES**2)]


def _pick_element(choices: Column, sample_hash: Column) -> Column:
    return get(choices, pmod(sample_hash, greatest(size(choices), lit(1))).cast("int"))


def _generate_identifiers(phrase: Column, sample_hash: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    numeric_suffix = pmod(sample_hash, lit(10**8)).cast("string")
    return array(
        join_words(phrase, ""),
        join_words(phrase, "_"),
        join_words(phrase, "/"),
        join_words(upper(phrase), "_"),
        join_words(initcap(phrase), ""),
        concat_ws("-", join_words(phrase, "-"), numeric_suffix),
    )


def _generate_random_strings(phrase: Column) -> Column:
    hex_digest = sha2(phrase, 256)
    base64 = left(F.base64(unhex(hex_digest)), lit(40))
    base36 = concat(
        *(conv(substring(hex_digest, start, 15), 16, 36) for start in (1, 16))
    )
    return array(
        left(hex_digest, lit(24)),
        upper(right(hex_digest, lit(24))),
        base64,
        translate(reverse(base64), "+/", "-_"),
        base36,
        lower(base36),
    )
