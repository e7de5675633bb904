"""Infer the intent of unrecognized messages from follow-up requests in the same chat.

Users who get the fallback reply often retry until the bot understands. A known phrase sent soon
after in the same chat therefore counts as a vote for the intended phrase. Each chat contributes
at most one vote per (message, phrase) pair.

Typos are matched by edit distance, with votes breaking ties. For paraphrased questions, the votes
train a naive Bayes model on unigrams and bigrams. The model learns abbreviations and nicknames,
so it also generalizes to unseen texts.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    bitwise_not,
    call_function,
    col,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    expr,
    floor,
    lit,
    log,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tidemark.functions.text import loose_form
from tidemark.functions.time import to_micros, micros_between
from tidemark.operators.joins import lookup_join
from tidemark.operators.ordering import (
    RunningLast,
    WindowOrdering,
    add_running_aggregates,
)
from tidemark.plans.chat.answers import route_by_exact_match
from tidemark.storage import materialize, tidies_up

# Maximum delay between a message and its follow-up. Later phrases are treated as new questions.
FOLLOW_UP_WINDOW = timedelta(minutes=2)

# Each edit between a message and a phrase divides the pair's vote weight by this factor.
EDIT_PENALTY = 8.0

# The maximum edit distance for a typo is a base allowance plus a per-character allowance.
TYPO_BASE_EDITS = 1.5
TYPO_EDITS_PER_CHARACTER = 0.15

# Smoothing pseudo-count per term, split across phrases according to the overall vote distribution.
PRIOR_VOTES = 10

# Keep a term only if its votes differ from that distribution by this many standard deviations.
MIN_SIGNIFICANCE = 5


def find_follow_up_phrases(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each unrecognized message with its chat's follow-up ``phrase``, or null if none."""
    is_known = col("phrase").isNotNull()
    routed_df = route_by_exact_match(requests.dropna(subset="content"), rules).select(
        "chat_id",
        "ts",
        bitwise_not("seq").alias("newest_first"),
        when(~is_known, col("content")).alias("content"),
        when(is_known, struct("phrase", "ts")).alias("next"),
    )
    reverse_ordering = WindowOrdering.of(
        routed_df, ["newest_first"], ["chat_id"], has_copies=True
    )
    follow_ups = add_running_aggregates(
        routed_df, reverse_ordering, next=RunningLast(col("next"))
    ).dropna(subset="content")
    is_within_window = micros_between(col("ts"), col("next.ts")) <= to_micros(
        FOLLOW_UP_WINDOW
    )
    phrase = when(is_within_window, col("next.phrase")).alias("phrase")
    return follow_ups.select("chat_id", "content", phrase)


def suggest_by_edit_distance(
    texts: DataFrame, votes: DataFrame, rules: DataFrame
) -> DataFrame:
    """Suggest a ``phrase`` and ``confidence`` for each ``content`` that is a typo of one phrase.

    Case, spacing and question marks are ignored. The length difference is a lower bound on edit
    distance, so each phrase is compared only with texts whose length could allow a match.
    """
    normalized_text = loose_form(col("content"))
    length = col("length")
    normalized_phrase = loose_form(col("phrase"))
    max_edits = length * TYPO_EDITS_PER_CHARACTER + TYPO_BASE_EDITS
    max_length = floor(
        (F.length(normalized_phrase) + TYPO_BASE_EDITS) / (1 - TYPO_EDITS_PER_CHARACTER)
    ).cast("int")
    phrase_lengths = rules.select(
        "phrase", explode(sequence(lit(0), max_length)).alias("length")
    )
    candidates = phrase_lengths.filter(
        F.length(normalized_phrase) - length <= max_edits
    )
    matches = (
        lookup_join(
            texts.select("content", F.length(normalized_text).alias("length")),
            candidates,
            ["length"],
        )
        .withColumn(
            "edits",
            call_function(
                "levenshtein", normalized_text, normalized_phrase, max_edits.cast("int")
            ),
        )
        .filter("edits >= 0")
        .join(votes, ["content", "phrase"], "left")
    )
    # The baseline score of 0 represents a phrase with no votes at the edit distance threshold.
    score = log1p(zeroifnull("votes")) + (max_edits - col("edits")) * math.log(
        EDIT_PENALTY
    )
    return _select_majority_phrases(matches.withColumn("score", score), rival=0.0)


def suggest_by_terms(texts: DataFrame, votes: DataFrame) -> DataFrame:
    """Suggest a ``phrase`` and ``confidence`` for each ``content`` whose terms favor one phrase."""
    total_votes, num_phrases = votes.agg(
        F.sum("votes"), count_distinct("phrase")
    ).first()
    priors = votes.groupBy("phrase").agg(
        (F.sum("votes") / lit(total_votes)).alias("share")
    )
    term_counts = (
        votes.select("*", _explode_terms())
        .groupBy("term", "phrase")
        .agg(F.sum("votes").alias("n"))
    )

    # Each term has at most one row per rule, which bounds the window partition size.
    # The "surprise" column is the term's G-test statistic.
    n = col("n")
    prior = col("share")
    term_window = Window.partitionBy("term")
    g_statistic = F.sum(2 * n * log(n / col("expected"))).over(term_window)
    weights = (
        lookup_join(term_counts, priors, ["phrase"], like=votes)
        .withColumn("expected", F.sum(n).over(term_window) * prior)
        .withColumn("surprise", g_statistic)
        .filter(
            col("surprise")
            > num_phrases + MIN_SIGNIFICANCE * math.sqrt(2 * num_phrases)
        )
        .select(
            "term", "phrase", "share", log1p(n / (PRIOR_VOTES * prior)).alias("weight")
        )
    )
    scored_df = (
        lookup_join(
            texts.select("content", _explode_terms()), materialize(weights), ["term"]
        )
        .groupBy("content", "phrase")
        .agg((log(F.max("share")) + F.sum("weight")).alias("score"))
    )
    return _select_majority_phrases(scored_df)


def _explode_terms() -> Column:
    """Explode ``content`` into one row per distinct unigram and bigram."""
    words = regexp_extract_all(lower("content"), lit(r"[^\s?!.,:;]+"), 0)
    next_words = F.slice(words, 2, size(words))
    bigrams = zip_with(words, next_words, lambda a, b: concat(a, lit(" "), b))
    return explode(array_union(words, array_compact(bigrams))).alias("term")


def _select_majority_phrases(
    scored_df: DataFrame, rival: float = -math.inf
) -> DataFrame:
    """Keep phrases with over half of their text's total weight. ``score`` is a log weight."""
    text_window = Window.partitionBy("content")
    score = col("score")
    max_score = col("best")
    total_weight = F.sum(exp(score - max_score)).over(text_window) + exp(
        rival - max_score
    )
    return (
        scored_df.withColumn("best", F.max(score).over(text_window))
        .select(
            "content",
            "phrase",
            (exp(score - max_score) / total_weight).alias("confidence"),
        )
        .filter("confidence > 0.5")
    )


def _count_votes(follow_ups: DataFrame) -> DataFrame:
    grouped = follow_ups.dropna(subset="phrase").groupBy("content", "phrase")
    return materialize(grouped.agg(count_distinct("chat_id").alias("votes")))


def _build_suggestions(
    texts: DataFrame, votes: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return at most one suggestion per text, preferring spelling matches to wording matches."""
    spelling_df = suggest_by_edit_distance(texts, votes, rules).withColumn(
        "basis", lit("spelling")
    )
    wording_df = suggest_by_terms(texts, votes).withColumn("basis", lit("wording"))
    preferred = F.min(
        struct("basis", col("phrase").alias("suggested_phrase"), "confidence")
    )
    suggestions = (
        spelling_df.unionByName(wording_df)
        .groupBy("content")
        .agg(preferred.alias("first"))
    )
    return suggestions.select(
        "content", "first.suggested_phrase", "first.confidence", "first.basis"
    )


@tidies_up
def suggest_phrases(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each unrecognized text with its ``requests`` count and a ``suggested_phrase``.

    The phrase, its ``confidence`` and its ``basis`` (spelling or wording) are null unless the
    phrase is more likely than all others combined, so free text and incomplete questions get no
    suggestion.
    """
    follow_ups = materialize(find_follow_up_phrases(requests, rules))
    texts = materialize(follow_ups.groupBy("content").agg(count("*").alias("requests")))
    return texts.join(
        _build_suggestions(texts, _count_votes(follow_ups), rules), "content", "left"
    )


@tidies_up
def held_out_accuracy(
    requests: DataFrame, rules: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Evaluate each ``method`` on one in ``num_folds`` chats, training on the remaining chats.

    ``accuracy`` is the fraction of all ``examples`` whose follow-up phrase was suggested. Chats
    that moved on to a different question keep it below 1. The result is empty if there are no
    examples.
    """
    follow_ups = materialize(find_follow_up_phrases(requests, rules))
    is_held_out = pmod(xxhash64("chat_id"), lit(num_folds)) == 0
    train_df = _count_votes(follow_ups.filter(~is_held_out))
    test_df = _count_votes(follow_ups.filter(is_held_out))
    texts = test_df.select("content").distinct()
    baseline_df = suggest_by_edit_distance(texts, train_df.limit(0), rules).selectExpr(
        "content", "phrase spelled"
    )
    unpivot_expr = (
        "stack(2, 'spelling', spelled, 'learned', suggested_phrase) as (method, offer)"
    )
    return (
        test_df.join(baseline_df, "content", "left")
        .join(_build_suggestions(texts, train_df, rules), "content", "left")
        .selectExpr("*", unpivot_expr)
        .groupBy("method")
        .agg(
            F.sum("votes").alias("examples"),
            expr("sum(if(offer is null, 0, votes))").alias("offered"),
            expr("sum(if(offer = phrase, votes, 0))").alias("correct"),
        )
        .withColumn("accuracy", col("correct") / col("examples"))
    )
