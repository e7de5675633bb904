"""Test phrase suggestions for unrecognized messages. All chats in this module are synthetic."""

import random
from collections import Counter

from tests.support import timestamp_at, create_df, collect_sorted_rows, fetch_sql_rows
from tidemark.plans.chat import queries
from tidemark.plans.chat.suggestions import suggest_phrases


def get_suggestions(spark, turns, phrases):
    requests = [(seq, timestamp_at(seq), *turn) for seq, turn in enumerate(turns)]
    return suggest_phrases(
        create_df(spark, requests + requests[:50], "chat_requests"),
        create_df(
            spark, [(phrase, "any", None, None, "") for phrase in phrases], "chat_rules"
        ),
    )


def test_ranks_similar_phrases_by_one_vote_per_chat(spark):
    corrections = {
        "Sky in Aston": "Sky in Acton?",
        "wind acton": "Wind in Acton?",
        "/hlep": "/help",
    }
    phrases = [*corrections.values(), "Sky in Alton?"]
    rng = random.Random(0)
    typos = rng.choices(list(corrections), k=300)
    chats = [
        (typo, corrections[typo] if rng.random() < 0.7 else rng.choice(phrases))
        for typo in typos
    ]
    turns = [
        (chat_id, text)
        for chat_id, (typo, follow_up) in enumerate(chats)
        for text in (typo, None, follow_up)
    ]
    turns += [
        (-1, text) for _ in range(500) for text in ("Sky in Aston", "Sky in Alton?")
    ]
    turns += [
        (-2, "never followed"),
        (-3, "thank you so much"),
        (-3, "/help"),
        (-4, ""),
    ]

    suggestions_df = get_suggestions(spark, turns, phrases)
    expected = corrections | dict.fromkeys(["never followed", "thank you so much", ""])
    assert (
        dict(collect_sorted_rows(suggestions_df, "content", "suggested_phrase"))
        == expected
    )
    request_counts = Counter(text for _, text in turns)
    assert dict(collect_sorted_rows(suggestions_df, "content", "requests")) == {
        t: request_counts[t] for t in expected
    }


def test_corrects_typos_without_user_corrections(spark):
    phrase = "Wind tomorrow at Acton?"
    other_phrase = "Sky tomorrow at Acton?"
    typos = {
        phrase[:i] + phrase[i] * repeats + phrase[i + 1 :]
        for i in range(23)
        for repeats in (0, 2)
    }
    turns = [
        (chat_id, text)
        for chat_id, typo in enumerate(typos)
        for text in (typo, other_phrase)
    ]
    confident_df = get_suggestions(spark, turns, [phrase, other_phrase]).filter(
        "confidence > 0.9"
    )
    assert dict(
        collect_sorted_rows(confident_df, "content", "suggested_phrase")
    ) == dict.fromkeys(typos, phrase)


def test_learned_aliases_generalize_to_unseen_messages(spark):
    metric_aliases = {"umbrella": "Sky", "kite": "Wind"}
    town_aliases = {"docks": "Acton", "hills": "Brack"}
    corrections = {
        f"{m} {t}": f"{metric_aliases[m]} in {town_aliases[t]}?"
        for m in metric_aliases
        for t in town_aliases
    }
    turns = [
        (chat_id, text)
        for chat_id, message in enumerate([*corrections] * 40)
        for text in (message, corrections[message])
    ]
    turns += [(-1, "Hills: good for a kite?"), (-2, "kite")]
    suggestions_df = get_suggestions(spark, turns, corrections.values())
    expected = corrections | {"Hills: good for a kite?": "Wind in Brack?", "kite": None}
    assert (
        dict(collect_sorted_rows(suggestions_df, "content", "suggested_phrase"))
        == expected
    )


def test_returns_one_row_per_unrecognized_text(spark, awkward_dir):
    unrecognized_sql = """
        SELECT content, count(DISTINCT seq) FROM chat_requests
        WHERE content NOT IN (SELECT phrase FROM chat_rules) GROUP BY ALL ORDER BY ALL
    """
    suggestions_df = queries.suggest_phrase_for_fallback(spark, awkward_dir)
    assert collect_sorted_rows(suggestions_df, "content", "requests") == fetch_sql_rows(
        awkward_dir, unrecognized_sql
    )


def test_corrects_near_matches_in_sample_tables(spark, medium_dir):
    def normalize(text):
        return text.encode().lower().translate(None, b" \t\r\n?")

    phrase_lookup = {
        normalize(text): text
        for text, *_ in fetch_sql_rows(medium_dir, "FROM chat_rules")
    }
    suggestions_df = queries.suggest_phrase_for_fallback(spark, medium_dir)
    rows = collect_sorted_rows(suggestions_df, "content", "suggested_phrase")
    near_matches = [
        (phrase_lookup[normalize(text)], phrase)
        for text, phrase in rows
        if normalize(text) in phrase_lookup
    ]
    assert near_matches and all(expected == actual for expected, actual in near_matches)


def test_learned_model_outperforms_spelling_baseline_on_held_out_chats(
    spark, medium_dir
):
    accuracy = dict(
        collect_sorted_rows(
            queries.suggestion_accuracy(spark, medium_dir), "method", "accuracy"
        )
    )
    assert accuracy["learned"] > accuracy["spelling"] + 0.15
