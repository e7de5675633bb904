"""License detection by matching sequences of known sentences.

Implements German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (2010), as a single pass of column expressions over the text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from tidemark.llm.license_rules import (
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)
from tidemark.llm.tables import get_texts_by_id

UNKNOWN = "?"

# A period after the "v" of a version number is not a sentence boundary.
_SENTENCE_END_PATTERN = r"""(?<!\bv)[.!?]["')\]]*+\s|\n[ \t\r#*/;-]*+\n"""


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = RULES, max_gap: int = 2
) -> DataFrame:
    """Return one row per document with the licenses declared in its ``text``.

    ``sentence_ids`` lists the known license sentences in text order. ``licenses`` lists the
    distinct licenses matched by ``rules``, also in text order. Up to ``max_gap`` unknown sentences
    are allowed between consecutive sentences of a rule. ``license`` and ``terms`` describe the most
    restrictive match, with ties going to the first. Many open-source notices start with "All rights
    reserved", so it is selected only when it is the sole match.

    Documents without a notice, including those with null or empty text, get empty arrays and a null
    license. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and
    other columns are ignored. Empty input returns no rows.
    """
    # Explode a single-element array so Spark evaluates the expression once, not once per reference.
    sentence_ids = explode(array(extract_sentence_ids(col("text")))).alias("ids")
    sentence_ids_df = get_texts_by_id(docs).select("doc_id", sentence_ids)
    licenses = when(size("ids") > 0, _match_rules(col("ids"), rules, max_gap))
    matched_df = sentence_ids_df.select(
        "*", explode(array(coalesce(licenses, "ids"))).alias("licenses")
    )

    terms_by_license = {rule.license: rule.terms for rule in rules}
    terms_map = map_from_arrays(
        lit(list(terms_by_license)), lit(list(terms_by_license.values()))
    )
    precedence = lit([*reversed(LICENSE_CATEGORIES[:-1]), LICENSE_CATEGORIES[-1]])
    ranked_licenses = transform(
        "licenses",
        lambda name, index: struct(
            array_position(precedence, terms_map[name]), index, name.alias("name")
        ),
    )
    return matched_df.withColumn("license", array_min(ranked_licenses)["name"]).select(
        "doc_id",
        "license",
        terms_map[col("license")].alias("terms"),
        "licenses",
        array_remove("ids", UNKNOWN).alias("sentence_ids"),
    )


def extract_sentence_ids(text: Column) -> Column:
    """Return the text's sentence IDs in order, or an empty array if it has no license keyword.

    Lines without closing punctuation are merged, so one sentence may produce several IDs.
    """

    def extract_ids(lower_text: Column) -> Column:
        sentences = F.filter(
            split(lower_text, _SENTENCE_END_PATTERN), lambda part: part.rlike(r"\p{L}")
        )
        sentence_ids = flatten(transform(sentences, _identify_sentence))
        return when(_has_license_keyword(lower_text), sentence_ids).otherwise(array())

    return transform(array(lower(text)), extract_ids)[0]


def _has_license_keyword(lower_text: Column) -> Column:
    return reduce(or_, (lower_text.contains(keyword) for keyword in LICENSE_KEYWORDS))


def _identify_sentence(sentence: Column) -> Column:
    words = trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    normalized = replace(words, lit("licenc"), lit("licens"))
    combined_pattern = "(?:" + "|".join(SENTENCE_PATTERNS.values()) + r")\b"

    def get_sentence_id(matched_text: Column) -> Column:
        return coalesce(
            *(
                when(matched_text.rlike(f"^(?:{pattern})$"), key)
                for key, pattern in SENTENCE_PATTERNS.items()
            )
        )

    sentence_ids = transform(
        regexp_extract_all(normalized, lit(combined_pattern), 0), get_sentence_id
    )
    is_known = _has_license_keyword(sentence) & normalized.rlike(combined_pattern)
    return when(is_known, sentence_ids).otherwise(lit([UNKNOWN]))


def _match_rules(
    sentence_ids: Column, rules: Sequence[LicenseRule], max_gap: int
) -> Column:
    """Replace each rule's sentence IDs with its license, then extract the distinct licenses."""
    gap_pattern = rf"(?: {re.escape(UNKNOWN)}){{0,{max_gap}}} "
    sequence = array_join(sentence_ids, " ")
    for rule in rules:
        pattern = (
            r"(?<!\S)" + gap_pattern.join(map(re.escape, rule.sentences)) + r"(?!\S)"
        )
        sequence = regexp_replace(sequence, pattern, f"<{rule.license}>")
    return array_distinct(regexp_extract_all(sequence, lit("<([^>]+)>")))
