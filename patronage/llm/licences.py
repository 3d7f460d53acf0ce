"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), in SQL expressions.

Each text is split into sentences, which are normalised and mapped to the identifiers of known
licence sentences. Ordered rules then map sequences of identifiers to licences.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from patronage.llm.licence_rules import (
    CUES,
    NORMALISATION,
    RULES,
    SENTENCE_PATTERNS,
    USAGE_CATEGORIES,
)

# A single line break does not end a sentence, because licence texts are usually hard-wrapped.
SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)\s+|\n[^\p{L}\p{N}\n]{0,80}\n"


def _has_cue(lowered: Column) -> Column:
    return reduce(or_, (lowered.contains(cue) for cue in CUES))


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in NORMALISATION:
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_identifiers(sentence: Column) -> Column:
    matches = (
        when(sentence.rlike(rf"\b(?:{pattern})\b"), name)
        for name, pattern in SENTENCE_PATTERNS
    )
    return array_compact(array(*matches))


def _apply_rules(identifiers: Column) -> Column:
    """Apply rules in order, consuming matched sentences. Return the matches and the remainder."""
    rules_schema = "array<struct<licence: string, usage: int, run: string>>"
    rule_records = [
        {
            "licence": rule.licence,
            "usage": USAGE_CATEGORIES.index(rule.usage),
            "run": rule.run,
        }
        for rule in RULES
    ]
    rules = from_json(lit(json.dumps(rule_records)), rules_schema)

    def make_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("left"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = replace(acc["left"], rule["run"], lit("|"))
        next_state = make_state(remaining, array_append(acc["matched"], rule))
        return when(acc["left"].contains(rule["run"]), next_state).otherwise(acc)

    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    initial = make_state(sequence, array().cast(rules_schema))
    return when(size(identifiers) > 0, aggregate(rules, initial, apply_rule)).otherwise(
        initial
    )


def scan_licences(docs: DataFrame) -> DataFrame:
    """Scan each full ``text`` for licences. Return one row per input row, with ``doc_id`` and:

    - ``licences``: the sorted SPDX identifiers of the matching rules.
    - ``usage``: the most restrictive of their ``USAGE_CATEGORIES``; ``unknown`` if licence sentences
      are found but no rule matches, and ``none`` if none are found, as in a null or empty text.
    - ``sentence_ids``: the recognised sentences, in order of appearance.
    - ``unmatched_ids``: the sentences not consumed by any rule, which are worth reviewing.
    """
    lowered = col("lowered")
    candidates = F.filter(split(lowered, SENTENCE_END), _has_cue)
    identifiers = flatten(
        transform(transform(candidates, _normalise_sentence), _match_identifiers)
    )
    sentence_ids = when(_has_cue(lowered), identifiers).otherwise(array())
    matched = col("ruling.matched")
    fallback = when(size("sentence_ids") > 0, "unknown").otherwise("none")
    usage = coalesce(
        get(lit(list(USAGE_CATEGORIES)), array_max(matched["usage"])), fallback
    )
    return (
        docs.select("doc_id", lower("text").alias("lowered"))
        .select("doc_id", sentence_ids.alias("sentence_ids"))
        .withColumn("ruling", _apply_rules(col("sentence_ids")))
        .select(
            "doc_id",
            array_sort(array_distinct(matched["licence"])).alias("licences"),
            usage.alias("usage"),
            "sentence_ids",
            regexp_extract_all("ruling.left", lit("<([^>]+)>")).alias("unmatched_ids"),
        )
    )
