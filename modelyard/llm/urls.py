"""Allow or block pages by URL using bit-parallel matching of all rules.

Rules are glob patterns, packed into one bit vector with a bit per symbol. A set bit means that the
URL prefix read so far matches that glob up to that symbol. Each input character advances all globs
with one shift and two masks (Shift-And; Baeza-Yates and Gonnet, 1992).
"""

from collections.abc import Sequence
from itertools import batched
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.texts import lengths_to_offsets, texts_to_bytes


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``.

    In both fields, ``*`` matches any characters within that URL component and ``?`` matches one. A
    trailing ``$`` anchors the pattern to the end of the path.
    """

    verdict: str
    host: str
    path: str = ""


CRAWL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Longer rule lists are split across multiple automata.
RULES_PER_AUTOMATON = 4096
# URLs are matched in batches whose state vectors total about this many 64-bit words.
STATE_WORDS = 2**17

# Character classes used as transition and self-loop labels, alongside literal code points.
NOTHING = -1
HOST_CHARACTER = -2
PATH_CHARACTER = -3


class Automaton(NamedTuple):
    """State bitmasks. Row 0 of ``enter`` and ``stay`` is for characters outside the alphabet."""

    alphabet: np.ndarray
    enter: np.ndarray
    stay: np.ndarray
    initial: np.ndarray
    accepting: np.ndarray
    last_states: np.ndarray


def compile_rules(rules: Sequence[UrlRule]) -> Automaton:
    """Compile the rules, in order, into an automaton for canonical URLs (``.host/path#``)."""
    enter_labels = []
    loop_labels = []
    first_states = []
    last_states = []
    for rule in rules:
        first_states.append(len(enter_labels))
        enter_labels.append(NOTHING)
        loop_labels.append(NOTHING)
        host = rule.host.encode().lower().decode()
        path = rule.path[:-1] + "#" if rule.path.endswith("$") else rule.path
        for glob, wildcard in ((f"*.{host}/", HOST_CHARACTER), (path, PATH_CHARACTER)):
            for symbol in glob:
                if symbol == "*":
                    loop_labels[-1] = wildcard
                else:
                    enter_labels.append(wildcard if symbol == "?" else ord(symbol))
                    loop_labels.append(NOTHING)
        last_states.append(len(enter_labels) - 1)

    alphabet = sorted(
        {ord("/"), ord("#"), *(label for label in enter_labels if label >= 0)}
    )
    num_words = len(enter_labels) // 64 + 1

    def build_mask(states: Sequence[int]) -> np.ndarray:
        bits = np.zeros(64 * num_words, bool)
        bits[states] = True
        return np.packbits(bits, bitorder="little").view("<u8")

    def build_character_masks(labels: list[int]) -> np.ndarray:
        state_labels, masks = np.array(labels), []
        for code_point in [None, *alphabet]:
            matching_labels = [] if code_point is None else [code_point]
            matching_labels += (
                [HOST_CHARACTER] if code_point not in (ord("/"), ord("#")) else []
            )
            matching_labels += [PATH_CHARACTER] if code_point != ord("#") else []
            masks.append(
                build_mask(np.flatnonzero(np.isin(state_labels, matching_labels)))
            )
        return np.array(masks)

    return Automaton(
        np.array(alphabet),
        build_character_masks(enter_labels),
        build_character_masks(loop_labels),
        build_mask(first_states),
        build_mask(last_states),
        np.array(last_states),
    )


def find_first_matches(automaton: Automaton, urls: pa.Array) -> np.ndarray:
    """Return the index of the first matching rule for each canonical URL, or -1 if none match."""
    code_points = np.frombuffer(
        texts_to_bytes(urls)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    positions = np.searchsorted(automaton.alphabet, code_points, side="right")
    symbols = np.where(automaton.alphabet[positions - 1] == code_points, positions, 0)
    bounds = lengths_to_offsets(pc.utf8_length(urls).to_numpy())

    accepted = np.zeros((len(urls), len(automaton.initial)), np.uint64)
    active, cursor = np.arange(len(urls)), bounds[:-1]
    states = np.tile(automaton.initial, (len(urls), 1))
    while len(active):
        shifted = states << 1
        shifted[:, 1:] |= states[:, :-1] >> 63
        symbol = symbols[cursor]
        states = (shifted & automaton.enter[symbol]) | (states & automaton.stay[symbol])
        accepted[active] |= states & automaton.accepting
        # Stop scanning a URL at its end, or as soon as no further match is possible.
        is_active = (cursor + 1 < bounds[active + 1]) & states.any(axis=1)
        active = active[is_active]
        cursor = cursor[is_active] + 1
        states = states[is_active]

    word_idx = (accepted != 0).argmax(axis=1)
    word = accepted[np.arange(len(urls)), word_idx]
    lowest_state = 64 * word_idx + np.bitwise_count(~word & (word - 1))
    return np.where(word != 0, np.searchsorted(automaton.last_states, lowest_state), -1)


def find_first_matches_chained(
    automata: Sequence[Automaton], urls: pa.Array
) -> np.ndarray:
    """Run ``find_first_matches`` on each automaton, passing only unmatched URLs to the next."""
    rule_idx, rule_offset = np.full(len(urls), -1), 0
    for automaton in automata:
        unmatched, batch_size = np.flatnonzero(rule_idx < 0), max(
            1, STATE_WORDS // len(automaton.initial)
        )
        for rows in (
            unmatched[i : i + batch_size] for i in range(0, len(unmatched), batch_size)
        ):
            matches = find_first_matches(automaton, urls.take(rows))
            rule_idx[rows] = np.where(matches < 0, -1, rule_offset + matches)
        rule_offset += len(automaton.last_states)
    return rule_idx


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, matched ``rule`` and ``verdict`` for each row's ``url``.

    The longest matching rule takes precedence. Ties prefer block rules, then alphabetical order. If
    no rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path and matches no rule. URL length is unlimited.

    Rows are evaluated independently, including duplicates, and empty input produces empty output.
    Existing columns with the output names are overwritten. Every task holds the masks of all rules
    in memory, at a few hundred bytes per rule.
    """
    rules = [UrlRule(*rule) for rule in rules]
    if not {default, *(rule.verdict for rule in rules)} <= {"allow", "block"}:
        raise ValueError("A verdict is either 'allow' or 'block'.")
    rules.sort(
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule)
    )
    automata = [
        compile_rules(rule_batch) for rule_batch in batched(rules, RULES_PER_AUTOMATON)
    ]
    outcomes = pa.array(
        [(None, default), *((rule.host + rule.path, rule.verdict) for rule in rules)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    @F.arrow_udf("rule string, verdict string")
    def match_rules_udf(urls: pa.Array) -> pa.Array:
        return outcomes.take(find_first_matches_chained(automata, urls) + 1)

    url, pattern = F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)"
    canonical_url = F.concat(F.lit("."), "host", F.lit("/"), "path", F.lit("#"))
    outcome = match_rules_udf(F.when(url.contains("://"), canonical_url).otherwise("#"))
    return (
        pages.withColumn(
            "host",
            F.translate(
                F.regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase
            ),
        )
        .withColumn("path", F.regexp_extract(url, pattern, 2))
        .withColumns({"rule": outcome["rule"], "verdict": outcome["verdict"]})
    )


def page_url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = CRAWL_RULES
) -> DataFrame:
    """Evaluate each crawled page's URL against rules of the form [verdict, host, path]."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


# Equivalent DuckDB query, used by the tests to validate the job's output.

PAGE_URL_VERDICTS_SQL = f"""
WITH rules(verdict, suffix, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parsed AS (
    SELECT page_id, row_number() OVER () AS row_no,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, suffix || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(suffix || prefix) DESC) = 1
"""
