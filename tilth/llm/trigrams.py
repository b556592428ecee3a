"""Build a trigram inverted index over texts and derive Boolean trigram queries from regular expressions.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a necessary
condition: every matching text satisfies it. The index and queries are lower-cased, so one index serves both
case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as syntax
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.columns import let

# Limits on expanding a character class into characters and a subpattern into exact strings.
MAX_CHAR_CLASS_SIZE = 8
MAX_EXACT_STRINGS = 32
# Break-even point: this many separate substring searches cost as much as one regex pass for any number of trigrams.
MAX_SEPARATE_SEARCHES = 90

# Java regex syntax that Python's parser would misread: octal escapes, comments, nested or intersected classes.
_JAVA_ONLY_SYNTAX = re.compile(r"\\0|\(\?[a-z]*x|\[\^?\]?(?:\\.|[^\]\\])*\[|&&")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and nested queries. An empty AND matches every text."""

    terms: tuple[str | TrigramQuery, ...] = ()
    needs_all: bool = True

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query. The set is empty if the query cannot exclude any text."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a Boolean column indicating whether the array ``doc_trigrams`` satisfies the query."""
        conditions = (
            (
                F.array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            F.lit(self.needs_all),
        )


def _and_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = (
        term
        for query in queries
        for term in (query.terms if query.needs_all else (query,))
    )
    return TrigramQuery(tuple(dict.fromkeys(terms)))


def _or_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = tuple(dict.fromkeys(queries))
    if TrigramQuery() in alternatives:
        return TrigramQuery()
    return (
        alternatives[0]
        if len(alternatives) == 1
        else TrigramQuery(alternatives, needs_all=False)
    )


class _RegexInfo(NamedTuple):
    """Analysis result for a subpattern: either all strings it can match, or a query that all its matches satisfy."""

    spellings: set[str] | None = None
    implied: TrigramQuery = TrigramQuery()

    def query(self) -> TrigramQuery:
        if self.spellings is None:
            return self.implied
        minimal_strings = (
            s
            for s in sorted(self.spellings)
            if not any(other in s for other in self.spellings - {s})
        )
        return _or_queries(
            TrigramQuery(tuple(s[i : i + 3] for i in range(len(s) - 2)))
            for s in minimal_strings
        )


def _analyze_char_class(members: list[tuple[Any, Any]]) -> _RegexInfo:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return _RegexInfo()
    ranges = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    characters = {
        chr(code).lower() for low, high in ranges for code in range(low, high + 1)
    }
    is_printable_ascii = all(" " <= character <= "~" for character in characters)
    return (
        _RegexInfo(characters)
        if is_printable_ascii and len(characters) <= MAX_CHAR_CLASS_SIZE
        else _RegexInfo()
    )


def _analyze_concat(parts: Iterable[_RegexInfo]) -> _RegexInfo:
    completed_parts, exact_strings = [], {""}
    for info in parts:
        if info.spellings is None:
            completed_parts += [_RegexInfo(exact_strings), info]
            exact_strings = {""}
        elif len(exact_strings) * len(info.spellings) > MAX_EXACT_STRINGS:
            completed_parts.append(_RegexInfo(exact_strings))
            exact_strings = info.spellings
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info.spellings
            }
    if not completed_parts:
        return _RegexInfo(exact_strings)
    return _RegexInfo(
        implied=_and_queries(
            info.query() for info in (*completed_parts, _RegexInfo(exact_strings))
        )
    )


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(branch.spellings is not None for branch in branches):
        return _RegexInfo(set().union(*(branch.spellings for branch in branches)))
    return _RegexInfo(implied=_or_queries(branch.query() for branch in branches))


def _analyze_repeat(min_repeats: int, max_repeats: int, info: _RegexInfo) -> _RegexInfo:
    if (min_repeats, max_repeats) == (0, 1):
        return _analyze_alternation([_RegexInfo({""}), info])
    required = _analyze_concat([info] * min(min_repeats, 3))
    return (
        required
        if min_repeats == max_repeats <= 3
        else _RegexInfo(implied=required.query())
    )


def _analyze_element(opcode: Any, value: Any) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, value)])
        case syntax.IN:
            return _analyze_char_class(value)
        case syntax.SUBPATTERN:
            return _analyze_pattern(value[-1])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_pattern(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _analyze_repeat(value[0], value[1], _analyze_pattern(value[2]))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _RegexInfo({""})
    return _RegexInfo()


def _analyze_pattern(elements: Iterable[tuple[Any, Any]]) -> _RegexInfo:
    return _analyze_concat(
        _analyze_element(opcode, value) for opcode, value in elements
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every text matching ``pattern`` satisfies. Unsupported syntax excludes no texts."""
    if not pattern.isascii() or _JAVA_ONLY_SYNTAX.search(pattern):
        return TrigramQuery()
    try:
        return _analyze_pattern(syntax.parse(pattern.encode())).query()
    except re.error:
        return TrigramQuery()


def _char_class_pattern(characters: Iterable[str]) -> str:
    return (
        "["
        + "".join(rf"\x{{{ord(character):x}}}" for character in sorted(set(characters)))
        + "]"
    )


def _trie_pattern(strings: list[str]) -> str:
    """Build a regex for sorted, equal-length strings that tests each common prefix only once."""
    if len(strings[0]) == 1:
        return _char_class_pattern(strings)
    by_first_char = groupby(strings, operator.itemgetter(0))
    branches = (
        _char_class_pattern(char) + _trie_pattern([s[1:] for s in group])
        for char, group in by_first_char
    )
    return f"(?:{'|'.join(branches)})"


def _find_trigrams(text: Column, trigrams: list[str]) -> Column:
    """Return the ``trigrams`` that occur in ``text``. The input list must be sorted."""
    if len(trigrams) <= MAX_SEPARATE_SEARCHES:
        return let(
            text,
            lambda value: F.filter(
                F.lit(trigrams).cast("array<string>"),
                lambda trigram: F.contains(value, trigram),
            ),
        )
    # Three character classes reject most positions before the trie is traversed. Lookaheads allow overlapping matches.
    pattern = f"(?={''.join(map(_char_class_pattern, zip(*trigrams)))})(?=({_trie_pattern(trigrams)}))"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern)))


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index: one ``trigram`` and ``doc_id`` row per distinct trigram of each lower-cased text.

    The full index is worth storing for future patterns. For a single scan, pass the ``trigrams`` it looks up to
    build only their posting lists. Null texts and texts shorter than three characters have no postings.
    """
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all(F.lower("text"), F.lit("(?s)(?=(...))."))
        )
    else:
        doc_trigrams = _find_trigrams(F.lower("text"), sorted(trigrams))
    return docs.select(F.explode(doc_trigrams).alias("trigram"), "doc_id")


def candidates(postings: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return ``doc_id`` and the names of the matching ``queries`` for each document that satisfies at least one.

    The posting lists of all queries are intersected in one aggregation by document, so a common trigram's list is
    never collected into one partition. Each document's group is bounded by the number of query trigrams.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    matching_postings = postings.where(F.col("trigram").isin(query_trigrams))
    doc_trigrams = matching_postings.groupBy("doc_id").agg(
        F.collect_set("trigram").alias("present")
    )
    matches = F.array(
        *(
            F.when(query.holds(F.col("present")), name)
            for name, query in queries.items()
        )
    )
    query_names = F.array_compact(matches.cast("array<string>"))
    return doc_trigrams.select("doc_id", query_names.alias("queries")).where(
        "size(queries) > 0"
    )
