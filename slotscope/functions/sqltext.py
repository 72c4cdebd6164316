"""SQL-text normalisation.

Two queries share a pattern when their texts differ only in literals,
comments, keyword case and spacing. The pattern is built with a fixed chain
of regular-expression rewrites that Spark evaluates in the JVM; each query's
text is normalised once and the column reused by every later aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotscope.functions.common import col_

# A single-quoted literal; a doubled quote '' continues it, and a backslash is
# an ordinary character. An opening quote with no closing quote matches nothing.
# The possessive quantifiers never go back, so that long literals need no stack.
LITERAL = r"(?:'[^']*+')++"

# Literals, line comments and block comments, scanned left to right in one
# pass so that comment markers inside literals and quotes inside comments are
# read correctly. Literals are kept (with one space appended, which the next
# rewrite consumes); each comment becomes a single space.
LITERAL_OR_COMMENT = r"(?s)(" + LITERAL + r")|--[^\n]*|/\*.*?\*/"

# White space: tab, newline, form feed, carriage return and space.
WS = r"[\t\n\f\r ]"

# A whole-word number: digits with an optional fractional part, not touching
# an ASCII letter, digit or underscore on either side.
NUMBER = r"(?<![A-Za-z0-9_])[0-9]+(?:\.[0-9]+)?(?![A-Za-z0-9_])"

# A parenthesised list holding only placeholders, commas and white space.
PLACEHOLDER_LIST = r"\([\t\n\f\r ,]*\?[\t\n\f\r ,?]*\)"

# An identifier used as a filter: an identifier (the last part of a dotted
# name) followed, with at most one space around the operator, by a comparison,
# [not] in, [not] like or between, then an optional "(" and a placeholder.
FILTER_IDENTIFIER = (r"([a-z_][a-z0-9_]*)"
                     r"(?: ?(?:<=|>=|<>|!=|=|<|>)| (?:not )?(?:in|like|between)) ?\(?\?")

# A maximal run of letters, digits and underscores.
IDENTIFIER_TOKEN = r"[A-Za-z0-9_]+"


def sql_pattern(query: str | Column) -> Column:
    """The normalised pattern of a SQL text (null stays null)."""
    c = F.regexp_replace(col_(query), LITERAL_OR_COMMENT, "$1 ")
    c = F.regexp_replace(c, LITERAL + " ", "?")
    c = F.lower(c)
    c = F.regexp_replace(c, NUMBER, "?")
    c = F.regexp_replace(c, PLACEHOLDER_LIST, "(?)")
    c = F.regexp_replace(c, WS + "+", " ")
    return F.trim(c)


def pattern_id(pattern: str | Column) -> Column:
    """Lower-case hex MD5 of the pattern's UTF-8 bytes."""
    return F.md5(col_(pattern))


def filter_identifiers(pattern: str | Column) -> Column:
    """Distinct identifiers a pattern filters on."""
    return F.array_distinct(F.regexp_extract_all(col_(pattern), F.lit(FILTER_IDENTIFIER), 1))


def identifier_tokens(pattern: str | Column) -> Column:
    """Distinct identifier tokens of a pattern."""
    return F.array_distinct(
        F.regexp_extract_all(col_(pattern), F.lit("(" + IDENTIFIER_TOKEN + ")"), 1))


def selects_all_columns(pattern: str | Column) -> Column:
    p = col_(pattern)
    return p.contains("select *") | p.contains(".*")
