"""Fuzzy matching and blocking signatures for names and dates that may contain typos."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NAME_EDITS = 2

# Deletion variants grow quadratically with length, so longer names use letter-class signatures.
_LONG_NAME_LENGTH = 24

# An edit affects at most two letter classes, so with this many at least one class is unchanged.
_LETTER_CLASSES = 2 * MAX_NAME_EDITS + 1

_DATE_DIGITS = 8


def names_are_near(one: Column, other: Column) -> Column:
    """Check whether the Levenshtein distance between two names is at most ``MAX_NAME_EDITS``."""
    return F.levenshtein(one, other, MAX_NAME_EDITS) >= 0


def one_keystroke_apart(one: Column, other: Column) -> Column:
    """Check whether two strings differ by at most one edit or one transposition of letters."""
    same_letters = F.sort_array(F.split(one, "")) == F.sort_array(F.split(other, ""))
    return (F.levenshtein(one, other, 1) >= 0) | (
        names_are_near(one, other) & same_letters
    )


def name_signatures(name: Column) -> Column:
    """Generate blocking signatures. Names within ``MAX_NAME_EDITS`` edits share at least one.

    Short names use all variants with up to two letters deleted. Long names use the subsequence of
    letters in each letter class. Names near the length threshold use both.
    """

    def generate_deletions(text: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))

    def build_class_signature(class_id: Column) -> Column:
        letters = F.filter(
            F.split(name, ""), lambda c: F.ascii(c) % _LETTER_CLASSES == class_id
        )
        return F.concat_ws("", class_id.cast("string"), letters)

    deletions = F.array(name)
    for _ in range(MAX_NAME_EDITS):
        deletions = F.array_distinct(
            F.flatten(F.transform(deletions, generate_deletions))
        )
    classes = F.transform(
        F.sequence(F.lit(0), F.lit(_LETTER_CLASSES - 1)), build_class_signature
    )
    return (
        F.when(F.length(name) <= _LONG_NAME_LENGTH, deletions)
        .when(
            F.length(name) <= _LONG_NAME_LENGTH + MAX_NAME_EDITS,
            F.concat(deletions, classes),
        )
        .otherwise(classes)
    )


def _swap_day_and_month(digits: Column) -> Column:
    return F.concat(digits.substr(1, 4), digits.substr(7, 2), digits.substr(5, 2))


def dates_are_near(one: Column, other: Column) -> Column:
    """Check whether two ``yyyyMMdd`` strings differ by at most one digit or by a day/month swap."""
    return (F.levenshtein(one, other, 1) >= 0) | (_swap_day_and_month(one) == other)


def date_signatures(digits: Column) -> Column:
    """Generate blocking signatures. Near-matching ``yyyyMMdd`` dates share at least one."""
    positions = F.sequence(F.lit(1), F.lit(_DATE_DIGITS))
    masked = F.transform(positions, lambda pos: F.overlay(digits, F.lit("?"), pos))
    return F.array_append(masked, F.least(digits, _swap_day_and_month(digits)))


def trigrams(text: Column) -> Column:
    """Return all character trigrams. Text shorter than three characters is the only element."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.transform(starts, lambda pos: F.substr(text, pos, F.lit(3)))


def edit_similarity(one: Column, other: Column) -> Column:
    """Return normalized Levenshtein similarity from 0 to 1 (equal), or null if either is null."""
    return 1 - F.try_divide(
        F.levenshtein(one, other), F.greatest(F.length(one), F.length(other))
    )
