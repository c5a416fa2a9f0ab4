"""Column expressions for the saved profile line format.

A profile line holds one entity's keyword counts:

    <entity> TAB <keyword>repeated<n>#<keyword>repeated<n>#...

The format has no escaping, so the writer refuses names and keywords that
would make a line ambiguous. The reader checks every rule and gives each line
its first fault instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the saved profile format.
ENTRY_SEPARATOR = "repeated"
ENTRY_END = "#"
FIELD_SEPARATOR = "\t"

# Faults of a saved line, in the order they are checked; a line gets the first.
FAULT_NO_TAB = "no_tab"
FAULT_EMPTY_ENTITY = "empty_entity"
FAULT_EMPTY_BODY = "empty_body"
FAULT_BAD_ENTRY = "bad_entry"
FAULT_BAD_COUNT = "bad_count"
FAULT_DUPLICATE_KEYWORD = "duplicate_keyword"


def format_profile(entity: Column, counts: Column) -> Column:
    """The saved line of an entity: its name, a tab, then each keyword's entry.

    Entries are in ascending binary keyword order so that a saved file is
    repeatable.
    """
    entries = F.transform(
        F.array_sort(F.map_entries(counts)),
        lambda e: F.concat(e["key"], F.lit(ENTRY_SEPARATOR), e["value"].cast("string"), F.lit(ENTRY_END)),
    )
    return F.concat(entity, F.lit(FIELD_SEPARATOR), F.array_join(entries, ""))


def unsafe_for_profile(entity: Column) -> Column:
    """True when a name holds a tab, CR or LF and so cannot be saved."""
    return entity.rlike("[\\t\\r\\n]")


class ProfileFormatError(ValueError):
    """A keyword would make saved profile lines ambiguous."""


def check_profile_keywords(keywords: list[str]) -> list[str]:
    """Refuses a vocabulary whose words cannot be saved in profile lines.

    A word holding 'repeated' or '#' would split wrongly when read back.
    """
    bad = [w for w in keywords if ENTRY_SEPARATOR in w or ENTRY_END in w]
    if bad:
        raise ProfileFormatError(f"keywords cannot be saved in profile lines: {bad}")
    return keywords


def unsafe_profile_keyword(keyword: Column) -> Column:
    """True when a keyword would break the entry format."""
    return keyword.contains(ENTRY_SEPARATOR) | keyword.contains(ENTRY_END) | (keyword == "")


def parse_profile(value: Column) -> Column:
    """Parses a saved line into a struct (entity, entries, fault).

    entries is an array of (keyword, n) structs in line order and is null
    whenever fault is set. fault is null for a well-formed line. Counts are
    64-bit, so values beyond 32 bits are valid.
    """
    tab = F.instr(value, FIELD_SEPARATOR)
    entity = F.substring_index(value, FIELD_SEPARATOR, 1)
    body = F.substr(value, tab + 1)
    raw_entries = F.split(F.left(body, F.length(body) - 1), ENTRY_END, -1)
    sep = F.lit(ENTRY_SEPARATOR)
    pieces = F.transform(
        raw_entries,
        lambda e: F.struct(
            (F.instr(e, ENTRY_SEPARATOR) > 0).alias("has_sep"),
            F.substring_index(e, ENTRY_SEPARATOR, 1).alias("keyword"),
            F.substr(e, F.instr(e, ENTRY_SEPARATOR) + F.length(sep)).alias("digits"),
        ),
    )
    bad_entry = ~body.endswith(ENTRY_END) | F.exists(
        pieces, lambda p: ~p["has_sep"] | (p["keyword"] == "")
    )
    bad_count = F.exists(
        pieces,
        lambda p: ~p["digits"].rlike("\\A[0-9]+\\z") | (F.coalesce(p["digits"].try_cast("bigint"), F.lit(0)) < 1),
    )
    duplicate = F.size(F.array_distinct(F.transform(pieces, lambda p: p["keyword"]))) < F.size(pieces)
    fault = (
        F.when(tab == 0, F.lit(FAULT_NO_TAB))
        .when(entity == "", F.lit(FAULT_EMPTY_ENTITY))
        .when(body == "", F.lit(FAULT_EMPTY_BODY))
        .when(bad_entry, F.lit(FAULT_BAD_ENTRY))
        .when(bad_count, F.lit(FAULT_BAD_COUNT))
        .when(duplicate, F.lit(FAULT_DUPLICATE_KEYWORD))
    )
    entries = F.transform(
        pieces, lambda p: F.struct(p["keyword"].alias("keyword"), p["digits"].try_cast("bigint").alias("n"))
    )
    return F.struct(
        entity.alias("entity"),
        F.when(fault.isNull(), entries).alias("entries"),
        fault.alias("fault"),
    )
