"""Label, list and citation text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_PREFIX = "item_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def item_label(c: Column | str) -> Column:
    """Matrix label of an item: the item text without one leading ``item_``.

    ``1`` and ``item_1`` therefore name the same item; ``Item_1`` keeps its text.
    """
    c = _col(c)
    return F.when(c.startswith(ITEM_PREFIX), c.substr(F.lit(len(ITEM_PREFIX) + 1), F.length(c))).otherwise(c)


def drop_suffix(c: Column | str, suffix: str) -> Column:
    """The text without ``suffix`` when it ends with it (case matters), else null."""
    c = _col(c)
    return F.when(c.endswith(suffix), c.substr(F.lit(1), F.length(c) - len(suffix)))


def split_list(c: Column | str, separator: str) -> Column:
    """Split on a regex, strip white space from every token and drop empty ones."""
    tokens = F.split(_col(c), separator)
    stripped = F.transform(tokens, lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    return F.filter(stripped, lambda t: t != "")


def split_tags(c: Column | str) -> Column:
    """Tokens of a comma-separated tag cell, case kept."""
    return split_list(c, ",")


def split_variables(c: Column | str, lower: bool = True) -> Column:
    """Tokens of a pipe-separated variable list, lower-cased unless asked otherwise."""
    tokens = split_list(c, r"\|")
    return F.transform(tokens, F.lower) if lower else tokens


# First citation key: '@', the entry type, '{', the key, ','.
CITATION_KEY_PATTERN = r"@(\w+)\{[^,]+,"


def rekey_citation(entry: Column | str, name: Column | str) -> Column:
    """Replace the key of the first ``@type{key,`` in ``entry`` with ``name``.

    Only the first entry changes; without a match the text is unchanged. ``$``
    and backslashes in the name are escaped so they are written literally.
    """
    entry, name = _col(entry), _col(name)
    escaped = F.regexp_replace(name, r"([\\$])", r"\\$1")
    replacement = F.concat(F.lit("$1@$2{"), escaped, F.lit(","))
    return F.regexp_replace(entry, F.lit(r"(?s)^(.*?)" + CITATION_KEY_PATTERN), replacement)
