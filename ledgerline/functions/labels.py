"""Label cleaning against the label catalog.

A raw label is trimmed of white space (Unicode spaces included) and matched,
ignoring case, to the catalog values of its group; anything else, and null,
is missing.  The catalog is a small fixed table, so it is read once on the
driver (size-checked) and turned into one literal map per group: cleaning is
then a plain projection, with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schema
from ledgerline.functions.text import trim_whitespace

# Above this many catalog rows the literal maps would bloat every plan.
CATALOG_LIMIT = 20_000


@dataclass(frozen=True)
class Catalog:
    """Allowed label values per group, in catalog spelling."""

    values: dict[str, tuple[str, ...]]

    def class_name(self, group: str, value: str) -> str:
        return f"{group}_{value}"

    def classes(self, groups: Sequence[str] = schema.LABEL_COLUMNS) -> list[tuple[str, str, str]]:
        """(class_name, group, value): groups in the given order, values sorted by code point."""
        out = []
        for g in groups:
            for v in sorted(self.values.get(g, ())):
                out.append((self.class_name(g, v), g, v))
        return out


def load_catalog(catalog: DataFrame) -> Catalog:
    """Read (label_group, label_value) rows to the driver, refusing huge catalogs."""
    rows = (
        catalog.select("label_group", "label_value").distinct().limit(CATALOG_LIMIT + 1).collect()
    )
    if len(rows) > CATALOG_LIMIT:
        raise ValueError(f"label catalog holds more than {CATALOG_LIMIT} values")
    values: dict[str, list[str]] = {}
    for r in rows:
        values.setdefault(r["label_group"], []).append(r["label_value"])
    return Catalog({g: tuple(sorted(v)) for g, v in values.items()})


def fold(value: Column) -> Column:
    """Trimmed and lower-cased form used to match a label to the catalog."""
    return F.lower(trim_whitespace(value))


def clean_label(raw: Column, allowed: Sequence[str]) -> Column:
    """Catalog spelling of ``raw``, or null when it matches no allowed value."""
    if not allowed:
        return F.lit(None).cast("string")
    pairs = []
    for v in sorted(allowed):
        pairs.extend([F.lit(v.strip().lower()), F.lit(v)])
    values = F.create_map(*pairs)
    # Few labels have white space to trim, which takes far longer than a lookup.
    return F.coalesce(F.try_element_at(values, F.lower(raw)), F.try_element_at(values, fold(raw)))


def clean_labels(
    df: DataFrame, catalog: Catalog, groups: Sequence[str] = schema.LABEL_COLUMNS
) -> DataFrame:
    """Replace each label column by its clean value (null when missing)."""
    return df.withColumns({g: clean_label(F.col(g), catalog.values.get(g, ())) for g in groups})


def class_array(catalog: Catalog, groups: Sequence[str] = schema.LABEL_COLUMNS) -> Column:
    """Sorted array of the class names a row carries, from its raw label columns.

    This is the row of the 0/1 indicator matrix, written sparsely: at most
    one class per group, empty when every label is missing.
    """
    names = [F.concat(F.lit(f"{g}_"), clean_label(F.col(g), catalog.values.get(g, ()))) for g in groups]
    return F.sort_array(F.filter(F.array(*names), lambda x: x.isNotNull()))
