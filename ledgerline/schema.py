"""Column roles of the budget-line tables.

The training table holds a key, nine label columns, fourteen free-text
columns, two numbers and the reporting district.  The holdout table is the
same without the labels.  Code elsewhere takes these lists as defaults, so a
table with other names can pass its own roles.
"""

from __future__ import annotations

KEY = "line_id"
DISTRICT = "district_id"

# The nine label groups, in the order that numbers the classes.
LABEL_COLUMNS: tuple[str, ...] = (
    "function",
    "use",
    "sharing",
    "reporting",
    "student_type",
    "position_type",
    "object_type",
    "pre_k",
    "operating_status",
)

# The fourteen free-text columns, in table order; this order fixes the
# combined document string.
TEXT_COLUMNS: tuple[str, ...] = (
    "object_description",
    "text_2",
    "subfund_description",
    "job_title_description",
    "text_3",
    "text_4",
    "sub_object_description",
    "location_description",
    "function_description",
    "facility_or_department",
    "position_extra",
    "program_description",
    "fund_description",
    "text_1",
)

NUMERIC_COLUMNS: tuple[str, ...] = ("fte", "total")

# Full column order of the training table.
BUDGET_LINE_COLUMNS: tuple[str, ...] = (
    KEY,
    *LABEL_COLUMNS,
    "object_description",
    "text_2",
    "subfund_description",
    "job_title_description",
    "text_3",
    "text_4",
    "sub_object_description",
    "location_description",
    "fte",
    "function_description",
    "facility_or_department",
    "position_extra",
    "total",
    "program_description",
    "fund_description",
    "text_1",
    DISTRICT,
)

# The holdout table: the training columns without the labels.
HOLDOUT_LINE_COLUMNS: tuple[str, ...] = tuple(
    c for c in BUDGET_LINE_COLUMNS if c not in LABEL_COLUMNS
)

# The value that stands for a missing number in the sentinel policy.
SENTINEL = -1000.0
