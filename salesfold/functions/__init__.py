"""Column expressions shared by the operators; all are built-in Spark functions."""

from salesfold.functions.text import java_trim, split_fields, strip_bom, strip_line_end
from salesfold.functions.numbers import java_double, strict_long
from salesfold.functions.money import round_cents, money_text

__all__ = [
    "java_trim",
    "split_fields",
    "strip_bom",
    "strip_line_end",
    "java_double",
    "strict_long",
    "round_cents",
    "money_text",
]
