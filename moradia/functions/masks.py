"""Format checks of identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moradia.rules import CPF_MASK_PATTERN


def cpf_is_invalid(cpf: Column | str, pattern: str = CPF_MASK_PATTERN) -> Column:
    """True when the tax id is null or, once stripped, is not ``ddd.ddd.ddd-dd``.

    Never null. Any Unicode decimal digit counts as a digit and surrounding
    white space of any Unicode kind is ignored; check digits are not verified.
    """
    c = F.col(cpf) if isinstance(cpf, str) else cpf
    return F.coalesce(~c.rlike(pattern), F.lit(True))


def cpf_digits(cpf: Column, lengths: tuple = (11,)) -> Column:
    """The digits of a tax id in any spelling; null if their number is not one of ``lengths`` or all are the same.

    One digit repeated throughout is what clerks type for an unknown number.
    Full-width digits count as plain ones, and check digits are not verified.
    """
    digits = F.regexp_replace(F.translate(cpf, "０１２３４５６７８９", "0123456789"), "[^0-9]", "")
    return F.when(F.length(digits).isin(*lengths) & (F.replace(digits, F.left(digits, F.lit(1)), F.lit("")) != ""), digits)
