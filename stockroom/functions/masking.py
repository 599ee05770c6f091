"""Masks for personal data, chosen by the reader's groups.

The caller supplies the reader's groups; masking produces a masked dataset,
it does not enforce access to the base table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

# Groups that may read clear values.
EMAIL_CLEAR_GROUPS = ("data_engineers",)
PHONE_CLEAR_GROUPS = ("executives", "data_engineers")
EMAIL_MASK_PREFIX = "***@"
PHONE_MASK_PREFIX = "***-***-"


def masked_email(email: Column) -> Column:
    """``***@`` and the domain: the text after the first ``@`` up to the next.

    NULL for NULL and for text without ``@`` (the empty string included).
    Case and spaces are kept.
    """
    domain = F.element_at(F.split(email, "@", -1), 2)
    return F.when(F.instr(email, "@") > 0, F.concat(F.lit(EMAIL_MASK_PREFIX), domain))


def masked_phone(phone: Column) -> Column:
    """``***-***-`` and the last four characters (all of a shorter value)."""
    return F.when(phone.isNotNull(),
                  F.concat(F.lit(PHONE_MASK_PREFIX), F.right(phone, F.lit(4))))


def reveal_for(groups: Iterable[str] | None, allowed: Iterable[str],
               clear: Column, masked: Column) -> Column:
    """The clear value when the reader is in an allowed group, else the mask."""
    member = bool(set(groups or ()) & set(allowed))
    return clear if member else masked


def email_for(groups: Iterable[str] | None, email: Column) -> Column:
    return reveal_for(groups, EMAIL_CLEAR_GROUPS, email, masked_email(email))


def phone_for(groups: Iterable[str] | None, phone: Column) -> Column:
    return reveal_for(groups, PHONE_CLEAR_GROUPS, phone, masked_phone(phone))
