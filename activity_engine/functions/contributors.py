"""Contributor identity expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_anonymous(login: Column | str = "login") -> Column:
    """True exactly when the login is missing; never null."""
    c = F.col(login) if isinstance(login, str) else login
    return c.isNull()


def contributor_key(
    login: Column | str = "login",
    name: Column | str = "name",
    contributions: Column | str = "contributions",
) -> Column:
    """Key that identifies one contributor within a listing.

    The login when there is one, else ``anonymous:<name or unknown>:<count>``.
    A null count leaves out the last ``:`` and number.
    """
    lg = F.col(login) if isinstance(login, str) else login
    nm = F.col(name) if isinstance(name, str) else name
    n = F.col(contributions) if isinstance(contributions, str) else contributions
    anonymous = F.concat_ws(
        ":", F.lit("anonymous"), F.coalesce(nm, F.lit("unknown")), n.cast("string")
    )
    return F.coalesce(lg, anonymous)


def contributor_status(week: Column | str, first_week: Column | str) -> Column:
    """``new`` in an author's first active week, otherwise ``returning``.

    A null week compares as unknown and is labelled ``returning``.
    """
    w = F.col(week) if isinstance(week, str) else week
    f = F.col(first_week) if isinstance(first_week, str) else first_week
    return F.when(w == f, F.lit("new")).otherwise(F.lit("returning"))
