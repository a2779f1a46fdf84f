"""Intermediate tables on the shared work folder."""

from strata.session import stored

__all__ = ["stored"]
