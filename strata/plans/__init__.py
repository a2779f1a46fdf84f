"""The player model built from the generic operators."""
