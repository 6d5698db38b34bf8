"""Exceptions for expected job failures."""


class InputError(ValueError):
    """A required table, column, model or setting is missing or invalid."""


class DataQualityError(ValueError):
    """The data failed a blocking quality check."""
