"""Names for working columns that meet no column of the caller's."""

from pyspark.sql import DataFrame


def unused(name: str, docs: DataFrame) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name
