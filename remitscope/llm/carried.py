"""Pass a caller's columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class PassthroughColumns:
    """The columns of ``df`` except ``excluded_cols``, which the operator consumes or replaces.

    ``hidden`` selects them under temporary aliases that do not collide with the operator's own
    columns, and ``restored`` selects them under their original names.
    """

    def __init__(self, df: DataFrame, *excluded_cols: str):
        names = {
            f"carried_{i}": name
            for i, name in enumerate(df.drop(*excluded_cols).columns)
        }
        quoted = {
            alias: "`{}`".format(name.replace("`", "``"))
            for alias, name in names.items()
        }
        self.hidden = [F.col(name).alias(alias) for alias, name in quoted.items()]
        self.restored = [F.col(alias).alias(name) for alias, name in names.items()]
