"""Unique key validation and joins."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr


class KeyViolationError(ValueError):
    """Raised when a table violates its unique key constraint."""


@dataclass(frozen=True)
class UniqueKey:
    """A table's unique key. Nulls in the `nullable` columns are allowed and compare as equal."""

    columns: tuple[str, ...]
    nullable: tuple[str, ...] = ()

    def require(self, df: DataFrame) -> None:
        """Raise KeyViolationError if a key is duplicated or a non-nullable key column is null."""
        predicates = [
            "count > 1",
            *(f"{name} IS NULL" for name in self.columns if name not in self.nullable),
        ]
        if (
            violation := df.groupBy(*self.columns)
            .count()
            .where(" OR ".join(predicates))
            .orderBy(desc("count"))
            .first()
        ):
            raise KeyViolationError(
                f"({', '.join(self.columns)}) does not identify a row, for example {violation.asDict()}"
            )

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join two DataFrames on this key, keeping the key columns from `left`."""
        aliases = {name: f"_right_{name}" for name in self.columns}
        # Use plain equality where possible, since null-safe equality cannot reuse an existing partitioning.
        conditions = (
            f"{name} {'<=>' if name in self.nullable else '='} {alias}"
            for name, alias in aliases.items()
        )
        return left.join(
            right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
        ).drop(*aliases.values())
