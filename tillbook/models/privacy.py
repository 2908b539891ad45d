"""Role-based masking of personally identifiable information (PII)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.text import mask


@dataclass(frozen=True)
class PrivacyPolicy:
    """The columns tagged as PII and the roles allowed to read them unmasked."""

    tagged_columns: tuple[str, ...]
    privileged_roles: tuple[str, ...]

    def view_for(self, role: str, df: DataFrame) -> DataFrame:
        """Mask tagged columns unless `role` is privileged. A missing tagged column is an error, as a typo would leak PII."""
        if role in self.privileged_roles:
            return df
        return df.withColumns({name: mask(col(name)) for name in self.tagged_columns})
