"""Access to the origin and destination tables and the ID lookup table that links them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.mapping.spec import Dedupe, IdMap
from tieout.operators.lookup import Lookup
from tieout.storage.scratch import memoize_per_key

# Deduplication: a user's last entry supersedes earlier ones. Site entries repeat on every user row and some
# are wrong, so keep the most common. A company's first entry is the one recorded when it was created.
PERSON_ID_MAP = IdMap("src_user_id", "dest_person_id", Dedupe.LAST)
SITE_ID_MAP = IdMap("src_site_id", "dest_site_id", Dedupe.MOST_COMMON)
COMPANY_ID_MAP = IdMap("src_group_id", "dest_org_id", Dedupe.FIRST)


class Tables:
    """Lazily loads tables from a directory containing one ``<name>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}
        self._lookup = memoize_per_key(lambda name: Lookup(self[name], order_by="ord"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(
                f"{self.folder}/{name}.parquet"
            )
        return self._opened[name]

    @property
    def lookup(self) -> Lookup:
        """The ID lookup table, memoized so that each translation is computed only once."""
        return self._lookup("id_lookup")

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden. The lookup is shared unless ``id_lookup`` is overridden."""
        new_tables = Tables(self.spark, self.folder)
        new_tables._opened = self._opened | overrides
        if "id_lookup" not in overrides:
            new_tables._lookup = self._lookup
        return new_tables
