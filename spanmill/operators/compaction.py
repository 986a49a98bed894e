"""Plan and check the rewriting of a partitioned table into fewer, larger files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.operators.joins import lookup_join, measure_size

DEFAULT_FILE_BYTES = 256 << 20


class CompactionPlan:
    """Gives each folder as many files as its bytes call for, and never more than it had.

    ``stored`` has the rows with the ``_file`` and ``_file_bytes`` that they were read from. Rows equal in the column
    ``together`` stay in one file. ``folders`` describes the folders as they were.
    """

    def __init__(
        self,
        stored: DataFrame,
        folder: Sequence[str],
        together: str,
        target_file_bytes: int,
    ):
        self._rows = stored.drop("_file", "_file_bytes")
        self._folder = list(folder)
        self._together = together
        plan = (
            self._summary(stored)
            .withColumn(
                "parts", F.expr(f"least(files, ceil(bytes / {target_file_bytes}))")
            )
            .withColumn(
                "first_part",
                F.expr(f"sum(parts) OVER (ORDER BY {', '.join(folder)}) - parts"),
            )
        )
        self.folders = measure_size(plan, parts=F.expr("coalesce(sum(parts), 1)"))

    def _summary(self, stored: DataFrame) -> DataFrame:
        """Per folder its files, bytes and rows, and a checksum that any lost, doubled or changed row would alter."""
        values = ", ".join(
            f"to_json({name})" if "map<" in kind else name
            for name, kind in self._rows.dtypes
        )
        files = stored.groupBy(*self._folder, "_file", "_file_bytes").agg(
            F.expr("count(*) AS rows"),
            F.expr(f"sum(cast(xxhash64({values}) AS decimal(28))) AS checksum"),
        )
        return files.groupBy(*self._folder).agg(
            F.expr("int(count(*)) AS files"),
            F.expr("sum(_file_bytes) AS bytes"),
            F.expr("sum(rows) AS rows"),
            F.expr("sum(checksum) AS checksum"),
        )

    def arranged(self) -> DataFrame:
        """The rows in one partition per new file."""
        part = F.expr(f"int(first_part + pmod(xxhash64({self._together}), parts))")
        planned = lookup_join(self._rows, self.folders, self._folder)
        return planned.repartitionById(self.folders.figures["parts"], part).select(
            *self._rows.columns
        )

    def verify(self, rewritten: DataFrame) -> None:
        """Raise unless every folder of the new files has the same rows as before."""
        both = self._summary(rewritten).unionByName(
            self.folders.frame, allowMissingColumns=True
        )
        if (
            not both.groupBy(*self._folder, "rows", "checksum")
            .count()
            .filter("count != 2")
            .isEmpty()
        ):
            raise RuntimeError(
                "the compacted files differ from the table, which stays as it was"
            )
