"""Loading unchecked submissions: row by row, upload by upload, or as a merge into the table itself."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from landfall.operators.constraints import (
    flag_violations,
    split_valid,
    with_declared_types,
)
from landfall.operators.groups import latest_per_key
from landfall.operators.history import differences
from landfall.sources.tables import VersionedTable
from landfall.spec import TableSpec
from landfall.workspace import concurrently, materialize


@dataclass(frozen=True)
class Intake:
    """The rules for submissions to the table `spec`, whose `parents` are given by name.

    Rows with one `submission_id` are copies. Of the submissions for one key, the last by `order` counts.
    """

    spec: TableSpec
    parents: Mapping[str, DataFrame]
    submission_id: str
    order: Sequence[str]

    def split(self, submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The valid submissions, typed, and the others with their `reasons`."""
        return split_valid(submissions, self.spec, self.parents)

    def winners(self, valid: DataFrame) -> DataFrame:
        """The submission that counts for each key."""
        return latest_per_key(valid, [self.spec.key], self.order)

    def load_rows(
        self,
        submissions: DataFrame,
        staging: VersionedTable,
        quarantine: VersionedTable,
    ) -> None:
        """Add each new submission to exactly one of the tables. What either already holds is not judged again."""
        valid, invalid = self.split(self._unseen(submissions, [staging, quarantine]))
        writes = [
            partial(staging.append, valid.distinct()),
            partial(quarantine.append, invalid.distinct()),
        ]
        concurrently(submissions.sparkSession, writes)

    def load_batches(
        self,
        submissions: DataFrame,
        batch: str,
        staging: VersionedTable,
        refused: VersionedTable,
    ) -> DataFrame:
        """Store each `batch` whole: in `staging` if all its rows are valid and no key repeats, else in `refused`.

        Returns each batch's `n_rows`, `n_invalid`, `n_repeated_keys` and `accepted`. A rerun adds nothing.
        """
        key, columns = self.spec.key, submissions.columns
        judged = flag_violations(
            submissions.distinct(), self.spec, self.parents
        ).select(*columns, "reasons")
        judged = materialize(judged, "judged")
        per_key = judged.groupBy(batch, key).agg(
            count(lit(1)).alias("rows"), count("reasons").alias("invalid")
        )
        n_invalid = F.sum("invalid")
        n_repeated = count_if(col(key).isNotNull() & (col("rows") > 1))
        verdicts = per_key.groupBy(batch).agg(
            F.sum("rows").alias("n_rows"),
            n_invalid.alias("n_invalid"),
            n_repeated.alias("n_repeated_keys"),
            (n_invalid + n_repeated == 0).alias("accepted"),
        )
        verdicts = materialize(verdicts, "verdicts")
        passed = verdicts.filter("accepted").select(batch)
        accepted_rows = with_declared_types(
            judged.join(passed, batch, "left_semi").select(columns), self.spec
        )
        refused_rows = judged.join(passed, batch, "left_anti").select(judged.columns)
        writes = [
            partial(self._add, staging, accepted_rows),
            partial(self._add, refused, refused_rows),
        ]
        concurrently(submissions.sparkSession, writes)
        return verdicts

    def upsert(
        self, submissions: DataFrame, target: VersionedTable, quarantine: VersionedTable
    ) -> DataFrame:
        """Merge each key's latest valid submission into `target` in one commit, and quarantine the invalid ones.

        Returns the merged table with each row's `action`: `inserted`, `updated` or `unchanged`.
        """
        key, columns = self.spec.key, self.spec.columns
        valid, invalid = self.split(submissions)
        change = col("change_type")
        action = (
            when(change == "insert", "inserted")
            .when(change == "update", "updated")
            .otherwise("unchanged")
        )
        changes = differences(target.read(), self.winners(valid).select(columns), key)
        merge = partial(
            target.replace_remarked,
            changes.select(*columns, action.alias("action")),
            "action",
        )
        return concurrently(
            submissions.sparkSession,
            [merge, partial(self._add, quarantine, invalid.distinct())],
        )[0]

    def _add(self, table: VersionedTable, rows: DataFrame) -> None:
        table.append(self._unseen(rows, [table]))

    def _unseen(self, rows: DataFrame, tables: Sequence[VersionedTable]) -> DataFrame:
        unseen = rows
        for table in tables:
            if table.exists:
                unseen = unseen.join(
                    table.read().select(self.submission_id),
                    self.submission_id,
                    "left_anti",
                )
        return unseen.select(rows.columns)
