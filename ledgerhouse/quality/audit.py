"""Data quality audit results: findings to investigate and a pass/fail status for each subject."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp

from ledgerhouse.plans.warehouse import AUDITS, Warehouse
from ledgerhouse.session import create_literal_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditReport:
    """The stored findings of an audit and the pass/fail status of each subject."""

    findings: DataFrame
    verdicts: dict[str, bool]

    @property
    def passed(self) -> bool:
        """Whether every subject passed with no findings."""
        return all(self.verdicts.values())


@dataclass(frozen=True)
class Audit:
    """A data quality check on `subjects`, such as columns or feeds. `subject` maps each finding to one of them."""

    name: str
    findings: DataFrame
    subject: Column
    subjects: Sequence[str]

    @classmethod
    def together(cls, audits: Iterable[Audit]) -> Audit:
        """Combine audits of the same type into one audit that runs as a single job."""
        audits = list(audits)
        findings_df = reduce(
            DataFrame.unionByName, [audit.findings for audit in audits]
        )
        return cls(
            audits[0].name,
            findings_df,
            audits[0].subject,
            [subject for audit in audits for subject in audit.subjects],
        )

    def report(self, warehouse: Warehouse | None = None) -> AuditReport:
        """Run the audit and overwrite its stored findings. Log each result and append it to the audit history."""
        warehouse = warehouse or Warehouse.scratch(self.findings.sparkSession)
        table = warehouse.table(AUDITS, self.name)
        table.overwrite(self.findings)
        findings_df = table.read()
        finding_counts = dict.fromkeys(self.subjects, 0) | dict(
            findings_df.groupBy(self.subject).count().collect()
        )
        self._record(warehouse, finding_counts)
        return AuditReport(
            findings_df,
            {subject: not count for subject, count in finding_counts.items()},
        )

    def _record(self, warehouse: Warehouse, finding_counts: dict[str, int]) -> None:
        rows = [
            (subject, not count, count) for subject, count in finding_counts.items()
        ]
        results_df = create_literal_df(
            warehouse.spark, rows, "subject string, passed boolean, findings bigint"
        ).coalesce(1)
        timestamped_df = results_df.withColumn("tested_at", current_timestamp())
        warehouse.table(AUDITS, f"{self.name}_verdicts").append(timestamped_df)
        for subject, count in finding_counts.items():
            if count:
                log.warning("FAIL %s %s: %d findings", self.name, subject, count)
            else:
                log.info("PASS %s %s", self.name, subject)
