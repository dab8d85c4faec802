"""The value a table job returns: its report plus the tables it changes."""
from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from stockyard.sources.tables import write_tables


@dataclass
class JobResult:
    """``report``: the job's per-command or per-entity outcome.
    ``tables``: next snapshots of changed tables (full replacement).
    ``appends``: rows to append to tables (new records only).
    ``created``: new rows that ``tables`` hold already, for callers that need only those.
    ``rejects``: commands that were not applied, with a ``reason``.
    ``partition_by``: partition columns for tables written as one folder per value
    (for example typed commands per action, or one pick list per list name).
    """

    report: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)
    created: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None
    partition_by: dict[str, list[str]] = field(default_factory=dict)

    def write(self, out_dir: str) -> dict[str, str]:
        """Write everything under ``out_dir``: report, next tables, appends, rejects.

        All outputs of one run go under one folder (one batch id), so readers take a
        batch only once every table in it is complete.
        """
        frames = {"report": self.report, **self.tables}
        frames.update({f"append_{k}": v for k, v in self.appends.items()})
        if self.rejects is not None:
            frames["rejects"] = self.rejects
        return write_tables(frames, out_dir, partition_by=self.partition_by)
