"""Run an initial load in checkpointed stages, so it can resume without redoing completed work.

`begin_load` writes the inputs to the warehouse's staging tables and validates them. After that, a
`StagedLoad` depends only on the warehouse. There is one stage per dimension and one per monthly
fact partition. Stages are idempotent: each overwrites its table or partition before it is
checkpointed, so one that was written but not checkpointed is simply rerun.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from starmart.jobs.load import Batches, enforce_keys
from starmart.jobs.rebuild import create_star, row_counts
from starmart.runtime import literal_rows, run_concurrently
from starmart.schema import StarSchema, Table
from starmart.sources.warehouse import Warehouse

FINISHED_STAGES = Table(
    "finished_stages", {"stage_no": "int", "stage_name": "string", "attempt": "int"}
)


@dataclass(frozen=True)
class Stage:
    """A unit of work: a whole table, or one partition of a table partitioned by month."""

    number: int
    table: Table
    month: str | None

    @property
    def name(self) -> str:
        """The partition month, or the table name for a whole-table stage."""
        return self.month or self.table.name


def _staging_table(table: Table) -> Table:
    return replace(table, name=f"staged_{table.name}", foreign_keys={})


def is_load_staged(warehouse: Warehouse) -> bool:
    """Return whether a load's inputs are staged, meaning it can be resumed."""
    return warehouse.has(FINISHED_STAGES.name)


def begin_load(warehouse: Warehouse, star: StarSchema, batches: Batches) -> None:
    """Stage and validate the batches for a star schema whose tables are missing or empty."""
    if is_load_staged(warehouse) or any(
        row_counts(warehouse, star.table_names).values()
    ):
        raise ValueError(
            f"{star.name} is loaded or being loaded; resume that load or rebuild it"
        )
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace, _staging_table(table), batches[table.name])
            for table in star.tables
        ],
    )
    enforce_keys(
        warehouse,
        star,
        {t.name: warehouse.read(_staging_table(t).name) for t in star.tables},
    )
    create_star(warehouse, star)
    warehouse.create(FINISHED_STAGES)


class StagedLoad:
    """A single attempt to run or resume a load started by `begin_load`."""

    def __init__(self, warehouse: Warehouse, star: StarSchema):
        self._warehouse = warehouse
        checkpoints = self.finished_stages().collect()
        self.attempt = 1 + max((row.attempt for row in checkpoints), default=0)
        stage_specs = [
            (table, month)
            for table in star.tables
            for month in (
                warehouse.parts(_staging_table(table).name)
                if table.month_of
                else [None]
            )
        ]
        completed = {row.stage_no for row in checkpoints}
        self.pending = [
            Stage(n, *spec)
            for n, spec in enumerate(stage_specs, start=1)
            if n not in completed
        ]

    def finished_stages(self) -> DataFrame:
        """Read the checkpoint table: one row per completed stage, with its attempt number."""
        return self._warehouse.read(FINISHED_STAGES.name)

    def write(self, stage: Stage) -> None:
        """Write a stage's rows, overwriting any output from an earlier attempt."""
        staging_name = _staging_table(stage.table).name
        if stage.month is None:
            self._warehouse.replace(stage.table, self._warehouse.read(staging_name))
        else:
            partition_df = self._warehouse.read(staging_name, [stage.month])
            self._warehouse.write_part(stage.table, stage.month, partition_df)

    def run(self, max_stages: int | None = None) -> None:
        """Run pending stages in order, up to ``max_stages`` if set (e.g. to fit a batch window)."""
        for stage in self.pending[:max_stages]:
            self.write(stage)
            rows = [(stage.number, stage.name, self.attempt)]
            checkpoint_df = literal_rows(
                self._warehouse.spark, rows, FINISHED_STAGES.ddl
            )
            self._warehouse.append(FINISHED_STAGES.name, checkpoint_df)
            self.pending.remove(stage)
