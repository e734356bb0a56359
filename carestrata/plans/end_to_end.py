"""Full pipeline run from NDJSON files through bronze, silver, the quality gate and gold."""

from dataclasses import dataclass
from uuid import uuid4

from carestrata.bronze.ingest import ingest
from carestrata.gold.layer import MARTS
from carestrata.plans.run_log import BLOCKED, WRITTEN, Outcome, RunLog
from carestrata.quality.production import Gate
from carestrata.sources.schemas import RESOURCES_BY_TABLE

LAYERS = ("bronze", "silver", "quality", "gold")


@dataclass(frozen=True)
class LakeRun:
    """Full refresh of the quality gate's lake from a folder of NDJSON files.

    A single invalid silver row fails the gate and blocks gold. With ``quarantine``, invalid rows
    are moved to ``quarantine/<table>`` instead, and gold is built from the valid rows.
    """

    source: str
    gate: Gate
    quarantine: bool = False

    def run(self, run_id: str | None = None, stop_after: str = LAYERS[-1]) -> RunLog:
        """Run the layers in order, processing each layer's tables concurrently.

        Pass the ID of an interrupted run to resume it. Only steps that are incomplete or that ran
        with different options are executed.
        """
        gate = self.gate
        lake = self.gate.lake
        as_of = self.gate.as_of
        if lake.has("state"):
            raise ValueError(f"{lake.path} is kept up to date by the daily run")
        lake.check_key()
        run_log = RunLog(lake.spark, f"{lake.path}/run_log", run_id or uuid4().hex)

        def ingest_bronze(table: str) -> Outcome:
            target = lake.table("bronze", table)
            return Outcome(
                WRITTEN,
                ingest(self.source, RESOURCES_BY_TABLE[table], target, lake.key),
            )

        def build_silver(table: str) -> Outcome:
            return Outcome(
                WRITTEN,
                *lake.rebuild_silver(RESOURCES_BY_TABLE[table], as_of, self.quarantine),
            )

        def build_gold(mart: str) -> Outcome:
            if run_log.failed_tables:
                return Outcome(BLOCKED)
            return Outcome(WRITTEN, lake.build_mart(mart, as_of))

        steps = {
            "bronze": (RESOURCES_BY_TABLE, ingest_bronze, {"source": self.source}),
            "silver": (
                RESOURCES_BY_TABLE,
                build_silver,
                {"as_of": as_of, "quarantine": self.quarantine},
            ),
            "quality": (gate.blocking, lambda name: Outcome.of(gate.verdict(name)), {}),
            "gold": (MARTS, build_gold, {"checks": gate.blocking}),
        }
        options = {}
        for layer in LAYERS[: LAYERS.index(stop_after) + 1]:
            tables, step_fn, layer_options = steps[layer]
            options |= layer_options
            run_log.layer(layer, tables, step_fn, **options)
        return run_log
