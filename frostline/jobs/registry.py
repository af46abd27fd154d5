"""Model registry: fitted models, training run history, and the serving slots used by the forecast job."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.config import POOLED_MODEL_NAME
from frostline.errors import MissingModelError
from frostline.models.saved import FALLBACK, PRIMARY, Model, load_model, load_slots
from frostline.operators.runs import find_unregistered_versions
from frostline.session import from_records
from frostline.sources import schemas
from frostline.sources.dataset import read_input
from frostline.sources.store import Store
from frostline.sources.table import make_commit_name


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def build_idempotency_key(prefix: str, run_at: datetime) -> str:
    """Build a deterministic key for a run or write, so a retry with the same `run_at` finds the earlier work."""
    return f"{prefix}_{run_at:%Y%m%d_%H%M%S}"


@dataclass(frozen=True)
class Run:
    """A finished training run."""

    name: str
    started_at: datetime
    params: Mapping[str, Any]
    metrics: Mapping[str, float]
    version: int | None = None
    model_name: str = POOLED_MODEL_NAME
    ended_at: datetime = field(default_factory=utc_now)

    def to_record(self) -> dict[str, Any]:
        """Convert the run to a `training_runs` row. Metric names are uppercased."""
        return {
            "run_id": uuid.uuid4().hex,
            "run_name": self.name,
            "model_name": self.model_name,
            "version": self.version,
            "status": "FINISHED",
            "started_at": self.started_at,
            "ended_at": self.ended_at,
            "params": [(name, str(value)) for name, value in self.params.items()],
            "metrics": [
                (name.upper(), value, self.ended_at)
                for name, value in self.metrics.items()
            ],
        }


def import_models_and_runs(
    store: Store, models_path: str | None = None, runs_path: str | None = None
) -> None:
    """Import models and training runs from the given paths. Existing slots and runs are not overwritten."""
    for table_name, path in {
        "saved_models": models_path,
        "training_runs": runs_path,
    }.items():
        if path is not None:
            store.tables()[table_name].insert_new(
                read_input(store.spark, path, table_name)
            )


def record_runs(store: Store, runs: Sequence[Run], commit_name: str) -> None:
    """Append `runs` to `training_runs`. Idempotent for a given `commit_name`."""
    runs_df = from_records(
        store.spark, [run.to_record() for run in runs], schemas.TRAINING_RUNS
    )
    store.training_runs.append(runs_df, commit_name)


def resolve_model_version(
    store: Store, run_name: str, model_name: str = POOLED_MODEL_NAME
) -> int:
    """Return the version recorded for `run_name`, or the model's next version if the run is new."""
    if commit := store.training_runs.find(run_name):
        return store.training_runs.read_commits([commit]).first()["version"]
    runs, registered = (
        table.read().select("model_name", "version")
        for table in (store.training_runs, store.registry)
    )
    (max_version,) = (
        runs.union(registered)
        .filter(F.col("model_name") == model_name)
        .agg(F.max("version"))
        .first()
    )
    return 1 if max_version is None else max_version + 1


def register_versions(store: Store) -> DataFrame:
    """Add unregistered runs to the registry, assigning versions where missing, and return the registry."""
    store.registry.append(
        find_unregistered_versions(store.training_runs.read(), store.registry.read())
    )
    return store.registry.read()


def save_model_by_id(store: Store, model: Model) -> None:
    """Save a fitted model under its id. It is not served until it is assigned to a slot."""
    model_df = from_records(store.spark, [model.to_record()], schemas.MODEL)
    store.fitted_models.append(model_df, make_commit_name(model.model_id))


def load_model_by_id(store: Store, model_id: str) -> Model | None:
    """Load the model saved under `model_id`, or return None if it does not exist."""
    commit = store.fitted_models.find(make_commit_name(model_id))
    return load_model(store.fitted_models.read_commits([commit])) if commit else None


def promote_to_primary(store: Store, model: Model, commit_name: str = "") -> None:
    """Promote `model` to primary and demote the current primary to fallback. No-op if `model` is already primary.

    All slots are updated atomically, so an interruption cannot leave a partial update. A promotion with a
    `commit_name` is applied only once, so restarting an old training run does not undo a later rollback.
    """
    slots_df = store.saved_models.read()
    current_primary = load_slots(slots_df.filter(F.col("slot") == PRIMARY)).get(PRIMARY)
    if current_primary == model:
        return
    if current_primary is not None:
        slots_df = slots_df.filter(F.col("slot") != FALLBACK).replace(
            PRIMARY, FALLBACK, "slot"
        )
    primary_df = from_records(
        store.spark, [{"slot": PRIMARY, **model.to_record()}], schemas.SAVED_MODELS
    )
    store.saved_models.replace(primary_df.unionByName(slots_df), commit_name)


def roll_back(store: Store) -> Model:
    """Swap the primary and fallback models and return the new primary."""
    fallback = load_slots(
        store.saved_models.read().filter(F.col("slot") == FALLBACK)
    ).get(FALLBACK)
    if fallback is None:
        raise MissingModelError(
            f"no model is saved as {FALLBACK!r}, so there is none to go back to"
        )
    promote_to_primary(store, fallback)
    return fallback
