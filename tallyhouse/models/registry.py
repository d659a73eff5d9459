"""Model registry. Each training run saves a new version, and a single-row table points to the active one."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from tallyhouse.functions.dates import utc_now
from tallyhouse.operators.rows import create_literal_df
from tallyhouse.sources.folders import OwnedFolder
from tallyhouse.sources.store import Store

_ENTRY_SCHEMA = {"folder": "string", "trained_at": "timestamp_ntz"}


def save_model(store: Store, name: str, model: PipelineModel) -> None:
    entry = store.table("models", name)
    folder = OwnedFolder(store.spark, f"{entry.path}/trained")
    model.write().save(folder.path)
    entry.replace(
        create_literal_df(store.spark, [(folder.name, utc_now())], _ENTRY_SCHEMA)
    )


def load_model(store: Store, name: str) -> PipelineModel:
    entry = store.table("models", name)
    return PipelineModel.load(f"{entry.path}/trained/{entry.read().first().folder}")
