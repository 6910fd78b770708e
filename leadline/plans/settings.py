"""Settings that a store keeps for every build into it: date formats and check thresholds.

They are set once, by hand or from the data, and each later build follows them. A store
without settings is built with the registered formats and the declared thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadline.sources.store import VersionedStore

DATE_FORMATS, BASELINES = "date_formats", "check_baselines"


@dataclass(frozen=True)
class BuildSettings:
    """``date_formats`` by shape and ``baselines`` as in ``quality.with_status``; None means the defaults."""
    date_formats: dict[str, str] | None = None
    baselines: DataFrame | None = None

    @property
    def date_shapes(self) -> list[str] | None:
        return None if self.date_formats is None else list(self.date_formats)


def read_settings(store: VersionedStore) -> BuildSettings:
    formats = store.read_table(DATE_FORMATS)
    return BuildSettings(None if formats is None else {r["shape"]: r["pattern"] for r in formats.collect()},
                         store.read_table(BASELINES))


def store_date_formats(store: VersionedStore, formats: dict[str, str]) -> None:
    store.replace_table(DATE_FORMATS, store.spark.createDataFrame(sorted(formats.items()), "shape string, pattern string"))


def store_baselines(store: VersionedStore, baselines: DataFrame) -> DataFrame:
    """Stores (table_name, check_name, warn_if, error_if) and returns the stored rows."""
    return store.replace_table(BASELINES, baselines)
