"""Settings and store setup for the nightly run of 15 March 2026, used by the predefined queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from twinslot.model import BLUE
from twinslot.plans.gate import LoadMarks
from twinslot.session import new_work_dir
from twinslot.sources.inputs import Inputs
from twinslot.store import Store
from twinslot.store.public_views import DEFAULT_SLOT

TODAY = "20260315"
CORE_LOAD_TIME = datetime(2026, 3, 15, 2)
SIDE_LOAD_TIME = datetime(2026, 3, 15, 4)
LAST_IMPORT = LoadMarks("2026-03-08T22:00:00+01:00", "2026-03-09T01:30:00")


def create_seeded_store(
    inputs: Inputs,
    tables: Iterable[str] = (),
    slots: Iterable[str] = (BLUE,),
    served: str = BLUE,
) -> Store:
    """Create a store and seed its first version with the given stored tables from ``inputs``."""
    store = Store(inputs.spark, new_work_dir(inputs.spark, "store"))
    if seed_tables := inputs.stored_tables(tables, slots):
        store.commit(store.current(), "adopt", seed_tables, {DEFAULT_SLOT: served})
    return store
