"""Reading landing CSV objects straight from files."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from tidewater.plans.warehouse import Warehouse
from tidewater.sources.landing import list_landing_objects


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_listing_reads_metadata_only(spark, tmp_path):
    root = str(tmp_path / "landing")
    write(root, "landing/telemetry/2025-03-01/c-1/a.csv", "device_id\nM-1\n")
    write(root, "landing/telemetry/2025-03-01/c-1/_SUCCESS", "")
    listing = {r.path: r for r in list_landing_objects(spark, root).collect()}
    assert set(listing) >= {"landing/telemetry/2025-03-01/c-1/a.csv"}
    a = listing["landing/telemetry/2025-03-01/c-1/a.csv"]
    assert (a.landing_date, a.file_name, a.size_bytes) == (dt.date(2025, 3, 1), "a.csv", 14)


def test_warehouse_init_is_repeatable(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.init()
    wh.init()
    assert wh.read("gold").count() == 0 and wh.exists("runs") and "event_date" in wh.read("silver").columns
