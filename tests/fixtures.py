"""Small landing data built in the tests, covering the awkward cases.

Devices, files and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tidewater.sources.tables import LandingData

LINE_SCHEMA = ("source_file string, line_no bigint, landing_date date, device_id string, "
               "event_timestamp string, metric_name string, metric_value string, unit string, "
               "firmware string, _relay string")
OBJECT_SCHEMA = ("path string, landing_date date, file_name string, size_bytes bigint, "
                 "uploaded_at timestamp_ntz, header string")
MASTER_SCHEMA = ("device_id string, device_type string, location string, owner_id string, active string, "
                 "delivered_on date, source_file string, line_no bigint")

D1 = dt.date(2025, 3, 1)
D2 = dt.date(2025, 3, 2)
F1 = "landing/telemetry/2025-03-01/c-1/a.csv"
F2 = "landing/telemetry/2025-03-02/c-1/b.csv"
MASTER_FILE = "master/r-1/devices_20250301.csv"

# Day one: a conflicting duplicate (lines 2 and 3), a short row without value
# (line 5), a padded id (line 6), an orphan (line 7) and a blank id (line 8).
DAY1 = [
    ("M-1", "2025-03-01 08:00:00", "temp", "10.00", "c"),
    ("M-1", "2025-03-01 09:00:00", "temp", "20.00", "c"),
    ("M-1", "2025-03-01 09:00:00", "temp", "30.00", "c"),
    ("M-2", "2025-03-01 08:00:00", "pres", "1000.50", "hpa"),
    ("M-2", "2025-03-01 09:00:00", "pres", None, None),
    (" M-1", "2025-03-01 08:00:00", "temp", "5.00", "c"),
    ("X-9", "2025-03-01 08:00:00", "temp", "1.00", "c"),
    ("", "2025-03-01 08:00:00", "temp", "2.00", "c"),
]
# Day two: reordered header with a new column, and a correction of day one.
DAY2 = [
    ("M-1", "2025-03-01 09:00:00", "temp", "50.00", None, "v2"),
    ("M-3", "2025-03-02 08:00:00", "hum", "40.00", None, "v2"),
]
MASTER = [
    ("M-1", "thermo", "north", "O-1", "true"),
    ("M-2", "baro", "south", "O-1", "FALSE"),
    ("M-3", "thermo", "east", "O-2", "TRUE"),
    ("M-3", "hygro", "east", "O-2", "yes"),
]


def edge_landing(spark: SparkSession) -> LandingData:
    lines = [(F1, i + 1, D1, d, t, m, v, u, None, None) for i, (d, t, m, v, u) in enumerate(DAY1)]
    lines += [(F2, i + 1, D2, d, t, m, v, u, f, None) for i, (d, t, m, v, u, f) in enumerate(DAY2)]
    up = dt.datetime(2025, 3, 2, 1, 0, 0)
    objects = [
        (F1, D1, "a.csv", 400, up, "device_id,event_timestamp,metric_name,metric_value,unit"),
        (F2, D2, "b.csv", 120, up + dt.timedelta(days=1), "metric_name,device_id,event_timestamp,metric_value,firmware"),
        ("landing/telemetry/2025-03-02/c-1/_SUCCESS", D2, "_SUCCESS", 0, up, None),
        (MASTER_FILE, D1, "devices_20250301.csv", 200, up, "device_id,device_type,location,owner_id,active"),
    ]
    master = [(d, t, loc, o, a, D1, MASTER_FILE, i + 1) for i, (d, t, loc, o, a) in enumerate(MASTER)]
    return LandingData(lines=spark.createDataFrame(lines, LINE_SCHEMA),
                       objects=spark.createDataFrame(objects, OBJECT_SCHEMA),
                       master=spark.createDataFrame(master, MASTER_SCHEMA))
