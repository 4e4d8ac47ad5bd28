"""A literal, batch-by-batch model of the alert upsert, for testing the Spark fold.

Batches are the distinct ingestion_time values in order; it loops over
them and over vehicles one at a time, exactly as the rules are stated.
"""

from __future__ import annotations

import hashlib

import pandas as pd

VALUE_COLS = ["alert_type", "severity", "avg_speed_kmh", "rated_max_speed", "speed_pct_of_max",
              "avg_engine_temp_c", "min_fuel_pct", "anomaly_event_count", "last_lat", "last_lon",
              "window_start", "window_end"]


def alert_id(vehicle: str, clock: pd.Timestamp) -> str:
    micros = clock.value // 1000
    h = hashlib.sha256(f"{vehicle}|{micros}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


def _winner(rows: pd.DataFrame) -> pd.Series:
    r = rows.assign(_null=rows["route_id"].isna(), _route=rows["route_id"].fillna(""))
    r = r.sort_values(["window_end", "_null", "_route"], ascending=[False, True, True], kind="mergesort")
    return r.iloc[0]


def fold(state: pd.DataFrame, feed: pd.DataFrame, guarded: bool = True, keep_raised: bool = False,
         apply_twice: bool = False) -> pd.DataFrame:
    table = {row["vehicle_id"]: row.to_dict() for _, row in state.iterrows()}
    for clock, batch in sorted(feed.groupby("ingestion_time"), key=lambda kv: kv[0]):
        for _ in range(2 if apply_twice else 1):
            for vehicle, rows in batch.groupby("vehicle_id"):
                w = _winner(rows)
                status = "OPEN" if w["severity"] != "NORMAL" else "RESOLVED"
                old = table.get(vehicle)
                if old is not None and guarded and not (w["window_end"] >= old["window_end"]):
                    continue
                new = dict(old) if old is not None else {
                    "alert_id": alert_id(vehicle, clock), "vehicle_id": vehicle,
                    "driver_name": w["driver_name"], "route_name": w["route_name"],
                    "home_depot": w["home_depot"]}
                for c in VALUE_COLS:
                    new[c] = w[c]
                new["alert_status"] = status
                new["last_updated_at"] = clock
                new["resolved_at"] = clock if status == "RESOLVED" else None
                raised = clock if status == "OPEN" else None
                if keep_raised and old is not None and old["alert_status"] == "OPEN" and status == "OPEN":
                    raised = old["alert_raised_at"]
                new["alert_raised_at"] = raised
                table[vehicle] = new
    return pd.DataFrame(list(table.values()))
