"""A folder of registry tables made from the worked example, for testing whole jobs.

All rows are made up for the tests. The drug event log tells the same stories as the exposure
rows: one event for each start and one for each stop.
"""

from __future__ import annotations

import datetime as dt

from frames import drug_frame, frame, visits_frame
from worked_example import DRUG_CSV, VISITS_CSV, parse_csv

from cohortflow.sources.schemas import DRUG_EVENTS, DRUG_EXPOSURES, DRUG_LOOKUP

TARGET = "upadinib"
# Visits that no cohort uses: without patient or date, late, and delivered twice.
MORE_VISITS = """\
visit_seq,id,visitdate,indexn,index_total
29,,2020-01-01,1,1
30,1,,1,1
31,8,2019-01-01,5,1
32,3,2020-02-29,1,5
"""


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def cut_after(*days: dt.date | None) -> dt.date:
    """Day 1 of the month after the last of the days."""
    last = max(d for d in days if d)
    return (last.replace(day=1) + dt.timedelta(32)).replace(day=1)


def visit_rows() -> list[dict]:
    rows = [{**r, "registry": "RA", "cut_date": cut_after(r["visitdate"])} for r in parse_csv(VISITS_CSV)]
    rows += [{**r, "registry": "PSO" if r["visit_seq"] == 31 else "RA", "cut_date": day("2020-03-01")}
             for r in parse_csv(MORE_VISITS)]
    rows[9]["cut_date"] = day("2020-11-01")
    return rows


def drug_rows() -> list[dict]:
    rows = parse_csv(DRUG_CSV.replace("alpha", TARGET).replace("Alpha", TARGET.title()))
    return [{**r, "cut_date": cut_after(r["generic_start_date"], r["generic_stop_date"])} for r in rows]


def event_rows() -> list[dict]:
    """Reasons stand on the stop event if there is one; the first event is loaded twice."""
    out = []
    for r in drug_rows():
        reasons = {f"reason{k}": r.get(f"reason_{k}") for k in (1, 2)}
        both = {"id": r["id"], "drugkey": r["generic_key"], "cut_date": r["cut_date"]}
        stop = r["generic_stop_date"]
        out.append({**both, "event_id": 10 * r["drug_seq"], "drugdate": f"{r['generic_start_date']:%Y/%-m/%-d}",
                    "init": r["init_generic"], "st": 1, **({} if stop else reasons)})
        if stop:
            out.append({**both, "event_id": 10 * r["drug_seq"] + 1, "drugdate": f" {stop}", "stp": 0, **reasons})
    return [out[0], *out]


def write_registry(spark, root: str) -> str:
    """Write the tables under ``root`` and return it."""
    odd = [{"drug_seq": 22, "reason_1": 21, "reason_1_category": 1, "cut_date": day("2020-03-01")},
           {"drug_seq": 23, "id": 8, "generic_key": "conv", "drug_category": 100, "cut_date": day("2020-03-01"),
            "generic_start_date": day("2020-02-01"), "generic_stop_date": day("2020-01-01")}]
    # Only the target's category makes a cohort of its own; the others count in the skin registry.
    lookup = [{"drug_name": n, "drug_category": c} for n, c in ((TARGET, 250), ("beta", 380), ("gamma", 395))]
    for name, table in {
        "visits": visits_frame(spark, visit_rows()),
        "drug_exposures": drug_frame(spark, drug_rows()).union(frame(spark, odd, DRUG_EXPOSURES)),
        "drug_events": frame(spark, event_rows(), DRUG_EVENTS),
        "drug_lookup": frame(spark, lookup, DRUG_LOOKUP),
    }.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root
